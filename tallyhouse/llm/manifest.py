"""Merkle manifest of a dataset: one digest that fixes every row, and a short proof for each of them.

Rows belong to trees (such as their source) and every 16 consecutive nodes have one parent.  A builder takes an aligned
stretch of 4,096 leaves and appends nodes to a log in the order in which they are completed, children before parents.
Because all subtrees but the last are full, the place of any node in that log follows from the sizes of the subtrees
before it, so a proof reads its siblings from the log without searching.  The top nodes of the stretches are the leaves
of the next tier, until one node is left; the trees' own roots then make one more tree.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import saved
from tallyhouse.session import ship_library

RUN = 16
LEVELS = 3
SPAN = RUN**LEVELS
HEX = 64
PATH = "array<struct<before string, after string>>"


def digest(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains, within one stretch."""
    return next((level for level in range(LEVELS) if RUN**level >= leaves), LEVELS)


def position(level: int, index: int, leaves: int, top: int) -> int:
    """Place in the log of node ``index`` of ``level``, in a tree of ``top`` levels over ``leaves`` leaves."""
    end = min((index + 1) * RUN**level, leaves)
    below = sum(-(-end // RUN**lower) for lower in range(level))
    return below + sum(index // RUN ** (upper - level) for upper in range(level, top + 1))


def append_log(leaves: list[str], top: int) -> list[str]:
    """All nodes over ``leaves`` in the order of their completion; a last short run gets a parent too."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(top)]
    for count, node in enumerate(leaves, 1):
        log.append(node)
        for run in waiting:
            run.append(node)
            if len(run) < RUN and count < len(leaves):
                break
            node = digest(*run)
            run.clear()
            log.append(node)
    return log


class LogReader:
    """Reads proofs from the log of one stretch."""

    def __init__(self, log: bytes, leaves: int, top: int):
        self.log, self.leaves, self.top = log.hex(), leaves, top
        self.runs: dict[tuple[int, int], str] = {}

    def run(self, level: int, number: int) -> str:
        if (level, number) not in self.runs:
            last = min((number + 1) * RUN, -(-self.leaves // RUN**level))
            places = [HEX * position(level, i, self.leaves, self.top) for i in range(number * RUN, last)]
            self.runs[level, number] = "".join(self.log[p : p + HEX] for p in places)
        return self.runs[level, number]

    def path(self, leaf: int) -> list[tuple[str, str]]:
        """The siblings before and after the nodes above ``leaf``, level by level."""
        steps = []
        for level in range(self.top):
            number, place = divmod(leaf // RUN**level, RUN)
            run = self.run(level, number)
            steps.append((run[: HEX * place], run[HEX * (place + 1) :]))
        return steps


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The root that ``node`` leads to along ``path``."""
    for before, after in path:
        node = digest(before, node, after)
    return node


def _append(table: pa.Table) -> pa.Table:
    table = table.sort_by("rank")
    total = table["total"][0].as_py()
    log = append_log(table["node"].to_pylist(), height(total))
    return pa.table({
        "tree": table["tree"][:1],
        "stretch": table["stretch"][:1],
        "total": table["total"][:1],
        "leaves": pa.array([len(table)], pa.int64()),
        "log": pa.array([bytes.fromhex("".join(log))]),
    })


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds rank (from 0, by ``order``) within each tree, stretch and the tree's number of rows.

    Rows are dealt out by ranges of (tree, order), so a tree with most of the rows takes many tasks.
    """
    dealt = saved(rows.repartitionByRange("tree", *order).withColumn("_part", F.spark_partition_id()), "manifest-order")
    counts = dealt.groupBy("_part", "tree").agg(F.count("*").alias("_count"))
    tree = Window.partitionBy("tree")
    before = F.sum("_count").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", "tree", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_count").over(tree).alias("total"))
    own = F.row_number().over(Window.partitionBy("_part", "tree").orderBy(*order)) - 1
    numbered = dealt.withColumn("_own", own).join(offsets, ["_part", "tree"]).withColumn("rank", F.col("_own") + F.col("_before"))
    return numbered.withColumn("stretch", F.expr(f"rank div {SPAN}")).drop("_part", "_own", "_before")


@dataclass
class Forest:
    """Logs of many trees, tier by tier (tree, stretch, total, leaves, log), and each tree's root (tree, root)."""

    tiers: list[DataFrame]
    roots: DataFrame


def build(leaves: DataFrame) -> Forest:
    """Builds the trees over ``leaves`` (tree, rank, stretch, total, node); each tier is written once."""
    ship_library(leaves.sparkSession)
    tiers, roots = [], None
    top = F.lower(F.hex(F.expr("substring(log, -32, 32)")))
    while True:
        groups = leaves.select("tree", "rank", "stretch", "total", "node").groupBy("tree", "stretch")
        tier = saved(groups.applyInArrow(_append, "tree string, stretch long, total long, leaves long, log binary"), "manifest-log")
        tiers.append(tier)
        done = tier.where(F.col("total") <= SPAN).select("tree", top.alias("root"))
        roots = done if roots is None else roots.unionByName(done)
        rest = tier.where(F.col("total") > SPAN)
        if rest.isEmpty():
            return Forest(tiers, roots)
        leaves = rest.select("tree", F.col("stretch").alias("rank"), F.expr(f"stretch div {SPAN}").alias("stretch"), F.expr(f"(total + {SPAN - 1}) div {SPAN}").alias("total"), top.alias("node"))


def _readers(table: pa.Table):
    for row in table.to_pylist():
        yield row, LogReader(row["log"], row["leaves"], height(row["total"])), [(s["before"], s["after"]) for s in row["path"]]


def _steps(path: list[tuple[str, str]]) -> list[dict[str, str]]:
    return [{"before": b, "after": a} for b, a in path]


def _stretch_paths(batches):
    """The path of every leaf of an upper tier, for the stretch of the tier below that it stands for."""
    schema = pa.schema([("tree", pa.string()), ("stretch", pa.int64()), ("root", pa.string()), ("path", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))])
    for batch in batches:
        for row, reader, rest in _readers(batch):
            first = row["stretch"] * SPAN
            found = [{"tree": row["tree"], "stretch": first + i, "root": row["root"], "path": _steps(reader.path(i) + rest)} for i in range(row["leaves"])]
            yield from pa.Table.from_pylist(found, schema).to_batches()


def located(forest: Forest, above: DataFrame) -> DataFrame:
    """The stretches of the lowest tier, each with its tree's root and the path from its top node upwards.

    ``above`` (tree, root, path) says how each tree's root goes on.
    """
    upper = None
    for tier in reversed(forest.tiers):
        here = tier.where(F.col("total") <= SPAN).join(above, "tree")
        if upper is not None:
            here = here.unionByName(tier.where(F.col("total") > SPAN).join(upper, ["tree", "stretch"]))
        upper = here.mapInArrow(_stretch_paths, f"tree string, stretch long, root string, path {PATH}")
    return here


def _prove(rows: pa.Table, log: pa.Table) -> pa.Table:
    row, reader, rest = next(_readers(log))
    tail = [b + a for b, a in rest]
    proofs, folded = [], []
    for rank, claim in zip(rows["rank"].to_pylist(), rows["claim"].to_pylist()):
        path = reader.path(rank % SPAN)
        proofs.append(digest(*(b + a for b, a in path), *tail))
        folded.append(fold(claim, path + rest))
    out = {name: rows[name] for name in rows.schema.names if name not in ("rank", "stretch", "tree", "claim", "total")}
    return pa.table(out | {"subroot": pa.array([row["root"]] * len(rows)), "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def row_digest(columns: list[Column | str]) -> Column:
    """SHA-256 of a row: every value as its length in bytes, a colon and its text; a null as a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(rows: DataFrame, key: str) -> DataFrame:
    """Proves every row of ``rows`` (tree, ``key``, node, claim) against the root over all of them.

    ``node`` is the digest of a row as recorded and ``claim`` that of the row as it is now.  The result has ``key``,
    node, subroot (of the row's tree), proof_sha256 (digest of all siblings on the way up), folded_root (what ``claim``
    leads to) and root.  Rows of a tree are taken in the order of ``key``, equal ones by node; trees follow each other by name.  An
    empty table gives an empty result.
    """
    leaves = saved(ranked(rows.select("tree", key, "node", "claim"), [key, "node"]), "manifest-leaves")
    forest = build(leaves)
    trees = ranked(forest.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"), F.col("root").alias("claim")), ["name"])
    trees = saved(trees, "manifest-trees")
    crown = build(trees)
    root = crown.roots.first()
    whole = located(crown, crown.roots.withColumn("path", F.lit([]).cast(PATH)))
    above = saved(_named_paths(trees, whole), "manifest-paths")
    schema = rows.select(key, "node").schema
    for column in ("subroot", "proof_sha256", "folded_root"):
        schema = schema.add(column, "string")
    logs = located(forest, above).groupBy("tree", "stretch")
    proved = leaves.groupBy("tree", "stretch").cogroup(logs).applyInArrow(_prove, schema)
    return proved.withColumn("root", F.lit(root["root"] if root else None).cast("string"))


def _named_paths(trees: DataFrame, whole: DataFrame) -> DataFrame:
    """(tree, root, path) of every tree: its root and the way from there to the root of all."""
    paths = whole.mapInArrow(_stretch_paths, f"tree string, stretch long, root string, path {PATH}")
    return trees.select(F.col("name").alias("tree"), F.col("node").alias("root"), "rank").join(paths.select(F.col("stretch").alias("rank"), "path"), "rank").drop("rank")


def document_manifest(documents: DataFrame) -> DataFrame:
    """The manifest of all documents by source, checked against a copy in which some texts were altered.

    In one of five documents (by the checksum of its id) the copy holds the text with A to Z in lower case; documents
    that this changes fail the check.  Rows: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest([*fields, F.translate("text", upper, lower)]))
    # A source without a name comes first, before an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = documents.select(tree.alias("tree"), "doc_id", row_digest([*fields, "text"]).alias("node"), altered.alias("altered"))
    leaves = saved(leaves, "manifest-digests").withColumn("claim", F.coalesce("altered", "node"))
    proved = manifest(leaves, "doc_id").withColumnRenamed("node", "leaf")
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return proved.select(*columns, (F.col("folded_root") == F.col("root")).alias("verified"))
