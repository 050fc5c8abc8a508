"""Compression of vectors to short codes: one codebook entry per part of a vector.

Codebooks are fitted by Lloyd's rounds in whole numbers, so results do not depend on how rows are dealt out.  Every
task keeps its vectors in small cover trees, one per part position.  The points of a subtree lie side by side, and
their cumulative sums give the sum of any subtree at once.  When the nearest entry of a subtree's centre is nearer than
the second one by more than twice the subtree's radius, the triangle inequality gives that entry to all its points;
only other subtrees are opened, down to exact comparisons of single points.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyhouse.llm.common import map_arrow, saved

#: Scaled components are held within this bound, so that squared distances fit in 64 bits.
LARGEST = 2**28
#: Up to this size, floating-point products of components are exact.
EXACT = 2**22
TREE = ("order", "first", "last", "child", "children")


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < EXACT:
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)).astype(np.int64)
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def grow_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree of ``points``.

    ``order`` lists the points so that each node holds a stretch from ``first`` to ``last`` of them, its centre in
    front.  The children of a node, ``children`` of them from ``child`` on, have centres more than half its radius
    apart and cover all its points within that distance.
    """
    values = points.astype(np.float64)
    order = np.arange(len(points))
    first, last, radius, child, children = [0], [len(points)], [], [], []
    node = 0
    while node < len(first):
        start, end = first[node], last[node]
        rest = order[start:end].copy()
        away = np.linalg.norm(values[rest] - values[rest[0]], axis=1) if end - start > 1 else np.zeros(1)
        reach, place = away.max(), start
        radius.append(reach)
        child.append(len(first))
        while reach > 0 and len(rest):
            near = away <= reach / 2
            group = rest[near]
            order[place : place + len(group)] = group
            first.append(place)
            place += len(group)
            last.append(place)
            rest = rest[~near]
            if len(rest):
                away = np.linalg.norm(values[rest] - values[rest[0]], axis=1)
        children.append(len(first) - child[-1])
        node += 1
    return {"order": order, "first": np.array(first), "last": np.array(last), "radius": np.array(radius), "child": np.array(child), "children": np.array(children)}


def settle(points: np.ndarray, tree: dict[str, np.ndarray], entries: np.ndarray):
    """Yields (first, last, entry) arrays: the stretches of ``points``, in tree order, and their nearest entries."""
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        squares = squared_distances(points[tree["first"][nodes]], entries)
        best, radius = squares.argmin(axis=1), tree["radius"][nodes]
        if len(entries) > 1:
            two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(np.float64))
            alone = two[:, 1] - two[:, 0] > 2 * radius + 1e-5
        else:
            alone = np.ones(len(nodes), bool)
        done = alone | (radius == 0)
        yield tree["first"][nodes[done]], tree["last"][nodes[done]], best[done]
        opened = nodes[~done]
        counts = tree["children"][opened]
        nodes = np.repeat(tree["child"][opened] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _grow(batches, parts: int, scale: int, size: int, names: list[str]):
    """One row of trees for every ``size`` vectors of a task."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            rows = batch.slice(start, size)
            values = scaled(rows.column(2).flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1), scale)
            trees = [grow_tree(part) for part in np.split(values, parts, axis=1)]
            row = {"vec_id": rows.column(0), "label": rows.column(1), "component": pa.array(values.ravel().astype(np.int32))}
            row |= {name: pa.array(np.concatenate([t[name] for t in trees]).astype(np.int32)) for name in TREE}
            row |= {"radius": pa.array(np.concatenate([t["radius"] for t in trees])), "nodes": pa.array([len(t["first"]) for t in trees], pa.int32())}
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(row[n])], pa.int32()), row[n]) for n in names], names=names)


def _read(batch: pa.RecordBatch, parts: int):
    """Yields (row of the table, part position, points in tree order, tree) for every tree of ``batch``."""
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i].values for name in batch.schema.names}
        flat = {name: row[name].to_numpy() for name in (*TREE, "radius", "component", "nodes")}
        count = len(row["vec_id"])
        values = flat["component"].astype(np.int64).reshape(count, parts, -1)
        ends = np.cumsum(flat["nodes"])
        for p in range(parts):
            tree = {name: flat[name][ends[p] - flat["nodes"][p] : ends[p]].astype(np.int64) for name in TREE[1:]}
            tree["radius"] = flat["radius"][ends[p] - flat["nodes"][p] : ends[p]]
            tree["order"] = flat["order"][p * count : (p + 1) * count]
            yield row, p, values[tree["order"], p], tree


def _sums(batches, books: np.ndarray, names: list[str]):
    """Points and component sums per part position and entry, over all trees of a task."""
    parts, entries, width = books.shape
    totals = np.zeros((parts, entries, 1 + width), np.int64)
    for batch in batches:
        for _, p, points, tree in _read(batch, parts):
            before = np.vstack([np.zeros(width, np.int64), np.cumsum(points, axis=0)])
            for first, last, entry in settle(points, tree, books[p]):
                np.add.at(totals[p], entry, np.column_stack([last - first, before[last] - before[first]]))
    part, entry = np.nonzero(totals[:, :, 0])
    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, totals[part, entry].T)], names=names)


def _codes(batches, books: np.ndarray, names: list[str]):
    parts = len(books)
    for batch in batches:
        for row, p, points, tree in _read(batch, parts):
            if p == 0:
                codes, errors = np.zeros((len(points), parts), np.uint8 if books.shape[1] <= 256 else np.uint16), np.zeros(len(points), np.int64)
            for first, last, entry in settle(points, tree, books[p]):
                # the stretches of one step, laid out position by position
                sizes = last - first
                places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                chosen = np.repeat(entry, sizes)
                codes[tree["order"][places], p] = chosen
                errors[tree["order"][places]] += ((points[places] - books[p][chosen]) ** 2).sum(axis=1)
            if p == parts - 1:
                packed = pa.array([c.tobytes() for c in codes.astype(codes.dtype.newbyteorder(">"))], pa.binary())
                yield pa.RecordBatch.from_arrays([row["vec_id"], row["label"], packed, pa.array(errors)], names=names)


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, tree_size: int = 2048
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, label, embedding), and the codebooks behind them.

    The first result has the columns vec_id, label, code (binary: the entry of every part in order, one byte each, or
    two with more than 256 entries) and error (squared distance to the entries).  The second holds whole numbers by
    part, entry and position: components times ``scale``, rounded down.  Codebooks start as the parts of the vectors
    with the smallest ids; ties go to the lower entry, and entries that no part chose stay as they are.

    Vectors that are null or empty or hold null or non-finite components are left out, and so are vectors of another
    length than the one with the smallest id.  Equal vectors get equal codes, whatever other columns the table has.  An
    empty table gives an empty result.  Only codebooks and their sums pass the driver.
    """
    usable = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    rows = vectors.select("vec_id", "label", "embedding").where(f"coalesce({usable}, false)")
    start = rows.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    key, label = rows.schema["vec_id"].dataType, rows.schema["label"].dataType
    result = StructType([StructField("vec_id", key), StructField("label", label), *StructType.fromDDL("code binary, error long")])
    if not start:
        return vectors.sparkSession.createDataFrame([], result), np.zeros((parts, 0, 0), np.int64)
    length = len(start[0]["embedding"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = np.array([r["embedding"] for r in start if len(r["embedding"]) == length])
    books = np.stack(np.split(scaled(first, scale), parts, axis=1))
    whole = StructType.fromDDL(", ".join([*(f"{n} array<int>" for n in ("component", *TREE, "nodes")), "radius array<double>"]))
    columns = StructType([StructField("vec_id", ArrayType(key)), StructField("label", ArrayType(label)), *whole])
    fields = rows.where(F.size("embedding") == length)
    trees = saved(map_arrow(fields, partial(_grow, parts=parts, scale=scale, size=tree_size, names=columns.names), columns), "vector-trees")
    width = length // parts
    sums = StructType.fromDDL(", ".join(["part long, entry long, points long", *(f"s{i} long" for i in range(width))]))
    for _ in range(rounds):
        found = map_arrow(trees, partial(_sums, books=books, names=sums.names), sums).groupBy("part", "entry")
        for row in found.agg(*(F.sum(c).alias(c) for c in sums.names[2:])).collect():  # at most one row per entry
            books[row["part"], row["entry"]] = np.array(row[3:]) // row["points"]
    return map_arrow(trees, partial(_codes, books=books, names=result.names), result), books


def code_report(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, code, error, label_error, codebooks_sha256) of every usable vector.

    ``code`` is written in hexadecimal, ``label_error`` is the error summed over the vectors with the same label (those
    without one together), and ``codebooks_sha256`` names the codebooks by the digest of their numbers.
    """
    codes, books = compress_vectors(vectors)
    codes = saved(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
