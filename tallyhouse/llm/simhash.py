"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint is cut into so few segments that of two fingerprints within the
allowed distance one segment differs by at most one bit.  Each segment is indexed
once per bit with that bit deleted, so an equality join on the variants brings
such fingerprints together; their whole distance is then verified.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import keyed_schema, map_arrow, saved
from tallyhouse.llm.components import components

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of UTF-8 ``text`` over its word shingles, repeats included; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends + 1 - lengths
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())],
        "<u8",
    )
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 255):  # sums of 255 bits fit a byte
        bits = np.unpackbits(hashes[part : part + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches, shingle_words, names):
    for batch in batches:
        prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=names)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Rows (id, fingerprint) with the fingerprint as a signed 64-bit number; null texts count as empty."""
    schema = keyed_schema(docs, id_col, "fingerprint long")
    run = partial(_fingerprints, shingle_words=shingle_words, names=[id_col, "fingerprint"])
    return map_arrow(docs.select(id_col, F.col(text_col).cast("string").cast("binary")), run, schema)


def _groups(batches):
    """Numpy columns of whole (key, cell) groups from rows sorted by them."""
    held = None
    for batch in batches:
        rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)])
        if not len(rows):
            continue
        held = rows if held is None else np.concatenate([held, rows])
        last = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
        if len(last):
            yield held[: last[-1] + 1]
            held = held[last[-1] + 1 :]
    if held is not None:
        yield held


def _link(batches, max_distance):
    """(member, representative) for members joined by links inside one cell; each cell's links are verified here."""
    for rows in _groups(batches):
        starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
        ends = np.r_[starts[1:], len(rows)]
        found = []
        for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            ids, prints = rows[s:e, 3], rows[s:e, 2].view(np.uint64)
            rest = np.argsort(ids, kind="stable")
            while len(rest) > 1:
                # Breadth-first from the smallest id left; what is reached leaves the list, so dense groups end soon.
                root, queue, rest = rest[0], [rest[0]], rest[1:]
                while queue and len(rest):
                    near = np.bitwise_count(prints[rest] ^ prints[queue.pop()]) <= max_distance
                    if near.any():
                        queue.extend(rest[near])
                        found += [(ids[i], ids[root]) for i in rest[near]]
                        rest = rest[~near]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _segments(prints: DataFrame, count: int) -> DataFrame:
    """Rows (segment, bits, fp, node): every fingerprint once per segment."""
    width = BITS // count
    parts = [f"struct({s} as segment, shiftrightunsigned(fp, {s * width}) & {(1 << width) - 1} as bits)" for s in range(count)]
    return prints.select("fp", "node", F.explode(F.expr(f"array({', '.join(parts)})")).alias("s")).select("s.*", "fp", "node")


def _variant_keys(width: int):
    """One key per bit of a segment, made of the segment number, the deleted bit and the bits that are left."""
    return F.explode(F.expr(f"transform(sequence(0, {width - 1}), i -> xxhash64(segment, i, bits & ~shiftleft(1L, i)))"))


def link_fingerprints(prints: DataFrame, max_distance: int = 3, block: int = 4096) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints within ``max_distance`` bits, transitively.

    ``prints`` has one row (fp, node) per distinct fingerprint.  Groups with a common variant of more than
    ``block`` rows are dealt out as pairs of blocks, so no task holds more than two blocks of one group.
    """
    segments = max_distance // 2 + 1
    while BITS % segments:
        segments += 1
    parts = _segments(prints, segments)
    variants = parts.select(_variant_keys(BITS // segments).alias("key"), "fp", "node")
    # A variant gathers two segment values, so only values above half a block can make a large group.
    common = parts.groupBy("segment", "bits").agg(F.count("*").alias("n")).where(F.col("n") > block // 2)
    heavy = saved(
        common.select(_variant_keys(BITS // segments).alias("key"), "n").groupBy("key")
        .agg(F.ceil((F.sum("n") + block // 2) / block).cast("int").alias("blocks")),
        "simhash-heavy",
    )
    dealt = variants.join(heavy, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    cells = dealt.withColumn("own", own).select(
        "key",
        F.explode(F.expr("transform(sequence(0, blocks - 1), j -> least(own, j) * blocks + greatest(own, j))")).alias("cell"),
        "fp",
        "node",
    )
    sorted_cells = cells.repartition("key", "cell").sortWithinPartitions("key", "cell")
    return map_arrow(sorted_cells, partial(_link, max_distance=max_distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_distance`` bits; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document itself included.  Null and empty texts have the
    fingerprint zero and link like others.  Rows with a null ``doc_id`` get a null component unless others share
    their fingerprint's component.  Repeated rows stay repeated.
    """
    prints = saved(fingerprints(docs, shingle_words=shingle_words), "simhash-prints")
    distinct = saved(
        prints.where("doc_id is not null").groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("node")),
        "simhash-distinct",
    )
    groups = components(link_fingerprints(distinct, max_distance), "a", "b")
    labelled = saved(
        distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")),
        "simhash-labels",
    )
    return prints.join(labelled, prints.fingerprint == labelled.fp, "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with the fingerprint as 16 lower-case hexadecimal digits."""
    found = near_duplicates(docs)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    All columns pass through; rows with a null doc_id stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_distance)
    return docs.join(found.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti")
