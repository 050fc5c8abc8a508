"""Substring deduplication by content-defined chunks.

A gear rolling hash over the last 32 bytes chooses chunk ends from the content
alone, so insertions shift no later boundary.  Chunks are compared by digest; a
run of chunks that occurred before is cut out of the later text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import keyed_schema, map_arrow, saved

#: One random number per byte value, from a fixed seed.
GEAR = np.random.default_rng(2016).integers(0, 1 << 32, 256, dtype=np.uint32)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest number in each window of ``width`` values, by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def chunk_ends(text: bytes, reach: int = 24) -> list[int]:
    """Ends of the chunks of ``text``: where the gear hash is smallest among all places up to ``reach`` bytes away.

    So ends lie more than ``reach`` bytes apart, twice that on average, and each depends on nearby bytes only: a
    shared passage is cut alike in every text, whatever comes before it.  A short pattern that goes on and on has
    many equal smallest places; those too close to the last end are skipped, which leaves equal chunks.
    """
    if not text:
        return []
    gear = GEAR[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # each pass doubles the bytes that a hash covers
        gear[step:] = gear[step:] + (gear[:-step] << np.uint32(step))
    beyond = np.full(reach, np.iinfo(np.uint32).max, np.uint32)
    lowest = _lowest(np.concatenate([beyond, gear, beyond]), reach)
    ends: list[int] = []
    for end in (np.flatnonzero((gear <= lowest[: len(gear)]) & (gear <= lowest[reach + 1 :])) + 1).tolist():
        if not ends or end - ends[-1] > reach:
            ends.append(end)
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    # An end within a character moves behind it.
    return sorted({next((e for e in range(end, len(text)) if text[e] & 0xC0 != 0x80), len(text)) for end in ends})


def digests(text: bytes, ends: list[int]) -> list[bytes]:
    """A 128-bit digest per chunk."""
    return [xxhash.xxh3_128_digest(text[s:e]) for s, e in zip([0, *ends], ends)]


def _chunks(batches, names):
    for batch in batches:
        ids, found = [], []
        for i, text in enumerate(batch.column(1)):
            text = text.as_py() or b""
            own = set(digests(text, chunk_ends(text)))
            found.extend(own)
            ids.extend([i] * len(own))
        halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], names=names
        )


def _cut(batches, least_run, names):
    for batch in batches:
        texts, removed, spans, sizes = [], [], [], []
        for text, seen in zip(batch.column(1), batch.column(2)):
            text = text.as_py()
            whole = text or b""
            ends = chunk_ends(whole)
            earlier = {a.to_bytes(8, "little", signed=True) + b.to_bytes(8, "little", signed=True) for a, b in zip(*[iter(seen.as_py() or ())] * 2)}
            own, before = set(), None
            cuts, start = [], 0  # maximal runs of repeated chunks
            for end, digest in zip(ends, digests(whole, ends)):
                if digest in earlier or (digest in own and digest != before):
                    if cuts and cuts[-1][1] == start:
                        cuts[-1][1] = end
                    else:
                        cuts.append([start, end])
                own.add(digest)
                start, before = end, digest
            cuts = [c for c in cuts if c[1] - c[0] >= least_run or c == [0, len(whole)]]
            rest = b"".join(whole[s:e] for s, e in zip([0, *(c[1] for c in cuts)], [*(c[0] for c in cuts), len(whole)]))
            texts.append(None if text is None else rest.decode())
            sizes.append(len(whole))
            removed.append(sum(e - s for s, e in cuts))
            spans.append(len(cuts))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            names=names,
        )


def drop_repeated_substrings(docs: DataFrame, least_run: int = 100) -> DataFrame:
    """Rows (doc_id, text, n_bytes, n_removed, n_spans): every text without passages that occurred before.

    A chunk is a repeat if it is in a document with a smaller doc_id or earlier in the same text, but not if it only
    goes on with a pattern, like a row of dashes; runs of repeats of ``least_run`` bytes or more are removed, and
    shorter ones that are the whole text.  Null texts stay null, empty ones empty; rows that repeat a doc_id are
    judged by the same earlier documents.  Only doc_id and text are read.
    """
    source = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    chunks = map_arrow(source, partial(_chunks, names=["doc_id", "d1", "d2"]), keyed_schema(docs, "doc_id", "d1 long, d2 long"))
    first = saved(
        chunks.groupBy("d1", "d2").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1").drop("n"), "chunk-repeats"
    )
    later = chunks.join(first, ["d1", "d2"]).where("first_doc < doc_id")
    seen = later.groupBy(F.col("doc_id").alias("_doc")).agg(F.flatten(F.collect_list(F.array("d1", "d2"))).alias("seen"))
    joined = source.join(seen, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "seen")
    columns = "text string, n_bytes long, n_removed long, n_spans long"
    names = ["doc_id", "text", "n_bytes", "n_removed", "n_spans"]
    return map_arrow(joined, partial(_cut, least_run=least_run, names=names), keyed_schema(docs, "doc_id", columns))
