"""Removal of repeated multi-line passages by content-defined line chunks.

A rolling hash over the hashes of neighbouring lines chooses chunk boundaries, so
that inserted or deleted lines shift no boundary further on.  Chunks of two or
more lines that occur again, in another document or the same one, are removed but
for their first occurrence.  Grouping by the chunk's own bytes proves equality.
Runs too short to hold a whole chunk are found by their pairs of neighbouring lines, grouped by their bytes as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import saved


def _chunked(docs: DataFrame, window: int) -> DataFrame:
    """Adds ``_chunks``: the document cut into arrays of whole lines, each with the number of its first line.

    A chunk ends after a line where the hash over the last ``window`` line hashes is smaller than at the lines next
    to it.  Such ends lie two lines apart or more, three on average, and depend on nearby lines only.
    """
    hashed = docs.withColumn("_lines", F.split("text", "\n")).withColumn(
        "_hashes", F.transform("_lines", lambda line: F.xxhash64(line))
    )
    rolled = ", ".join(f"get(_hashes, i - {k})" for k in range(window))
    ends = hashed.withColumn("_rolled", F.expr(f"transform(_hashes, (h, i) -> xxhash64({rolled}))")).withColumn(
        "_ends",
        F.expr(
            "filter(sequence(0, size(_lines) - 1), i -> i = size(_lines) - 1"
            " or (get(_rolled, i) < get(_rolled, i - 1) and get(_rolled, i) <= get(_rolled, i + 1)))"
        ),
    )
    # Exploded as "outer": for plain explodes the optimizer adds a filter that evaluates these arrays per element.
    return ends.withColumn(
        "_chunks",
        F.expr(
            "transform(_ends, (e, k) -> if(k = 0, struct(0 as line, slice(_lines, 1, e + 1) as lines),"
            " struct(_ends[k - 1] + 1 as line, slice(_lines, _ends[k - 1] + 2, e - _ends[k - 1]) as lines)))"
        ),
    ).drop("_lines", "_hashes", "_rolled", "_ends")


def _places(docs: DataFrame, window: int) -> DataFrame:
    """Rows (doc_id, version, line, lines): every chunk with two or more lines of text; ``version`` tells texts of one doc_id apart.

    Chunks of just two lines are left to ``_pairs``, which holds each of them.
    """
    chunks = _chunked(docs.select("doc_id", "text"), window)
    return chunks.select("doc_id", F.xxhash64("text").alias("version"), F.explode_outer("_chunks").alias("chunk")).select("doc_id", "version", "chunk.*").where(
        "size(lines) > 2 and size(filter(lines, l -> trim(l) != '')) > 1"
    )


def repeated_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Rows (digest, first_doc, first_line): chunks that occur more than once, with their first occurrence.

    Chunks are grouped by their own bytes.  The first occurrence is the smallest (doc_id, line); the 128-bit
    digest names the chunk from there on.
    """
    same = (
        _places(docs, window).groupBy(F.array_join("lines", "\n").alias("text"))
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first"))
        .where("n > 1 and trim(text) != ''")
    )
    return same.select(F.md5("text").alias("digest"), F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line"))


def _pairs(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, version, line, last, text): each line with text, joined to the next such line."""
    lines = F.transform(F.split("text", "\n"), lambda text, i: F.struct(i.alias("line"), text.alias("text")))
    full = docs.select("doc_id", F.xxhash64("text").alias("version"), F.filter(lines, lambda x: F.trim(x["text"]) != "").alias("full"))
    zipped = full.select("doc_id", "version", F.explode_outer(F.arrays_zip(F.col("full").alias("a"), F.expr("slice(full, 2, size(full))").alias("b"))).alias("pair"))
    return zipped.where("pair.b is not null").select(
        "doc_id", "version", F.col("pair.a.line").alias("line"), F.col("pair.b.line").alias("last"), F.concat_ws("\n", "pair.a.text", "pair.b.text").alias("text")
    )


def repeated_lines(docs: DataFrame, window: int = 2) -> DataFrame:
    """Rows (doc_id, version, line, last): stretches of two or more lines that occurred before."""
    repeats = saved(repeated_chunks(docs, window), "line-repeats")
    places = _places(docs, window).select("doc_id", "version", "line", F.expr("line + size(lines) - 1").alias("last"), F.md5(F.array_join("lines", "\n")).alias("digest"))
    chunks = places.join(repeats, "digest").where("doc_id > first_doc or (doc_id = first_doc and line > first_line)")
    same = _pairs(docs).groupBy("text").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line", "last")).alias("first")).where("n > 1")
    known = saved(same.select(F.md5("text").alias("digest"), F.col("first.doc_id").alias("first_doc"), F.col("first.last").alias("first_last")), "line-pairs")
    # In a row of equal lines the pairs overlap; those that reach into the first one stay.
    pairs = _pairs(docs).withColumn("digest", F.md5("text")).drop("text").join(known, "digest").where("doc_id > first_doc or (doc_id = first_doc and line > first_last)")
    stretch = ["doc_id", "version", "line", "last"]
    return chunks.select(*stretch).unionByName(pairs.select(*stretch))


def drop_repeated_chunks(docs: DataFrame, window: int = 2, count_as: str | None = None) -> DataFrame:
    """``docs`` with repeated passages of two or more lines removed from ``text``; ``count_as`` adds the number of lines removed.

    Needs the columns ``doc_id`` and ``text``; all others pass through.  Only the first occurrence of a passage
    (smallest doc_id, then position) stays.  A line whose neighbours are not repeated with it stays, and so does the
    first occurrence of every line.  Blank lines between two lines make no difference.  A null text stays
    null; rows that repeat a doc_id count as one place, so exact copies of a row keep the same text.
    """
    drops = (
        repeated_lines(docs, window)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("line", "last")))).alias("_drops"))
    )
    # One struct holds the row, so that its columns may have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    joined = rows.join(drops, (F.col("_row.doc_id") == F.col("_doc")) & (F.xxhash64("_row.text") == F.col("_version")), "left")
    kept = F.array_join(F.expr("filter(split(_row.text, '\\n'), (l, i) -> not array_contains(_drops, i))"), "\n")
    changed = F.col("_drops").isNotNull()
    return joined.select(
        *[F.when(changed, kept).otherwise(F.col("_row.text")).alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns],
        *([F.when(changed, F.size("_drops")).otherwise(0).alias(count_as)] if count_as else []),
    )
