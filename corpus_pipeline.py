"""Prepares a training corpus from the documents table, stage by stage.

``run(spark, folder)`` reads ``documents`` and applies the stages in order; each
stage's result is written as Parquet and read back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import decontaminate, language, line_chunks, mixing, simhash
from tallyhouse.llm.common import saved
from tallyhouse.tables import TableSource


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without letters and texts in no language that the labelled documents teach."""
    return language.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts multi-line passages that occurred before out of the texts and counts their characters anew."""
    kept = line_chunks.drop_repeated_chunks(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item, whole or edited."""
    return decontaminate.drop_leaks(docs, TableSource(spark, folder).benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deals blocks of the documents out to shuffled shards, sources weighted."""
    return mixing.mixed_blocks(docs)


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The finished mix of all documents in ``folder``."""
    docs = TableSource(spark, folder).documents
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
