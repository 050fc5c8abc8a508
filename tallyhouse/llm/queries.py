"""Entry functions of (spark, tables folder) for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (
    decontaminate,
    embeddings,
    html_text,
    language,
    line_chunks,
    manifest,
    mixing,
    repeats,
    secrets,
    simhash,
    substrings,
    vector_codes,
)
from tallyhouse.tables import TableSource


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    return secrets.secret_report(TableSource(spark, root).documents)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return simhash.near_duplicate_report(TableSource(spark, root).documents)


def repeated_line_chunks(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the multi-line passages that occurred before."""
    docs = TableSource(spark, root).documents
    return line_chunks.drop_repeated_chunks(docs.select("doc_id", "text"), count_as="lines_removed")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents by source weights takes of each document."""
    return mixing.mix_report(TableSource(spark, root).documents)


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that occurred before, whatever their line breaks."""
    return substrings.drop_repeated_substrings(TableSource(spark, root).documents)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, whole or edited."""
    tables = TableSource(spark, root)
    return decontaminate.leaks(tables.documents, tables.benchmark)


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates and their group."""
    return embeddings.near_vectors(TableSource(spark, root).embeddings)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out quarter."""
    return language.label_languages(TableSource(spark, root).documents)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_main_text(TableSource(spark, root).pages)


def earlier_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    return repeats.drop_repeats(TableSource(spark, root).documents).drop("kept")


def vector_code_report(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as one byte for each quarter of it, with the error of that."""
    return vector_codes.code_report(TableSource(spark, root).embeddings)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A proof of every document against the root over all of them, checked on a partly altered copy."""
    return manifest.document_manifest(TableSource(spark, root).documents)
