"""Declared-constraint audits: key, unique, not-null and foreign-key rules.

Each check is an aggregation or a semi/anti join, so it runs in parallel on
any table size; every violating row is listed as
``(table_name, rule, column, row_key)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["table_name", "rule", "column", "row_key"]


def _rows(df: DataFrame, table: str, rule: str, column: str, key) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column"),
        (F.col(key) if isinstance(key, str) else key).cast("string").alias("row_key"),
    )


def repeated_values(df: DataFrame, table: str, column: str, rule: str, key: str | None = None) -> DataFrame:
    """One row per row whose ``column`` value is held by more than one row."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    repeated = df.join(counts.select(column), column, "left_semi")
    return _rows(repeated, table, rule, column, key or column)


def primary_key(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    return repeated_values(df, table, key, "primary_key", key)


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    return repeated_values(df, table, column, "unique")


def not_null(df: DataFrame, table: str, column: str, key: str = "id") -> DataFrame:
    return _rows(df.filter(F.col(column).isNull()), table, "not_null", column, key)


def foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str = "id", key: str = "id") -> DataFrame:
    parents = parent.select(F.col(parent_key).alias(column)).distinct()
    orphans = child.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return _rows(orphans, table, "foreign_key", column, key)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)
