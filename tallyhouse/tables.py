"""Access to the business tables stored as Parquet under one folder.

Each table lives at ``<root>/<name>.parquet``.  Reads stay lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan of every query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableSource:
    """Named tables under a folder, read on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
