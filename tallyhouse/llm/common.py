"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.session import scratch_dir, ship_library

#: Characters that separate words: the space and the ASCII control blanks.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and returns the written table.

    Later stages read files that survive a lost executor, and their plans
    start from plain scans, so adaptive execution can split skewed joins.
    """
    path = f"{scratch_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with this package made importable in the workers."""
    ship_library(df.sparkSession)
    return df.mapInArrow(fn, schema)


def keyed_schema(df: DataFrame, key: str, columns: str) -> StructType:
    """The key column of ``df`` followed by ``columns`` in DDL form."""
    return StructType([StructField(key, df.schema[key].dataType), *StructType.fromDDL(columns)])


def word_count(text):
    """Number of blank-separated words of a text column; null counts as none."""
    blanks = "".join(chr(c) for c in (9, 10, 11, 12, 13))
    spaced = F.trim(F.translate(text, blanks, " " * 5))
    return F.when(F.length(spaced) > 0, F.size(F.split(spaced, " +"))).otherwise(0).cast("long")
