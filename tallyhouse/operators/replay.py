"""Ordered replays of event logs, parallel by key.

Two building blocks:

``carry_last`` gives every row the last non-NULL value of a column at or
before it (by an ordering column) within its key.  It is a prefix scan done
in two levels so one key holding a large share of the log still spreads
over many tasks: windows inside fixed ranges of the ordering column, then a
window over one summary row per (key, range).

``keyed_fold`` replays rules whose acceptance of an event depends on earlier
acceptances (a lockout counter, a stock that refuses orders).  Rows are
hash-partitioned by key and sorted by (key, order) inside each partition;
``mapInPandas`` then streams the sorted rows batch by batch through a small
Python step function, carrying the state of the current key across batch
boundaries.  Memory stays bounded by one Arrow batch plus one key's state;
all keys are replayed in parallel.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import ship_library

TARGET_RANGES = 65536
OUTPUT_BATCH = 8192


def range_width(df: DataFrame, order: str, target: int = TARGET_RANGES) -> int:
    """Width of ``order`` ranges that splits its whole span into about ``target`` ranges.

    One small aggregate (answered from Parquet statistics where possible);
    a key then holds at most one summary row per range, and each range of a
    key holds at most 1/target of the log's span.
    """
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 1
    return max(1, -(-(int(row["hi"]) - int(row["lo"]) + 1) // target))


def carry_last(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: Column,
    name: str,
    width: int | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Adds ``name`` = last non-NULL ``value`` among the key's rows up to this row.

    With ``inclusive=False`` the row itself is left out (strictly earlier rows).
    """
    width = width or range_width(df, order)
    d = df.withColumns({"_v": value, "_r": F.floor(F.col(order) / F.lit(width)).cast("bigint")})
    frame_end = 0 if inclusive else -1
    inner = Window.partitionBy(*keys, "_r").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    d = d.withColumn("_local", F.last("_v", ignorenulls=True).over(inner))
    summary = d.groupBy(*keys, "_r").agg(F.max_by(F.col("_v"), F.when(F.col("_v").isNotNull(), F.col(order))).alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    entry = summary.select(*keys, "_r", F.last("_end", ignorenulls=True).over(before).alias("_entry"))
    return d.join(entry, [*keys, "_r"]).withColumn(name, F.coalesce(F.col("_local"), F.col("_entry"))).drop(
        "_v", "_r", "_local", "_entry"
    )


def _running(df: DataFrame, keys: list[str], order: str, value: Column, name: str, width: int | None, total, join) -> DataFrame:
    """The two-level scan behind running totals: ``total`` inside ranges, then ``join`` with that of earlier ranges."""
    width = width or range_width(df, order)
    d = df.withColumns({"_v": value, "_r": F.floor(F.col(order) / F.lit(width)).cast("bigint")})
    inner = Window.partitionBy(*keys, "_r").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", total("_v").over(inner))
    totals = d.groupBy(*keys, "_r").agg(total("_v").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    entry = totals.select(*keys, "_r", total("_total").over(before).alias("_entry"))
    return d.join(entry, [*keys, "_r"]).withColumn(name, join(F.col("_entry"), F.col("_local"))).drop("_v", "_r", "_local", "_entry")


def running_sum(df: DataFrame, keys: list[str], order: str, value: Column, name: str, width: int | None = None) -> DataFrame:
    """Adds ``name`` = sum of ``value`` over the key's rows up to and including this row."""
    return _running(df, keys, order, value, name, width, F.sum, lambda entry, local: F.coalesce(entry, F.lit(0)) + local)


def running_min(df: DataFrame, keys: list[str], order: str, value: Column, name: str, width: int | None = None) -> DataFrame:
    """Adds ``name`` = smallest non-NULL ``value`` over the key's rows up to and including this row."""
    return _running(df, keys, order, value, name, width, F.min, F.least)


def _rows(batches: Iterable[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        cols = [batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in columns]
        yield from zip(*cols)


def keyed_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    columns: list[str],
    fold: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Replays each key's rows in ``order`` through ``fold``.

    ``fold(key, rows)`` receives the key tuple and an iterator over that
    key's rows (tuples of ``columns``, NULL as None) and yields output
    tuples; the key is prepended to each, and the result must match
    ``schema`` (a DDL string starting with the key columns).  Timestamps should be passed
    as epoch microseconds so they cross the Python boundary exactly.
    """
    spark = df.sparkSession
    ship_library(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    names = [f.strip().split(" ")[0] for f in _split_ddl(schema)]
    nkeys = len(keys)
    selected = df.select(*keys, *[c for c in columns if c not in keys]).repartition(n, *keys).sortWithinPartitions(*keys, *order)
    all_columns = keys + [c for c in columns if c not in keys]
    positions = [all_columns.index(c) for c in columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        rows = _rows(batches, all_columns)
        for key, group in itertools.groupby(rows, key=lambda r: r[:nkeys]):
            for result in fold(key, (tuple(r[p] for p in positions) for r in group)):
                out.append(key + tuple(result))
                if len(out) >= OUTPUT_BATCH:
                    yield _frame(out, names)
                    out = []
        if out:
            yield _frame(out, names)

    return selected.mapInPandas(run, schema)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    columns = list(zip(*rows))
    return pd.DataFrame({n: pd.Series(list(c), dtype=object) for n, c in zip(names, columns)})


def _split_ddl(schema: str) -> list[str]:
    parts, depth, current = [], 0, ""
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
        else:
            current += ch
    if current.strip():
        parts.append(current)
    return parts
