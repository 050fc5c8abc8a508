"""Dense, reproducible numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task,
and over a window partitioned by a hot key moves that key into one task.
Instead rows are range-partitioned on (key, ordering), so a large key is
spread over several partitions; rows are numbered inside each partition and
shifted by the row counts that earlier partitions hold for the same key.
The count table has at most one row per (partition, key) that occurs in it.

The range-partitioned rows are read twice (for the counts and for the
numbering), and range boundaries come from sampling, which may differ
between two evaluations of a shuffled input; the partitioned rows are
therefore written once with a reliable ``checkpoint()`` and both reads use
that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import durable


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def number_rows(
    df: DataFrame,
    order: list,
    name: str,
    keys: list[str] | None = None,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = start, start+1, ... per key group following ``order``.

    ``order`` should make the order total (end with a unique column) so the
    numbering is reproducible.
    """
    keys = keys or []
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sort = _cols(keys) + _cols(order)
    ranged = durable(df.repartitionByRange(n, *sort).withColumn("_part", F.spark_partition_id()))
    inner = Window.partitionBy("_part", *keys).orderBy(*_cols(order))
    local = ranged.withColumn("_local", F.row_number().over(inner))
    counts = local.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, ["_part", *keys])
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def with_sequence(df: DataFrame, order_cols: list, name: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = start, start+1, ... over the whole DataFrame following ``order_cols``."""
    return number_rows(df, order_cols, name, None, start, partitions)


def rows_below(counts: DataFrame, value: str, count: str, name: str) -> DataFrame:
    """Adds ``name`` = sum of ``count`` over all smaller ``value``s; ``counts`` holds every value once.

    Values are dealt out by ranges, summed inside each, and shifted by what the ranges before hold.
    """
    ranged = durable(counts.repartitionByRange(value).withColumn("_part", F.spark_partition_id()))
    inner = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum(count).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    total = F.col("_offset") + F.coalesce(F.sum(count).over(inner), F.lit(0))
    return ranged.join(offsets, "_part").withColumn(name, total).drop("_part", "_offset")
