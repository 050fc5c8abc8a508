"""Stock-room state from the stock event log.

Events are ``(seq, ts, product_id, action, quantity, unit_price)`` with
action ``set`` (level := quantity), ``adjust`` (level += quantity) or
``sale`` (level -= quantity).  A NULL quantity changes nothing; there is no
floor, so levels may go negative.  Events of unknown products are ignored.

Final levels need no ordering at all: the level is the quantity of the last
``set`` plus every delta after it, which two partial aggregations compute.

The per-event ledger is a segmented running sum.  A plain window partitioned
by product would send a product holding a third of the log to one task, so
the scan runs in two levels: windows inside fixed ``seq`` ranges (chunks,
each bounded in size), then a window over the small per-chunk summaries to
carry each chunk's entry level, joined back on (product, chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.replay import range_width


def known_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Events whose product exists; the product ids are deduplicated first."""
    ids = products.select(F.col("id").alias("product_id")).distinct()
    return events.join(ids, "product_id", "left_semi")


def _signed(events: DataFrame) -> DataFrame:
    q = F.col("quantity")
    return events.withColumns(
        {
            "is_set": (F.col("action") == "set") & q.isNotNull(),
            "delta": F.when(q.isNull(), F.lit(0))
            .when(F.col("action") == "adjust", q)
            .when(F.col("action") == "sale", -q)
            .otherwise(F.lit(0))
            .cast("bigint"),
        }
    )


def current_stock(events: DataFrame) -> DataFrame:
    """(product_id, stock, last_updated) for products with at least one event."""
    e = _signed(events)
    last_set = e.groupBy("product_id").agg(
        F.max(F.when(F.col("is_set"), F.col("seq"))).alias("set_seq"),
        F.max_by(F.when(F.col("is_set"), F.col("quantity")), F.when(F.col("is_set"), F.col("seq"))).alias("set_qty"),
        F.max_by(F.when(F.col("quantity").isNotNull(), F.col("ts")), F.when(F.col("quantity").isNotNull(), F.col("seq"))).alias(
            "last_updated"
        ),
    )
    after = (
        e.join(last_set.select("product_id", "set_seq"), "product_id")
        .filter(F.col("set_seq").isNull() | (F.col("seq") > F.col("set_seq")))
        .groupBy("product_id")
        .agg(F.sum("delta").alias("moved"))
    )
    return last_set.join(after, "product_id", "left").select(
        "product_id",
        (F.coalesce(F.col("set_qty"), F.lit(0)) + F.coalesce(F.col("moved"), F.lit(0))).cast("bigint").alias("stock"),
        "last_updated",
    )


def stock_ledger(events: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Each event with the product's level and last update time right after it.

    ``chunk_width`` is the width of the ``seq`` ranges; by default the span of
    ``seq`` is split into a fixed number of ranges.
    """
    chunk_width = chunk_width or range_width(events, "seq")
    e = _signed(events).withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_width)).cast("bigint"))
    in_chunk = Window.partitionBy("product_id", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("seg", F.sum(F.col("is_set").cast("int")).over(in_chunk))
    in_seg = Window.partitionBy("product_id", "chunk", "seg").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    value = F.when(F.col("is_set"), F.col("quantity")).otherwise(F.col("delta"))
    e = e.withColumns(
        {
            "local": F.sum(value).over(in_seg),
            "local_ts": F.last(F.when(F.col("quantity").isNotNull(), F.col("ts")), ignorenulls=True).over(in_chunk),
        }
    )
    summary = e.groupBy("product_id", "chunk").agg(
        F.max(F.col("seg") > 0).alias("has_set"),
        F.max_by("local", "seq").alias("end_value"),
        F.max_by("local_ts", "seq").alias("end_ts"),
    )
    over_chunks = Window.partitionBy("product_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("seg2", F.sum(F.col("has_set").cast("int")).over(over_chunks))
    in_seg2 = Window.partitionBy("product_id", "seg2").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumns(
        {
            "level_end": F.sum("end_value").over(in_seg2),
            "ts_end": F.last("end_ts", ignorenulls=True).over(over_chunks),
        }
    )
    prev = Window.partitionBy("product_id").orderBy("chunk")
    entry = summary.select(
        "product_id",
        "chunk",
        F.coalesce(F.lag("level_end").over(prev), F.lit(0)).alias("entry_level"),
        F.lag("ts_end").over(prev).alias("entry_ts"),
    )
    joined = e.join(entry, ["product_id", "chunk"])
    return joined.select(
        "seq",
        "product_id",
        "action",
        "quantity",
        F.when(F.col("seg") > 0, F.col("local")).otherwise(F.col("entry_level") + F.col("local")).cast("bigint").alias("stock_after"),
        F.coalesce(F.col("local_ts"), F.col("entry_ts")).alias("last_updated"),
    )
