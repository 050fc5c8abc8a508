"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def bought_together(lines: DataFrame, order: str, block: int = BLOCK) -> DataFrame:
    """Every pair of products that share an order, from order lines (``order``, product_id).

    The lines of a large order are dealt into blocks of about ``block`` lines, and every pair of blocks meets on its
    own, so one huge order is spread over many tasks.  Lift compares the shared orders with what chance would give.
    """
    held = lines.select(F.col(order).alias("order"), "product_id").distinct()
    sizes = held.groupBy("order").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = held.join(sizes, "order").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    a = dealt.select("order", F.col("own").alias("x"), F.col("other").alias("y"), F.col("product_id").alias("product_a"))
    b = dealt.select("order", F.col("other").alias("x"), F.col("own").alias("y"), F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["order", "x", "y"]).filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    per_product = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = held.agg(F.count_distinct("order").alias("_total"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_both") * F.col("_total") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.crossJoin(total).select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
