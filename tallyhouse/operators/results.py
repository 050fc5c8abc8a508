"""The business's result per month, over the sales ledger, the stock room, the shop and the expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL

FIGURES = {"ledger_revenue": MONEY_TOTAL, "stock_revenue": MONEY_TOTAL, "shop_revenue": MONEY_TOTAL, "stock_cost": MONEY_TOTAL, "expenses": "double"}
MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def monthly_results(figures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results per month, figures without a month) from rows of (month, and any of ``FIGURES``); a missing figure is 0."""
    dated = F.coalesce(F.col("month").rlike(MONTH), F.lit(False))
    sums = figures.filter(dated).groupBy("month").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in FIGURES.items()))
    earned = F.col("ledger_revenue") + F.col("stock_revenue") + F.col("shop_revenue") - F.col("stock_cost")
    source = F.coalesce(*(F.when(F.col(c).isNotNull(), c) for c in FIGURES))
    undated = figures.filter(~dated).select("month", source.alias("source"), F.coalesce(*(F.col(c).cast("double") for c in FIGURES)).alias("amount"))
    return sums.withColumn("result", earned.cast("double") - F.col("expenses")), undated


def gather(ledger: DataFrame, stock: DataFrame, shop: DataFrame, expenses: DataFrame) -> DataFrame:
    """One table of figures from valid sales, the gross profit report, paid shop sales and valid expenses."""
    month = F.date_format("sale_date", "yyyy-MM").alias("month")
    parts = [
        ledger.select(month, F.col("revenue").alias("ledger_revenue")),
        stock.select(F.col("year_month").alias("month"), F.col("revenue").alias("stock_revenue")),
        stock.select(F.col("year_month").alias("month"), F.col("cost").alias("stock_cost")),
        shop.select(month, F.col("revenue").alias("shop_revenue")),
        expenses.select("month", F.col("amount").alias("expenses")),
    ]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole
