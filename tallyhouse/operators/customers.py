"""Customers by their sales: value scores and how many of them come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL, sum_money
from tallyhouse.operators.ids import rows_below
from tallyhouse.session import durable

SCORES = 5


def _score(customers: DataFrame, worth: Column, total: int) -> Column:
    """1 + floor(SCORES * w / total), where w customers are worth strictly less.

    Customers are counted per distinct value, so equal ones share a score and no task holds all of them.  The few
    values at which the score goes up then score every customer without a join.
    """
    counts = customers.select(worth.alias("worth")).groupBy("worth").agg(F.count("*").alias("n"))
    scored = rows_below(counts, "worth", "n", "below").withColumn("score", F.floor(F.col("below") * SCORES / total) + 1)
    steps = scored.groupBy("score").agg(F.min("worth").alias("least")).orderBy("score").collect()  # at most SCORES rows
    score = F.lit(1)
    for step in steps:
        score = F.when(worth >= F.lit(step["least"]), F.lit(int(step["score"]))).otherwise(score)
    return score.cast("int")


def customer_values(valid: DataFrame) -> DataFrame:
    """Sales history of every customer with scores from 1 (worst) to 5 for recency, frequency and revenue."""
    latest = valid.agg(F.max("sale_date").alias("_latest"))
    customers = valid.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count("*").alias("sales"),
        sum_money("revenue").alias("revenue"),
    )
    customers = durable(customers.crossJoin(latest).withColumn("recency_days", F.date_diff("_latest", "last_sale")).drop("_latest"))
    total = customers.count()
    # A customer without any dated sale counts as the longest away.
    recent = F.coalesce(-F.col("recency_days"), F.lit(-(2**31)))
    return customers.select(
        "*",
        _score(customers, recent, total).alias("recency_score"),
        _score(customers, F.col("sales"), total).alias("frequency_score"),
        _score(customers, F.col("revenue"), total).alias("revenue_score"),
    )


def score_groups(values: DataFrame) -> DataFrame:
    """Customers and revenue per combination of scores."""
    return values.groupBy("recency_score", "frequency_score", "revenue_score").agg(
        F.count("*").alias("customers"), sum_money("revenue").alias("revenue")
    )


def cohort_retention(valid: DataFrame) -> DataFrame:
    """Per month of first sale and months since: customers who bought again, and their revenue."""
    dated = valid.filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    month = F.year("sale_date") * 12 + F.month("sale_date")
    monthly = dated.groupBy("customer_id", month.alias("month")).agg(sum_money("revenue").alias("revenue"))
    firsts = monthly.groupBy("customer_id").agg(F.min("month").alias("first"))
    cells = monthly.join(firsts, "customer_id").groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast(MONEY_TOTAL).alias("revenue")
    )
    sizes = cells.filter("months_since = 0").select("first", F.col("active_customers").alias("cohort_size"))
    year, of_year = F.floor((F.col("first") - 1) / 12), F.pmod(F.col("first") - 1, F.lit(12)) + 1
    return cells.join(sizes, "first").select(
        F.format_string("%04d-%02d", year, of_year).alias("cohort"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct"),
        "revenue",
    )
