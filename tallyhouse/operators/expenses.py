"""Expense ledger validation and monthly totals.

An amount is valid when, stripped of surrounding white space, it is a plain
number (sign, digits, optional fraction, optional exponent); NaN,
infinities, thousands separators and currency signs are rejected.  The month
is the first seven characters of the entry date exactly as typed; a missing
or empty date is rejected.  Negative amounts count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_plain_number, percent
from tallyhouse.functions.text import strip_unicode


def classify(entries: DataFrame) -> DataFrame:
    """Adds ``amount_value`` (double), ``month`` and ``reject_reason``."""
    value = parse_plain_number("amount")
    month = F.substring(F.col("entry_date"), 1, 7)
    reason = F.when(value.isNull(), F.lit("bad_amount")).when(
        F.coalesce(F.col("entry_date"), F.lit("")) == "", F.lit("bad_date")
    )
    return entries.withColumns({"amount_value": value, "month": month, "reject_reason": reason})


def clean_and_rejects(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = classify(entries)
    keep = [c for c in ["line_no", "entry_date"] if c in entries.columns]
    clean = checked.filter(F.col("reject_reason").isNull()).select(
        *keep, F.col("amount_value").alias("amount"), "category", "note", "month"
    )
    rejects = checked.filter(F.col("reject_reason").isNotNull()).select(
        *[c for c in entries.columns], "reject_reason"
    )
    return clean, rejects


def monthly_totals(clean: DataFrame) -> DataFrame:
    """(month, total, entries) over valid rows, months ascending."""
    return clean.groupBy("month").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("entries")).orderBy("month")


def category_totals(clean: DataFrame) -> DataFrame:
    """Per month and category (stripped, lower-cased): total, entries and percent of the month's total."""
    category = F.lower(strip_unicode("category")).alias("category")
    totals = clean.groupBy("month", category).agg(F.sum("amount").alias("total"), F.count("*").alias("entries"))
    months = totals.groupBy("month").agg(F.sum("total").alias("_month"))
    return totals.join(months, "month").withColumn("share_pct", percent("total", "_month")).drop("_month")
