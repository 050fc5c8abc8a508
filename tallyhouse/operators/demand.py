"""Demand forecasts per product, learned from its daily sales.

Units are first added up per product and day, so a product's history is at most one row per day.  Each product then
gets its own model: a level (the mean of its latest weeks) with or without a weekday profile.  Which one, and over how
many weeks, is decided by forecasting the four weeks before the end of its history several times over.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import ship_library

HORIZON = 28
WINDOWS = (28, 56, 112, 224, 448)
TRIALS = 3


def _predict(units: np.ndarray, window: int, weekly: bool) -> np.ndarray:
    """The next days' units after ``units``, a gapless daily series."""
    recent = units[-window:]
    level = recent.mean()
    ahead = np.full(HORIZON, level)
    if weekly and level > 0:
        # Each weekday's share of the level, drawn towards an even one by a month of such weekdays.
        weekday = np.arange(len(recent)) % 7
        sums, days = np.bincount(weekday, recent, 7), np.bincount(weekday, minlength=7)
        profile = (sums + 4 * level) / (days + 4) / level
        ahead *= profile[(len(recent) + np.arange(HORIZON)) % 7]
    return ahead


def forecast_days(units: np.ndarray) -> np.ndarray:
    """Expected units on each of the ``HORIZON`` days after ``units``, by the model that did best before."""
    ends = [len(units) - HORIZON * k for k in range(1, TRIALS + 1) if len(units) - HORIZON * k >= HORIZON]
    models = [(w, weekly) for w in WINDOWS for weekly in (False, True)]
    if not ends:
        return _predict(units, WINDOWS[-1], False)
    errors = [sum(((_predict(units[:e], *m) - units[e : e + HORIZON]) ** 2).sum() for e in ends) for m in models]
    return _predict(units, *models[int(np.argmin(errors))])


def _forecast(days: pd.DataFrame, last: int) -> pd.DataFrame:
    """Rows for the last four weeks up to day ``last``, learned from before, and for the four weeks to come."""
    first, tested = int(days["day"].min()), last - HORIZON + 1
    units = np.zeros(last - first + 1)
    units[days["day"] - first] = days["units"]
    parts = []
    for start in (tested, last + 1):
        if first < start:
            ahead = np.arange(start, start + HORIZON)
            actual = units[ahead - first] if start == tested else np.full(HORIZON, np.nan)
            parts.append(pd.DataFrame({"day": ahead, "forecast": forecast_days(units[: start - first]), "actual": actual}))
    found = pd.concat(parts)
    found.insert(0, "product", days["product"].iloc[0])
    found["actual"] = found["actual"].astype("Int64")
    return found


def forecasts(valid: DataFrame) -> DataFrame:
    """(product, day, forecast, actual) for the last 28 days with sales and, without actual units, the 28 days after.

    Days without sales count as zero.  Products first sold in the last 28 days have forecasts for the days after only.
    """
    dated = valid.filter(F.col("product").isNotNull() & F.col("sale_date").isNotNull())
    ship_library(valid.sparkSession)
    daily = dated.groupBy("product", F.unix_date("sale_date").alias("day")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    last = dated.agg(F.max(F.unix_date("sale_date"))).first()[0]
    found = daily.groupBy("product").applyInPandas(partial(_forecast, last=last), "product string, day int, forecast double, actual long")
    return found.withColumn("day", F.date_from_unix_date("day"))
