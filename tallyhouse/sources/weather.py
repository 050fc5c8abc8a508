"""Stored weather API responses flattened to one row per reading.

A response is JSON text.  ``cod`` is read as text so that a quoted code and a
number both parse; only code 200 is a reading, anything else is a reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import title_words

PAYLOAD_SCHEMA = (
    "cod string, name string, sys struct<country: string>, "
    "main struct<temp: double, humidity: int>, weather array<struct<description: string>>"
)


def flatten_payloads(payloads: DataFrame, key: str = "event_id", payload: str = "payload") -> tuple[DataFrame, DataFrame]:
    """(city, country, temperature, humidity, description) per 200 response, and rejects."""
    parsed = payloads.select(key, payload, F.from_json(F.col(payload), PAYLOAD_SCHEMA).alias("p"))
    ok = F.col("p.cod") == "200"
    rows = parsed.filter(ok).select(
        key,
        F.col("p.name").alias("city"),
        F.col("p.sys.country").alias("country"),
        F.col("p.main.temp").alias("temperature"),
        F.col("p.main.humidity").alias("humidity"),
        title_words(F.get(F.col("p.weather"), 0)["description"]).alias("description"),
    )
    rejects = parsed.filter(~F.coalesce(ok, F.lit(False))).select(
        key, payload, F.coalesce(F.col("p.cod"), F.lit("unparsable")).alias("code")
    )
    return rows, rejects
