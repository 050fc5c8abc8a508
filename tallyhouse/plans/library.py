"""Library loans and stored weather readings, over tables the caller provides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import lending
from tallyhouse.plans.publish import publish_tables
from tallyhouse.sources.weather import flatten_payloads


def loan_replay(books: DataFrame, members: DataFrame, actions: DataFrame) -> DataFrame:
    """Outcome of each borrow and return with the book's holder after it."""
    outcomes, _ = lending.loan_replay(books, members, actions)
    return outcomes.select("event_id", "member_id", "isbn", "action", "outcome", "holder")


def library_holdings(spark: SparkSession, books: DataFrame, members: DataFrame, actions: DataFrame, output: str | None = None) -> DataFrame:
    """Members with the titles they hold; the book list with Available/Borrowed is published."""
    _, final = lending.loan_replay(books, members, actions)
    publish_tables(spark, "library_books", {"books": lending.book_status(books, final)}, output)
    return lending.holdings(books, members, final)


def weather_readings(spark: SparkSession, payloads: DataFrame, output: str | None = None) -> DataFrame:
    """Readings of 200 responses; other responses are published as rejects."""
    rows, rejects = flatten_payloads(payloads)
    publish_tables(spark, "weather_rejects", {"rejects": rejects}, output)
    return rows
