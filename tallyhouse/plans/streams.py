"""Streaming twins of batch reports: each takes a folder of event files that keeps receiving files.

Every run processes the files available now and resumes from its checkpoint
folder, so calling it again after a stop or after new files arrive continues
where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import scratch_dir
from tallyhouse.streaming import lockout, sales_mart, stock, views
from tallyhouse.tables import TableSource


def _dirs(spark: SparkSession, purpose: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    output = output or scratch_dir(spark, purpose)
    return output, checkpoint or f"{output}/_checkpoints"


def stream_view_counts(spark: SparkSession, root: str, hits_path: str, output: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    output, checkpoint = _dirs(spark, "view-counts", output, checkpoint)
    return views.run_view_counts(spark, hits_path, TableSource(spark, root).blog_posts, output, checkpoint, files_per_batch)


def stream_stock_levels(spark: SparkSession, root: str, events_path: str, threshold: int = 5, output: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    output, checkpoint = _dirs(spark, "stock-levels", output, checkpoint)
    return stock.run_stock_levels(spark, events_path, TableSource(spark, root).stock_products, output, checkpoint, threshold, files_per_batch)


def stream_login_lockout(spark: SparkSession, root: str, events_path: str, output: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    output, checkpoint = _dirs(spark, "login-outcomes", output, checkpoint)
    return lockout.run_login_outcomes(spark, events_path, TableSource(spark, root).shop_users, output, checkpoint, files_per_batch)


def sales_mart_job(spark: SparkSession, sales_path: str, output: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    output, checkpoint = _dirs(spark, "sales-mart", output, checkpoint)
    return sales_mart.run_sales_mart(spark, sales_path, output, checkpoint, files_per_batch)
