"""Monthly sales totals per product, category and region, kept current as sale files arrive.

Every batch of new files is added up on its own and its totals are written into the batch's folder; totals of different
batches simply add up.  The ledger itself is never read again.  A batch repeated after a failure rewrites its own folder,
so nothing is lost or counted twice, and sales dated long ago count in their own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL, sum_money
from tallyhouse.operators.sales import valid_sales
from tallyhouse.streaming.state import write_batches, written_rows

KEYS = ["year_month", "product", "category", "region"]
SALES_SCHEMA = (
    "sale_id string, sale_date date, product string, category string, quantity bigint, unit_price decimal(18,2), "
    "revenue decimal(18,2), customer_id string, region string"
)
TOTALS_SCHEMA = "year_month string, product string, category string, region string, number_of_sales bigint, total_quantity bigint, total_revenue decimal(38,2)"


def partial_totals(sales: DataFrame) -> DataFrame:
    """Totals of the valid sales; a missing month, product, category or region is a group of its own."""
    months = valid_sales(sales).withColumn("year_month", F.date_format("sale_date", "yyyy-MM"))
    return months.groupBy(*KEYS).agg(
        F.count("*").alias("number_of_sales"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"), sum_money("revenue").alias("total_revenue")
    )


def run_sales_mart(spark: SparkSession, sales_path: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Adds every sale file that arrived since the last run and returns the totals."""
    reader = spark.readStream.schema(SALES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    write_batches(reader.parquet(sales_path), f"{output}/totals", checkpoint, mode="append", prepare=partial_totals).awaitTermination()
    return written_rows(spark, f"{output}/totals", TOTALS_SCHEMA).groupBy(*KEYS).agg(
        F.sum("number_of_sales").alias("number_of_sales"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
    )
