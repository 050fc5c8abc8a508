"""The monthly result over all parts of the business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import expenses, inventory, results, sales, shop
from tallyhouse.plans.publish import JobRun
from tallyhouse.plans.shop import current_replay
from tallyhouse.tables import TableSource


def monthly_results_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the monthly results and the sales and expenses that belong to no month."""
    t = TableSource(spark, root)
    clean, _ = expenses.clean_and_rejects(t.expense_entries)
    paid = shop.paid_sales(current_replay(spark, root, output), t.shop_products)
    figures = results.gather(sales.valid_sales(t.sale_records), inventory.gross_profit(t.stock_products, t.stock_events), paid, clean)
    monthly, undated = results.monthly_results(figures)
    run = JobRun(spark, "monthly_results", output)
    run.write(monthly, "results")
    run.write(undated, "undated")
    run.publish()
    columns = ["month", "ledger_revenue", "stock_revenue", "shop_revenue", "stock_cost", "expenses", "result"]
    return run.read("results").select(columns)
