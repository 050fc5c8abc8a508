"""Sales reports over the ``sale_records`` table under a folder.

Each function takes the session and the folder holding the tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import customers, demand
from tallyhouse.operators import sales as ops
from tallyhouse.plans.publish import JobRun, publish_tables
from tallyhouse.sources.sales_csv import read_sales_csv, read_sales_text, write_sales_csv
from tallyhouse.tables import TableSource


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return TableSource(spark, root).sale_records


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return ops.valid_sales(_sales(spark, root))


def sales_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    return _valid(spark, root)


def sales_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return ops.calendar_features(_sales(spark, root))


def sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_profile(_valid(spark, root))


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_kpis(_valid(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_summary(_valid(spark, root))


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.yearly_summary(_valid(spark, root))


def average_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.average_monthly_revenue(_valid(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_performance(_valid(spark, root))


def region_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.region_revenue(_valid(spark, root))


def weekday_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekday_revenue(_valid(spark, root))


def quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.quarterly_revenue(_valid(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    return ops.top_products(_valid(spark, root), "revenue", top_n)


def top_products_by_quantity(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    return ops.top_products(_valid(spark, root), "quantity", top_n)


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_growth(_valid(spark, root))


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.yoy_growth(_valid(spark, root))


def best_worst_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.best_worst_month(_valid(spark, root))


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.revenue_trend(_valid(spark, root))


def revenue_concentration(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    return ops.revenue_concentration(_valid(spark, root), top_n)


def category_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_share(_valid(spark, root))


def revenue_leaders(spark: SparkSession, root: str) -> DataFrame:
    return ops.revenue_leaders(_valid(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.executive_summary(_valid(spark, root))


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_monthly_customers(_valid(spark, root))


def customer_value_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Scores every customer and publishes customers and revenue per combination of scores."""
    run = JobRun(spark, "customer_value", output)
    run.write(customers.customer_values(_valid(spark, root)), "customers")
    run.write(customers.score_groups(run.read("customers")), "score_groups")
    run.publish()
    return run.read("customers")


def sales_cleanup_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the clean ledger and the sales to review, whose versions contradict each other."""
    run = JobRun(spark, "sales_cleanup", output)
    clean, review = ops.clean_ledger(_sales(spark, root))
    run.write(clean.select(*ops.SALE_COLUMNS), "sales")
    run.write(review.select(*ops.SALE_COLUMNS), "review")
    run.publish()
    return run.read("sales")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(_valid(spark, root))


def demand_forecast(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Forecasts of the last four weeks beside what was sold; those of the four weeks to come are published."""
    run = JobRun(spark, "demand_forecast", output)
    run.write(demand.forecasts(_valid(spark, root)), "days")
    tested = run.read("days").filter(F.col("actual").isNotNull())
    run.write(run.read("days").filter(F.col("actual").isNull()).drop("actual"), "forecast")
    run.publish()
    return tested


def dashboard_series(spark: SparkSession, root: str) -> DataFrame:
    return ops.dashboard_series(_valid(spark, root))


def insights_table(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    return ops.insights_table(_valid(spark, root), top_n)


def sales_report_lines(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    return ops.sales_report_lines(_valid(spark, root), top_n)


def currency_convert(spark: SparkSession, root: str, rate: float = 83.2) -> DataFrame:
    return ops.currency_convert(_sales(spark, root), rate)


def sales_validation_audit(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Rows flagged per quality rule; the flagged rows and their rules are published as a quarantine table."""
    sales = _sales(spark, root)
    flagged = ops.flag_sale_quality(sales).filter(F.size("rules") > 0)
    publish_tables(spark, "sales_quarantine", {"quarantine": flagged}, output)
    return ops.sales_validation_audit(sales)


def sales_csv_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes sale_records as a folder of headered CSV files and returns the written fields as text.

    Each run writes a new folder and then points the export at it, so a rerun
    replaces what readers see.
    """
    run = JobRun(spark, "sales_csv_export", output)
    write_sales_csv(_sales(spark, root), run.path("sales"))
    run.publish()
    return read_sales_text(spark, run.path("sales"))


def sales_csv_scan(spark: SparkSession, csv_path: str, output: str | None = None) -> DataFrame:
    """Typed sale rows of a folder of sales CSV files; unparsable lines are published with their raw text."""
    typed, rejects = read_sales_csv(spark, csv_path)
    publish_tables(spark, "sales_csv_rejects", {"rejects": rejects}, output)
    return typed


REPORT_TABLES = {
    "monthly": ops.monthly_summary,
    "yearly": ops.yearly_summary,
    "category": ops.category_performance,
    "region": ops.region_revenue,
    "weekday": ops.weekday_revenue,
    "quarter": ops.quarterly_revenue,
    "top_revenue": lambda v: ops.top_products(v, "revenue", 10),
    "top_quantity": lambda v: ops.top_products(v, "quantity", 10),
    "key_figures": ops.sales_kpis,
}


def sales_report_job(spark: SparkSession, csv_path: str, output: str | None = None) -> DataFrame:
    """The whole sales analysis run over a folder of daily sale files.

    Reads the files with a declared schema, sets aside unparsable lines and
    rows without positive revenue (with a reason), writes the valid rows with
    calendar fields partitioned by month, every report table and the text
    report, then publishes the run.  Returns the valid rows.
    """
    typed, unparsable = read_sales_csv(spark, csv_path)
    run = JobRun(spark, "sales_report", output)
    valid = ops.with_calendar(ops.valid_sales(typed))
    valid.write.partitionBy("year_month").parquet(run.path("valid_sales"))
    rejects = ops.invalid_sales(typed).select(
        "sale_id", F.to_json(F.struct(*ops.SALE_COLUMNS)).alias("raw_line"), "reject_reason"
    ).unionByName(unparsable)
    run.write(rejects, "rejects")
    stored = spark.read.parquet(run.path("valid_sales"))
    for name, build in REPORT_TABLES.items():
        run.write(build(stored), f"report_{name}")
    lines = ops.sales_report_lines(stored).select("section", "line_no", "text").orderBy("section", "line_no")
    lines.coalesce(1).select("text").write.text(run.path("summary_report"))
    run.publish()
    cols = [*ops.SALE_COLUMNS, "year", "month", "year_month", "month_name", "quarter", "year_quarter", "weekday"]
    return spark.read.parquet(run.path("valid_sales")).select(*cols)
