"""Inventory reports and the inventory sync job over ``stock_products`` and ``stock_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import audit
from tallyhouse.operators import inventory as ops
from tallyhouse.operators import stock as stock_ops
from tallyhouse.operators.blog import as_timestamp
from tallyhouse.operators.declared import Field, conform
from tallyhouse.plans.publish import JobRun, publish_tables
from tallyhouse.tables import TableSource


def _t(spark: SparkSession, root: str) -> TableSource:
    return TableSource(spark, root)


def product_validate(spark: SparkSession, root: str) -> DataFrame:
    return ops.validate_products(_t(spark, root).stock_products)


def inventory_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.inventory_report(t.stock_products, t.stock_events)


def low_stock_report(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    t = _t(spark, root)
    return ops.low_stock_report(t.stock_products, t.stock_events, threshold)


def sales_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.sales_history(t.stock_products, t.stock_events)


def sale_posting(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Records a batch of sales and publishes the rejects and the stock lowered by the units sold.

    The sales table keeps every batch: each run appends its rows under an id of its own.
    """
    t = _t(spark, root)
    recorded, rejects = ops.post_sales(t.stock_events)
    levels = stock_ops.current_stock(stock_ops.known_events(t.stock_events.filter(F.col("action") != "sale"), t.stock_products))
    stock = t.stock_products.select(F.col("id").alias("product_id")).join(levels, "product_id", "left").select(
        "product_id", F.coalesce(F.col("stock"), F.lit(0)).cast("bigint").alias("quantity")
    )
    known_sales = recorded.join(t.stock_products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    run = JobRun(spark, "sale_posting", output)
    run.write(rejects, "rejects")
    run.write(ops.stock_after_sales(stock, known_sales), "stock")
    # The sales come first: a failure before the last line leaves the stock as it was.
    recorded.withColumn("batch", F.lit(run.run_id)).write.mode("append").parquet(f"{run.job_dir}/sales")
    run.publish()
    return recorded


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock_ops.stock_ledger(stock_ops.known_events(t.stock_events, t.stock_products))


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current declared (``set``) quantity per product, last write wins."""
    sets = _t(spark, root).stock_events.filter(F.col("action") == "set")
    return ops.upsert_latest(sets, "product_id", "quantity", "seq")


def product_insert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Inserts products with new skus; publishes the rejects and one stock row per new product."""
    accepted, rejects = ops.insert_products(_t(spark, root).stock_products)
    stock = accepted.select(F.col("new_id").alias("product_id"), F.col("stock_quantity").alias("quantity"))
    publish_tables(spark, "product_insert", {"rejects": rejects, "stock": stock}, output)
    return accepted


def keyed_update(spark: SparkSession, root: str, changes: DataFrame, fields: list[str], output: str | None = None) -> DataFrame:
    """The next product table after the changes; rejected changes are published with their reason."""
    table, rejects = ops.update_by_key(_t(spark, root).stock_products, changes, fields)
    publish_tables(spark, "product_update", {"rejects": rejects}, output)
    return table


def keyed_delete(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    return ops.delete_by_key(_t(spark, root).stock_products, keys)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    products, events = t.stock_products, t.stock_events
    users, posts, comments = t.blog_users, t.blog_posts, t.blog_comments
    parts = [
        audit.primary_key(products, "stock_products"),
        audit.primary_key(users, "blog_users"),
        audit.primary_key(posts, "blog_posts"),
        audit.primary_key(comments, "blog_comments"),
        audit.unique(products, "stock_products", "sku"),
        audit.unique(users, "blog_users", "username"),
        audit.unique(users, "blog_users", "email"),
        audit.not_null(products, "stock_products", "sku"),
        audit.not_null(products, "stock_products", "name"),
        audit.not_null(users, "blog_users", "username"),
        audit.not_null(users, "blog_users", "email"),
        audit.not_null(posts, "blog_posts", "title"),
        audit.not_null(posts, "blog_posts", "content"),
        audit.not_null(comments, "blog_comments", "post_id"),
        audit.not_null(comments, "blog_comments", "author_name"),
        audit.not_null(comments, "blog_comments", "body"),
        audit.foreign_key(events, "stock_events", "product_id", products, key="seq"),
        audit.foreign_key(comments, "blog_comments", "post_id", posts),
        audit.foreign_key(comments, "blog_comments", "user_id", users),
        audit.foreign_key(posts, "blog_posts", "author_id", users),
    ]
    return audit.union_all(parts)


def inventory_sync_job(spark: SparkSession, root: str, threshold: int = 5, output: str | None = None) -> DataFrame:
    """Validate products, replay stock events, publish stock, sales and low-stock tables.

    Outputs of one run: ``rejects`` (invalid products with reason), ``stock``
    (one row per valid product), ``sales`` (recorded sale events),
    ``sale_rejects`` and ``low_stock``.  Returns the published stock table.
    """
    t = _t(spark, root)
    checked = ops.validate_products(t.stock_products)
    valid = checked.filter(F.col("reject_reason").isNull())
    rejects = checked.filter(F.col("reject_reason").isNotNull())
    raw = t.stock_products.select("id", "category")
    levels = stock_ops.current_stock(stock_ops.known_events(t.stock_events, t.stock_products))
    stock = (
        valid.select("id", "sku", "name")
        .join(raw, "id")
        .join(levels.withColumnRenamed("product_id", "id"), "id", "left")
        .select(
            "id",
            "sku",
            "name",
            "category",
            F.coalesce(F.col("stock"), F.lit(0)).cast("bigint").alias("stock"),
            "last_updated",
            (F.coalesce(F.col("stock"), F.lit(0)) <= threshold).alias("low_stock"),
        )
    )
    recorded, sale_rejects = ops.post_sales(t.stock_events)
    run = JobRun(spark, "inventory_sync", output)
    run.write(rejects, "rejects")
    run.write(stock, "stock")
    run.write(recorded, "sales")
    run.write(sale_rejects, "sale_rejects")
    published = run.read("stock")
    run.write(published.filter("low_stock").select("id", "sku", "name", F.col("stock").alias("quantity")), "low_stock")
    run.publish()
    return run.read("stock")


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.valuation(t.stock_products, t.stock_events)


def gross_profit_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.gross_profit(t.stock_products, t.stock_events)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.replenishment_plan(t.stock_products, t.stock_events)


def stockout_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.stockouts(t.stock_products, t.stock_events)


def inventory_intake_job(spark: SparkSession, root: str, output: str | None = None, as_of=None) -> DataFrame:
    """Loads a product delivery into newly declared tables.

    Publishes ``products``, ``stock`` (one row per product), an empty ``sales`` table and the ``refused`` submissions with
    their reason.  ``as_of`` (by default now) stands in for missing creation times.  Returns the products with their stock.
    """
    t = _t(spark, root)
    now = as_timestamp(as_of)
    money, zero = "decimal(18,2)", F.lit(0)
    products = [
        Field("product_id", "bigint", True), Field("source_id", "bigint", True), Field("sku", "string", True),
        Field("name", "string", True), Field("category", "string"), Field("cost_price", money, True, zero),
        Field("selling_price", money, True, zero), Field("created_at", "timestamp_ntz", True, now),
    ]
    stock = [Field("product_id", "bigint", True), Field("quantity", "bigint", True, zero), Field("last_updated", "timestamp_ntz", True, now)]
    sales = [
        Field("sale_id", "bigint", True), Field("product_id", "bigint", True), Field("quantity", "bigint", True),
        Field("unit_price", money, True), Field("total_price", "decimal(38,2)", True), Field("sold_at", "timestamp_ntz", True, now),
    ]
    accepted, refused = ops.take_in(t.stock_products, t.stock_events)
    run = JobRun(spark, "inventory_intake", output)
    run.write(accepted, "accepted")
    run.write(conform(run.read("accepted"), "products", products), "products")
    run.write(conform(run.read("accepted"), "stock", stock), "stock")
    run.write(conform(run.read("accepted").limit(0), "sales", sales), "sales")
    run.write(refused, "refused")
    run.publish()
    return run.read("products").join(run.read("stock").select("product_id", "quantity"), "product_id")
