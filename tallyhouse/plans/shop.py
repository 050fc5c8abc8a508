"""Web shop reports and the shop order job over ``shop_events``, ``shop_products`` and ``shop_users``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import baskets
from tallyhouse.operators import shop as ops
from tallyhouse.operators.ids import number_rows
from tallyhouse.plans.progress import Progress, begin, finish
from tallyhouse.plans.publish import JobRun, output_root, publish_tables
from tallyhouse.plans.sales import sales_report_job
from tallyhouse.session import small_broadcasts
from tallyhouse.sources import snapshot
from tallyhouse.sources.sales_csv import write_sales_csv
from tallyhouse.tables import TableSource


def _t(spark: SparkSession, root: str) -> TableSource:
    return TableSource(spark, root)


def _read(spark: SparkSession, done: Progress) -> ops.ShopReplay:
    tables = {name: done.read(spark, name) for name in ops.GROWING}
    lines = done.read(spark, "lines").unionByName(done.latest(spark, "open_lines"))
    return ops.ShopReplay(**tables, lines=lines, stock=done.latest(spark, "stock"))


def current_replay(spark: SparkSession, root: str, output: str | None = None, until: int | None = None) -> ops.ShopReplay:
    """The published replay of the shop log under ``root``, first brought up to date (or up to the event ``until``).

    Only events after the last run's are read and applied, to the stock, carts and receipts that it left.  All shop
    reports read this replay.
    """
    t = _t(spark, root)
    job = f"shop_replay/{hashlib.sha256(t.root.encode()).hexdigest()[:16]}"
    before, run = begin(spark, job, t.path("shop_events"), "seq", [t.path("shop_products")], output)
    events = before.later(t.shop_events, "seq", until)
    last = events.agg(F.max("seq")).first()[0]
    if last is None and before.runs:
        return _read(spark, before)
    past = _read(spark, before) if before.runs else None
    with small_broadcasts(spark):
        replay = ops.replay_shop(events, t.shop_products, past=past)
        for name in (*ops.GROWING, "stock"):
            run.write(getattr(replay, name), name)
        run.write(replay.lines.filter(F.col("seg").isNotNull()), "lines")
        run.write(replay.lines.filter(F.col("seg").isNull()), "open_lines")
    return _read(spark, finish(before, run, last))


def _replay(spark: SparkSession, root: str, output: str | None = None) -> tuple[ops.ShopReplay, DataFrame]:
    return current_replay(spark, root, output), _t(spark, root).shop_products


def stock_reservation(spark: SparkSession, root: str) -> DataFrame:
    replay, _ = _replay(spark, root)
    return replay.events


def cart_contents(spark: SparkSession, root: str) -> DataFrame:
    replay, _ = _replay(spark, root)
    return ops.cart_contents(replay)


def checkout_orders(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Orders of the accepted checkouts; refused checkouts are published with their reason."""
    replay, products = _replay(spark, root)
    accepted, refused = ops.checkout_orders(replay, products)
    publish_tables(spark, "checkout_rejects", {"rejects": refused}, output)
    return accepted.drop("ts")


def payment_settlement(spark: SparkSession, root: str) -> DataFrame:
    replay, _ = _replay(spark, root)
    return replay.confirmations.select("seq", "reference", "method", "outcome", "ack", "anomaly")


def order_reconciliation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Final order statuses; the units returned to each product by failed payments are published."""
    replay, products = _replay(spark, root)
    result, deltas = ops.order_reconciliation(replay, products)
    publish_tables(spark, "stock_returns", {"stock_returns": deltas}, output)
    return result.drop("seq")


def payment_method_rules(spark: SparkSession, root: str, rules: list[tuple] | None = None) -> DataFrame:
    checkouts = _t(spark, root).shop_events.filter(F.col("action") == "checkout")
    return ops.method_rules(checkouts, ops.payment_rules(spark, rules))


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    replay, products = _replay(spark, root)
    return ops.cart_totals(replay, products, _t(spark, root).shop_users)


def order_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Order items at current prices; lines whose product is missing are published as rejects."""
    replay, products = _replay(spark, root)
    lines, missing = ops.order_lines(replay, products)
    publish_tables(spark, "order_line_rejects", {"rejects": missing}, output)
    return lines.drop("seg")


def order_summaries(spark: SparkSession, root: str) -> DataFrame:
    replay, products = _replay(spark, root)
    return ops.order_summaries(replay, products)


def orders_for_user(spark: SparkSession, root: str, user_id: str | None = None, is_admin: bool = False) -> DataFrame:
    """One user's orders in creation order; every order for an admin or when no user is named."""
    replay, products = _replay(spark, root)
    orders, _ = ops.checkout_orders(replay, products)
    picked = orders.select("order_id", "user_id", F.col("seq").alias("created_seq"))
    if user_id is not None and not is_admin:
        picked = picked.filter(F.col("user_id") == user_id)
    return number_rows(picked, ["created_seq", "order_id"], "position")


def _orders(replay: ops.ShopReplay, products: DataFrame) -> DataFrame:
    """Every order with its final status and its lines in cart order.

    Orders and their lines are matched by the checkout, as a checkout may lack an order id.
    """
    accepted, _ = ops.checkout_orders(replay, products)
    lines, _ = ops.order_lines(replay, products)
    reconciled, _ = ops.order_reconciliation(replay, products)
    nested = lines.groupBy(F.col("seg").alias("seq")).agg(
        F.sort_array(F.collect_list(F.struct("position", "product_id", "quantity", "price"))).alias("items")
    )
    return accepted.join(reconciled.select("seq", F.col("status").alias("final_status")), "seq").join(nested, "seq", "left")


def shop_order_job(spark: SparkSession, root: str, output: str | None = None, until: int | None = None) -> DataFrame:
    """Applies the shop events since the last run and publishes outcomes, orders, receipts and stock.

    Outputs of one run: ``cart_events`` (per add/remove outcome, with reject reasons),
    ``checkout_rejects``, ``orders`` (with nested lines), ``receipts``,
    ``confirmations``, ``carts``, ``stock`` and ``stock_returns``.
    The ``products`` and ``orders`` sections of the snapshot under
    ``shop_snapshot`` are renewed.  ``until`` stops after that event; the next run goes on from there.  Returns the stock table.
    """
    replay = current_replay(spark, root, output, until)
    products = _t(spark, root).shop_products
    accepted, refused = ops.checkout_orders(replay, products)
    _, deltas = ops.order_reconciliation(replay, products)
    run = JobRun(spark, "shop_orders", output)
    run.write(ops.cart_outcomes(replay, _t(spark, root).shop_events, products), "cart_events")
    run.write(refused, "checkout_rejects")
    run.write(_orders(replay, products), "orders")
    run.write(accepted.select("order_id", "method", F.col("subtotal").alias("amount"), "reference", "receipt_status"), "receipts")
    run.write(replay.confirmations, "confirmations")
    run.write(ops.cart_contents(replay), "carts")
    run.write(replay.stock, "stock")
    run.write(deltas, "stock_returns")
    run.publish()
    sections = f"{output or output_root(spark)}/shop_snapshot"
    snapshot.write_section(snapshot.product_records(_stocked(products, run.read("stock"))), sections, "products")
    snapshot.write_section(snapshot.order_records(run.read("orders")), sections, "orders")
    return run.read("stock")


def _stocked(products: DataFrame, stock: DataFrame) -> DataFrame:
    """The catalog with the stock after the log."""
    left = stock.dropDuplicates(["product_id"]).withColumnRenamed("product_id", "id")
    return products.drop("stock").join(left, "id", "left")


def shop_snapshot_job(spark: SparkSession, root: str, output: str | None = None, until: int | None = None) -> DataFrame:
    """Saves the whole shop as a snapshot after its events, and loads it back.

    The sections ``users``, ``categories``, ``products`` and ``orders`` hold no password data.  Open carts, receipts and
    the last event applied stay in the published replay, from which the next run goes on.  Categories are those that
    products name, named by their id.  Returns the loaded orders.
    """
    t = _t(spark, root)
    replay = current_replay(spark, root, output, until)
    sections = f"{output or output_root(spark)}/shop_snapshot"
    categories = t.shop_products.select(F.col("category_id").alias("id")).distinct().withColumn("name", F.col("id"))
    saved = {
        "users": snapshot.user_records(t.shop_users).select("username", "record.*"),
        "categories": categories,
        "products": snapshot.product_records(_stocked(t.shop_products, replay.stock)),
        "orders": snapshot.order_records(_orders(replay, t.shop_products)),
    }
    for name, records in saved.items():
        snapshot.write_section(records, sections, name)
    return snapshot.load_orders(spark, sections)


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Carts left open after the whole log, per product, with units and value at current prices."""
    replay, products = _replay(spark, root)
    return ops.open_carts(replay, products)


def shop_stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stock of each shop product after every event of the replay, restocks included."""
    replay, _ = _replay(spark, root)
    return ops.stock_ledger(replay)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that share an order, with how much more often than by chance."""
    lines = current_replay(spark, root).lines
    return baskets.bought_together(lines.filter(F.col("seg").isNotNull()), "seg")


def cart_view(spark: SparkSession, root: str) -> DataFrame:
    replay, products = _replay(spark, root)
    return ops.cart_view(replay, products)


def payment_success_report(spark: SparkSession, root: str) -> DataFrame:
    replay, products = _replay(spark, root)
    return ops.payment_success(replay, products)


def shop_sales_feed_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Writes the paid orders as sale files, publishes the sales reports over them, and returns the sales."""
    replay, products = _replay(spark, root)
    run = JobRun(spark, "shop_sales_feed", output)
    run.write(ops.paid_sales(replay, products), "sales")
    write_sales_csv(run.read("sales"), run.path("files"))
    sales_report_job(spark, run.path("files"), f"{run.job_dir}/reports")
    run.publish()
    return run.read("sales")
