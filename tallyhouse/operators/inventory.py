"""Inventory catalog maintenance and reports.

Products are ``(id, sku, name, category, cost_price, selling_price,
created_at)``; stock and sales come from the stock event log (see
:mod:`tallyhouse.operators.stock`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY, MONEY_TOTAL, percent
from tallyhouse.functions.text import nonblank, strip_unicode
from tallyhouse.operators import stock as stock_ops
from tallyhouse.operators.ids import number_rows, with_sequence
from tallyhouse.operators.replay import carry_last, range_width, running_sum

PRODUCT_COLUMNS = ["id", "sku", "name", "category", "cost_price", "selling_price", "created_at"]


def validate_products(products: DataFrame) -> DataFrame:
    """Stripped text, zero for missing prices and a reject reason per row."""
    sku = strip_unicode("sku")
    name = strip_unicode("name")
    reason = (
        F.when(F.coalesce(sku, F.lit("")) == "", F.lit("sku_required"))
        .when(F.coalesce(name, F.lit("")) == "", F.lit("name_required"))
    )
    return products.select(
        "id",
        sku.alias("sku"),
        name.alias("name"),
        nonblank("category").alias("category"),
        F.coalesce(F.col("cost_price"), F.lit(0)).cast(MONEY).alias("cost_price"),
        F.coalesce(F.col("selling_price"), F.lit(0)).cast(MONEY).alias("selling_price"),
        reason.alias("reject_reason"),
    )


def with_stock(products: DataFrame, events: DataFrame) -> DataFrame:
    """Products with their current stock (0 without events) and last update."""
    levels = stock_ops.current_stock(stock_ops.known_events(events, products))
    return products.join(levels.withColumnRenamed("product_id", "id"), "id", "left").withColumn(
        "stock", F.coalesce(F.col("stock"), F.lit(0)).cast("bigint")
    )


def inventory_report(products: DataFrame, events: DataFrame) -> DataFrame:
    joined = number_rows(with_stock(products, events), ["name", "id"], "position")
    return joined.select(
        "position",
        "id",
        "sku",
        "name",
        "category",
        "selling_price",
        F.col("stock").alias("quantity"),
    )


def low_stock_report(products: DataFrame, events: DataFrame, threshold: int = 5) -> DataFrame:
    return (
        with_stock(products, events)
        .filter(F.col("stock") <= threshold)
        .select("id", "sku", "name", F.col("stock").alias("quantity"))
    )


def sale_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("action") == "sale")


def post_sales(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(recorded sales, rejects): sales need a quantity and a unit price."""
    sales = sale_events(events)
    ok = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    recorded = sales.filter(ok).select(
        F.col("seq").alias("sale_id"),
        "product_id",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("total_price"),
        F.col("ts").alias("sold_at"),
    )
    rejects = sales.filter(~ok).select(
        "seq",
        "product_id",
        "quantity",
        "unit_price",
        F.when(F.col("quantity").isNull(), F.lit("quantity_required")).otherwise(F.lit("unit_price_required")).alias("reject_reason"),
    )
    return recorded, rejects


def stock_after_sales(stock: DataFrame, recorded: DataFrame) -> DataFrame:
    """Stock rows ``(product_id, quantity)`` lowered by the summed quantity sold."""
    sold = recorded.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    return stock.join(sold, "product_id", "left").select(
        "product_id", (F.col("quantity") - F.coalesce(F.col("sold"), F.lit(0))).cast("bigint").alias("quantity")
    )


def sales_history(products: DataFrame, events: DataFrame) -> DataFrame:
    sales = sale_events(events).join(
        products.select(F.col("id").alias("product_id"), "sku", "name"), "product_id"
    )
    numbered = number_rows(sales, [F.desc("ts"), F.desc("seq")], "position")
    return numbered.select(
        "position",
        F.col("seq").alias("sale_id"),
        "product_id",
        "sku",
        "name",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("total_price"),
        F.col("ts").alias("sold_at"),
    )


def insert_products(submissions: DataFrame, order_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) for a batch of new products into an empty catalog.

    The key is the stripped sku (case-sensitive); the first submission of a
    key wins and later ones reject as ``duplicate_sku``.  Accepted rows get
    ids 1, 2, ... in submission order and one stock row at quantity 0.
    """
    s = submissions.withColumn("key", strip_unicode("sku"))
    blank = F.coalesce(F.col("key"), F.lit("")) == ""
    # The first submission per key comes from an aggregate, so a key repeated
    # by a large share of the batch is still counted in parallel.
    firsts = s.filter(~blank).groupBy("key").agg(F.min(order_col).alias("_first"))
    ranked = s.join(firsts, "key", "left").withColumn(
        "nth", F.when(blank, F.lit(None)).when(F.col(order_col) == F.col("_first"), F.lit(1)).otherwise(F.lit(2))
    )
    accepted = with_sequence(ranked.filter(F.col("nth") == 1), [order_col], "new_id").select(
        "new_id",
        F.col(order_col).alias("source_id"),
        F.col("key").alias("sku"),
        "name",
        F.lit(0).cast("bigint").alias("stock_quantity"),
    )
    rejects = ranked.filter(blank | (F.col("nth") > 1)).select(
        F.col(order_col).alias("source_id"),
        F.col("key").alias("sku"),
        F.when(blank, F.lit("sku_required")).otherwise(F.lit("duplicate_sku")).alias("reject_reason"),
    )
    return accepted, rejects


def delete_by_key(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """The table without rows whose key is listed; nothing cascades."""
    return table.join(keys.select(key).distinct(), key, "left_anti")


def update_by_key(
    table: DataFrame, changes: DataFrame, fields: list[str], key: str = "id", unique: str | None = "sku", order: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(next table, rejected changes) for field changes keyed by ``key``.

    ``changes`` holds the key and the new values of ``fields`` (NULL is a
    value that gets written).  The last change per key wins when ``order``
    is given.  A change that gives ``unique`` a value held by another row of
    the table as it stood before the batch is rejected.  A boolean column
    ``<unique>_given`` tells which changes set it; without one, those whose
    value differs from the row's.  Changes to
    unknown keys do nothing.
    """
    if order:
        last = changes.groupBy(key).agg(F.max(order).alias("_last"))
        changes = changes.join(last, key).filter(F.col(order) == F.col("_last")).drop("_last")
    current = table.select(key, *[F.col(f).alias(f"_old_{f}") for f in fields if f in table.columns])
    matched = changes.join(current, key, "inner")
    if unique:
        new_unique = F.col(unique) if unique in fields else F.col(f"_old_{unique}")
        given = f"{unique}_given"
        changed = F.col(given) if given in changes.columns else ~new_unique.eqNullSafe(F.col(f"_old_{unique}"))
        taken = table.select(F.col(unique).alias("_taken"), F.col(key).alias("_holder"))
        clash = matched.filter(changed).join(
            taken, (new_unique == F.col("_taken")) & (F.col(key) != F.col("_holder")), "left_semi"
        )
        rejects = clash.select(key, *fields).withColumn("reject_reason", F.lit(f"{unique}_taken"))
        accepted = matched.join(clash.select(key), key, "left_anti")
    else:
        rejects = matched.limit(0).select(key, *fields).withColumn("reject_reason", F.lit(None).cast("string"))
        accepted = matched
    new_values = accepted.select(key, *[F.col(f).alias(f"_new_{f}") for f in fields]).withColumn("_matched", F.lit(True))
    joined = table.join(new_values, key, "left")
    out = []
    for c in table.columns:
        if c in fields:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out), rejects


def upsert_latest(writes: DataFrame, key: str, value: str, order: str = "seq") -> DataFrame:
    """Last write per key wins; the first write gives the listing position.

    A NULL value written last stays NULL.  Repeated rows change nothing.
    """
    last = F.max_by(F.struct(F.col(value).alias("v")), F.col(order))
    return (
        writes.groupBy(key)
        .agg(last.alias("_last"), F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"))
        .select(key, F.col("_last.v").alias(value), f"first_{order}", f"last_{order}")
    )


def valuation(products: DataFrame, events: DataFrame) -> DataFrame:
    """Stock value per category at cost and at selling price.

    Only positive stock has value; products with negative stock (sold ahead of
    a count) are counted separately.  Products without a category form one
    group with a NULL category.
    """
    stocked = with_stock(products, events)
    units = F.greatest(F.col("stock"), F.lit(0))
    return (
        stocked.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum(units).cast("bigint").alias("units"),
            F.coalesce(F.sum(units * F.col("cost_price")), F.lit(0)).cast("decimal(38,2)").alias("cost_value"),
            F.coalesce(F.sum(units * F.col("selling_price")), F.lit(0)).cast("decimal(38,2)").alias("retail_value"),
            F.count_if(F.col("stock") < 0).alias("negative_products"),
        )
        .orderBy(F.col("category").asc_nulls_last())
    )


def gross_profit(products: DataFrame, events: DataFrame) -> DataFrame:
    """Revenue, cost at current prices and profit of stock-room sales per month and category."""
    priced = sale_events(events).filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    joined = priced.join(products.select(F.col("id").alias("product_id"), "category", "cost_price"), "product_id")
    sums = joined.groupBy(F.date_format("ts", "yyyy-MM").alias("year_month"), "category").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY_TOTAL).alias("revenue"),
        F.sum(F.col("quantity") * F.col("cost_price")).cast(MONEY_TOTAL).alias("cost"),
    )
    profit = (F.col("revenue") - F.col("cost")).cast(MONEY_TOTAL)
    return sums.withColumn("profit", profit).withColumn("margin_pct", percent("profit", "revenue"))


def replenishment_plan(products: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """What another ``days`` like the last ones would need beyond the stock there is."""
    latest = events.agg(F.max("ts").alias("_latest"))
    recent = sale_events(events).crossJoin(latest).filter(F.col("ts") > F.col("_latest") - F.make_dt_interval(F.lit(days)))
    sold = recent.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("units_sold"))
    joined = with_stock(products, events).join(sold, "id", "left").withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
    cover = F.when(F.col("units_sold") > 0, F.col("stock") * days / F.col("units_sold"))
    need = F.greatest(F.col("units_sold") - F.col("stock"), F.lit(0).cast("bigint"))
    return joined.select("id", "sku", "name", "stock", "units_sold", cover.alias("days_of_cover"), need.alias("order_quantity"))


def stockouts(products: DataFrame, events: DataFrame) -> DataFrame:
    """Periods in which a product had no stock, with their length in hours and the lowest level in them."""
    width = range_width(events, "seq")
    levels = stock_ops.stock_ledger(stock_ops.known_events(events, products)).join(events.select("seq", "ts"), "seq")
    rows = levels.select("product_id", "seq", "ts", "stock_after", (F.col("stock_after") <= 0).alias("out"))
    rows = carry_last(rows, ["product_id"], "seq", F.col("out"), "was_out", width, inclusive=False)
    begins = F.col("out") & ~F.coalesce("was_out", F.lit(False))
    periods = running_sum(rows, ["product_id"], "seq", begins.cast("long"), "period", width).filter("period > 0")
    found = periods.groupBy("product_id", "period").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("ts", "seq").alias("started_at"),
        F.min_by("ts", F.when(~F.col("out"), F.col("seq"))).alias("ended_at"),
        F.min(F.when(F.col("out"), F.col("stock_after"))).alias("lowest_level"),
    )
    end = F.coalesce("ended_at", "_latest")
    hours = (F.unix_micros(end.cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 3.6e9
    return found.crossJoin(events.agg(F.max("ts").alias("_latest"))).select("first_seq", "product_id", "started_at", "ended_at", hours.alias("hours"), "lowest_level")


def take_in(submissions: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, refused) submissions of a delivery into an empty catalog, in the order of their id.

    Sku and name are required, and the first accepted submission of a sku wins; refused ones take neither sku nor id.
    Accepted ones have product_id 1, 2, ... and the quantity of their first stock count, or 0.
    """
    checked = validate_products(submissions).join(submissions.select("id", "created_at"), "id")
    firsts = checked.filter(F.col("reject_reason").isNull()).groupBy("sku").agg(F.min("id").alias("_first"))
    marked = checked.join(firsts, "sku", "left").withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(F.col("id") != F.col("_first"), "duplicate_sku"))
    ).drop("_first")
    counts = events.filter(F.col("action") == "set").groupBy(F.col("product_id").alias("id")).agg(F.min_by("quantity", "seq").alias("quantity"))
    accepted = with_sequence(marked.filter(F.col("reject_reason").isNull()).drop("reject_reason"), ["id"], "product_id")
    refused = marked.filter(F.col("reject_reason").isNotNull()).select(F.col("id").alias("source_id"), "sku", "name", "reject_reason")
    return accepted.join(counts, "id", "left").withColumnRenamed("id", "source_id"), refused
