"""Sales ledger analytics.

Input is the sales fact table (``sale_id, sale_date, product, category,
quantity, unit_price, revenue, customer_id, region``).  Every report starts
from :func:`valid_sales`, which keeps rows with positive revenue.  Repeated
rows count as often as they occur; text keys are compared exactly as stored.
Rows with a NULL group key form no group but still count in grand totals.

Each report is one aggregation: Spark computes partial aggregates per input
split before the shuffle, so a product or customer holding a large share of
the rows does not overload one task.  Windows appear only over already
aggregated rows (months, years, categories, regions), whose number is bounded
by the calendar and the catalog, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_columns, day_number
from tallyhouse.functions.numbers import MONEY_TOTAL, percent, ratio, sum_money
from tallyhouse.functions.text import nonblank

SALE_COLUMNS = [
    "sale_id",
    "sale_date",
    "product",
    "category",
    "quantity",
    "unit_price",
    "revenue",
    "customer_id",
    "region",
]


def valid_sales(sales: DataFrame) -> DataFrame:
    """Rows with revenue > 0; NULL, zero and negative revenue are dropped."""
    return sales.filter(F.col("revenue") > 0)


def invalid_sales(sales: DataFrame) -> DataFrame:
    """The complement of :func:`valid_sales`, with a reason per row."""
    return sales.filter(~F.coalesce(F.col("revenue") > 0, F.lit(False))).withColumn(
        "reject_reason", F.lit("revenue_not_positive")
    )


def with_calendar(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Adds year, month, year_month, month_name, quarter, year_quarter, weekday."""
    return sales.withColumns(calendar_columns(date_col))


def calendar_features(sales: DataFrame) -> DataFrame:
    return sales.select("sale_id", "sale_date", *[e.alias(n) for n, e in calendar_columns("sale_date").items()])


def _totals(*extra: Column) -> list[Column]:
    return [
        sum_money("revenue").alias("total_revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("number_of_sales"),
        *extra,
    ]


def sales_profile(valid: DataFrame) -> DataFrame:
    return valid.agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count_distinct("product").alias("products"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(sum_money("revenue"), F.lit(0).cast(MONEY_TOTAL)).alias("total_revenue"),
    )


def sales_kpis(valid: DataFrame) -> DataFrame:
    return valid.agg(
        F.coalesce(sum_money("revenue"), F.lit(0).cast(MONEY_TOTAL)).alias("total_revenue"),
        F.count(F.lit(1)).alias("transactions"),
        ratio(F.sum("revenue"), F.count(F.lit(1))).alias("avg_transaction"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product").alias("products"),
    )


def _monthly_groups(valid: DataFrame) -> DataFrame:
    return valid.withColumn("year_month", F.date_format("sale_date", "yyyy-MM")).filter(
        F.col("year_month").isNotNull()
    )


def monthly_summary(valid: DataFrame) -> DataFrame:
    return (
        _monthly_groups(valid)
        .groupBy("year_month")
        .agg(
            sum_money("revenue").alias("total_revenue"),
            ratio(F.sum("revenue"), F.count(F.lit(1))).alias("avg_transaction"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).alias("number_of_sales"),
            ratio(F.sum("unit_price"), F.count("unit_price")).alias("avg_price"),
        )
        .orderBy("year_month")
    )


def monthly_revenue(valid: DataFrame) -> DataFrame:
    """(year_month, total_revenue, number_of_sales) for months with sales."""
    return (
        _monthly_groups(valid)
        .groupBy("year_month")
        .agg(sum_money("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("number_of_sales"))
    )


def yearly_summary(valid: DataFrame) -> DataFrame:
    return (
        valid.filter(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").cast("int").alias("year"))
        .agg(*_totals())
        .orderBy("year")
    )


def average_monthly_revenue(valid: DataFrame) -> DataFrame:
    months = monthly_revenue(valid)
    return months.agg(
        F.count(F.lit(1)).alias("months"),
        ratio(F.sum("total_revenue"), F.count(F.lit(1))).alias("avg_monthly_revenue"),
    )


def _ranked(grouped: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based position over already aggregated rows."""
    return grouped.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def category_performance(valid: DataFrame) -> DataFrame:
    grouped = (
        valid.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(*_totals(ratio(F.sum("unit_price"), F.count("unit_price")).alias("avg_price")))
    )
    return _ranked(grouped, [F.desc("total_revenue"), F.asc("category")]).select(
        "position", "category", "total_revenue", "total_quantity", "number_of_sales", "avg_price"
    ).orderBy("position")


def region_revenue(valid: DataFrame) -> DataFrame:
    grouped = valid.filter(F.col("region").isNotNull()).groupBy("region").agg(sum_money("revenue").alias("total_revenue"))
    return _ranked(grouped, [F.desc("total_revenue"), F.asc("region")]).select(
        "position", "region", "total_revenue"
    ).orderBy("position")


def weekday_revenue(valid: DataFrame) -> DataFrame:
    return (
        valid.filter(F.col("sale_date").isNotNull())
        .groupBy(day_number("sale_date").alias("day_number"), F.date_format("sale_date", "EEEE").alias("weekday"))
        .agg(sum_money("revenue").alias("total_revenue"))
        .orderBy("day_number")
    )


def quarterly_revenue(valid: DataFrame) -> DataFrame:
    quarter = calendar_columns("sale_date")["year_quarter"]
    return (
        valid.filter(F.col("sale_date").isNotNull())
        .groupBy(quarter.alias("year_quarter"))
        .agg(sum_money("revenue").alias("total_revenue"))
        .orderBy("year_quarter")
    )


def product_totals(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("product").isNotNull()).groupBy("product").agg(*_totals())


def top_products(valid: DataFrame, by: str = "revenue", top_n: int = 10) -> DataFrame:
    """The top_n products by revenue or by quantity, ties by product name.

    The limit is planned as a per-partition top-k followed by one small merge
    (``TakeOrderedAndProject``); the rank is numbered over at most top_n rows.
    """
    key = {"revenue": "total_revenue", "quantity": "total_quantity"}[by]
    other = "total_quantity" if by == "revenue" else "total_revenue"
    top = product_totals(valid).orderBy(F.desc(key), F.asc("product")).limit(max(int(top_n), 0))
    ranked = _ranked(top, [F.desc(key), F.asc("product")], "rank")
    cols = ["rank", "product", key, other, "number_of_sales"]
    return ranked.select(*cols).orderBy("rank")


def monthly_growth(valid: DataFrame) -> DataFrame:
    months = monthly_revenue(valid)
    w = Window.orderBy("year_month")
    prev_rev = F.lag("total_revenue").over(w)
    prev_cnt = F.lag("number_of_sales").over(w)
    return months.select(
        "year_month",
        "total_revenue",
        "number_of_sales",
        ((ratio(F.col("total_revenue"), prev_rev) - 1) * 100).alias("revenue_growth"),
        ((ratio(F.col("number_of_sales"), prev_cnt) - 1) * 100).alias("sales_growth"),
    ).orderBy("year_month")


def yoy_growth(valid: DataFrame) -> DataFrame:
    years = (
        valid.filter(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").cast("int").alias("year"))
        .agg(sum_money("revenue").alias("revenue"))
    )
    w = Window.orderBy(F.desc("year"))
    last_two = years.withColumn("back", F.row_number().over(w)).filter(F.col("back") <= 2)
    pair = last_two.agg(
        F.max(F.when(F.col("back") == 2, F.col("year"))).alias("from_year"),
        F.max(F.when(F.col("back") == 1, F.col("year"))).alias("to_year"),
        F.max(F.when(F.col("back") == 2, F.col("revenue"))).alias("from_revenue"),
        F.max(F.when(F.col("back") == 1, F.col("revenue"))).alias("to_revenue"),
    )
    return pair.filter(F.col("from_year").isNotNull()).select(
        "from_year",
        "to_year",
        "from_revenue",
        "to_revenue",
        percent(F.col("to_revenue") - F.col("from_revenue"), F.col("from_revenue")).alias("growth_pct"),
    )


def best_worst_month(valid: DataFrame) -> DataFrame:
    months = monthly_revenue(valid)
    picked = months.agg(
        F.min_by(F.struct("year_month", "total_revenue", "number_of_sales"), F.struct(-F.col("total_revenue"), F.col("year_month"))).alias("best"),
        F.min_by(F.struct("year_month", "total_revenue", "number_of_sales"), F.struct(F.col("total_revenue"), F.col("year_month"))).alias("worst"),
    )
    rows = picked.select(
        F.explode(
            F.array(
                F.struct(F.lit("best").alias("kind"), F.col("best").alias("m")),
                F.struct(F.lit("worst").alias("kind"), F.col("worst").alias("m")),
            )
        ).alias("r")
    )
    return rows.filter(F.col("r.m").isNotNull()).select(
        F.col("r.kind").alias("kind"),
        F.col("r.m.year_month").alias("year_month"),
        F.col("r.m.total_revenue").alias("total_revenue"),
        F.col("r.m.number_of_sales").alias("number_of_sales"),
    )


def revenue_trend(valid: DataFrame) -> DataFrame:
    """Mean of the last three monthly totals against the three before them.

    With fewer than six months the older window is the first three months,
    so the two windows may overlap.  ``increasing`` needs a strictly larger
    recent mean; ``stable`` only appears without any month.
    """
    months = monthly_revenue(valid).select("year_month", F.col("total_revenue").cast("double").alias("rev"))
    numbered = months.select(
        "rev",
        F.row_number().over(Window.orderBy("year_month")).alias("up"),
        F.row_number().over(Window.orderBy(F.desc("year_month"))).alias("down"),
    )
    n = F.max("up")
    summary = numbered.agg(
        F.avg(F.when(F.col("down") <= 3, F.col("rev"))).alias("recent_avg"),
        F.avg(F.when((F.col("down") > 3) & (F.col("down") <= 6), F.col("rev"))).alias("prior_avg"),
        F.avg(F.when(F.col("up") <= 3, F.col("rev"))).alias("first_avg"),
        n.alias("months"),
    )
    older = F.when(F.col("months") >= 6, F.col("prior_avg")).otherwise(F.col("first_avg"))
    with_older = summary.select("recent_avg", older.alias("older_avg"), "months")
    trend = (
        F.when(F.col("months").isNull(), F.lit("stable"))
        .when(F.col("recent_avg") > F.col("older_avg"), F.lit("increasing"))
        .otherwise(F.lit("decreasing"))
    )
    pct = F.when(
        F.col("older_avg") > 0, F.abs(F.col("recent_avg") - F.col("older_avg")) / F.col("older_avg") * 100
    ).otherwise(F.lit(0.0))
    return with_older.select("recent_avg", "older_avg", trend.alias("trend"), pct.alias("trend_pct"))


def revenue_concentration(valid: DataFrame, top_n: int = 10) -> DataFrame:
    k = min(5, int(top_n))
    top = product_totals(valid).orderBy(F.desc("total_revenue"), F.asc("product")).limit(max(k, 0))
    top_sum = top.agg(F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("top_revenue"))
    total = valid.agg(F.coalesce(sum_money("revenue"), F.lit(0).cast(MONEY_TOTAL)).alias("total_revenue"))
    return top_sum.crossJoin(total).select(
        F.lit(k).cast("int").alias("top_k"),
        "top_revenue",
        "total_revenue",
        percent("top_revenue", "total_revenue").alias("share_pct"),
    )


def category_share(valid: DataFrame) -> DataFrame:
    grouped = valid.filter(F.col("category").isNotNull()).groupBy("category").agg(sum_money("revenue").alias("total_revenue"))
    whole = F.sum("total_revenue").over(Window.partitionBy())
    return grouped.select("category", "total_revenue", percent(F.col("total_revenue"), whole).alias("share_pct")).orderBy(
        F.desc("total_revenue"), "category"
    )


def revenue_leaders(valid: DataFrame) -> DataFrame:
    """Top product, region and category with their shares, from one grouping-sets aggregate.

    The product, region, category and grand totals are computed in one scan;
    a second, tiny aggregate picks each leader (ties to the smallest name).
    """
    grouped = valid.groupingSets([["product"], ["region"], ["category"], []], "product", "region", "category").agg(
        F.sum("revenue").alias("rev"), F.grouping_id("product", "region", "category").alias("gid")
    )
    g = F.col("gid")

    def leader(key: str, gid: int):
        hit = (g == gid) & F.col(key).isNotNull()
        return F.min_by(
            F.when(hit, F.struct(F.col(key).alias("name"), F.col("rev").alias("rev"))),
            F.when(hit, F.struct(-F.col("rev"), F.col(key))),
        )

    picked = grouped.agg(
        F.coalesce(F.max(F.when(g == 7, F.col("rev"))), F.lit(0)).cast(MONEY_TOTAL).alias("total_revenue"),
        leader("product", 3).alias("product"),
        leader("region", 5).alias("region"),
        leader("category", 6).alias("category"),
    )
    return picked.select(
        "total_revenue",
        F.col("product.name").alias("top_product"),
        percent(F.col("product.rev"), F.col("total_revenue")).alias("top_product_pct"),
        F.col("region.name").alias("top_region"),
        percent(F.col("region.rev"), F.col("total_revenue")).alias("top_region_pct"),
        F.col("category.name").alias("top_category"),
    )


def executive_summary(valid: DataFrame) -> DataFrame:
    kpis = sales_kpis(valid)
    trend = revenue_trend(valid).select("trend", "trend_pct")
    leaders = revenue_leaders(valid).drop("total_revenue", "top_product")
    return kpis.crossJoin(trend).crossJoin(leaders).select(
        "total_revenue",
        "transactions",
        "avg_transaction",
        "customers",
        "products",
        "trend",
        "trend_pct",
        "top_product_pct",
        "top_region",
        "top_region_pct",
        "top_category",
    )


def approx_monthly_customers(valid: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact rows and revenue per month with a HyperLogLog++ customer count.

    The sketch keeps memory per month constant however many customers there
    are; ``relative_sd`` 0.01 keeps the error well inside 5%.
    """
    return (
        _monthly_groups(valid)
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("sale_rows"),
            sum_money("revenue").alias("total_revenue"),
            F.approx_count_distinct("customer_id", relative_sd).alias("approx_customers"),
        )
        .orderBy("year_month")
    )


def currency_convert(sales: DataFrame, rate: float = 83.2) -> DataFrame:
    """Revenue in rupees at ``rate`` per dollar and converted back.

    Both steps round half away from zero to cents; a zero rate gives a NULL
    back-conversion rather than an error.
    """
    r = F.lit(str(rate)).cast("decimal(18,6)")
    inr = F.round(F.col("revenue") * r, 2).cast("decimal(18,2)")
    back = F.round(F.try_divide(inr, r), 2).cast("decimal(18,2)")
    return sales.select("sale_id", "revenue", inr.alias("revenue_inr"), back.alias("back_usd"))


QUALITY_RULES = [
    "revenue_null",
    "revenue_zero",
    "revenue_negative",
    "date_null",
    "product_null",
    "category_null",
    "customer_null",
    "region_null",
    "quantity_null",
    "repeated_row",
    "conflicting_id",
]


def flag_sale_quality(sales: DataFrame) -> DataFrame:
    """Each sale row with the list of quality rules it breaks.

    Repeats and id conflicts come from two aggregations (per whole row and
    per sale_id) joined back on their keys, so no group is ever collected.
    """
    cols = SALE_COLUMNS
    copies = sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    variants = copies.groupBy("sale_id").agg(F.count(F.lit(1)).alias("variants"))
    numbered = copies.join(variants, "sale_id")
    # Explode each distinct row back into its copies; copy 1 is the first occurrence.
    expanded = numbered.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    rules = F.array_compact(
        F.array(
            F.when(F.col("revenue").isNull(), F.lit("revenue_null")),
            F.when(F.col("revenue") == 0, F.lit("revenue_zero")),
            F.when(F.col("revenue") < 0, F.lit("revenue_negative")),
            F.when(F.col("sale_date").isNull(), F.lit("date_null")),
            F.when(F.col("product").isNull(), F.lit("product_null")),
            F.when(F.col("category").isNull(), F.lit("category_null")),
            F.when(F.col("customer_id").isNull(), F.lit("customer_null")),
            F.when(F.col("region").isNull(), F.lit("region_null")),
            F.when(F.col("quantity").isNull(), F.lit("quantity_null")),
            F.when(F.col("copy") > 1, F.lit("repeated_row")),
            F.when(F.col("variants") > 1, F.lit("conflicting_id")),
        )
    )
    return expanded.select(*cols, rules.alias("rules"))


def sales_validation_audit(sales: DataFrame) -> DataFrame:
    """Rows flagged per rule; rules without hits report 0."""
    c = F.col
    null_safe_dup = sales.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = null_safe_dup.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("id_rows")
    )
    row_counts = sales.agg(
        F.count_if(c("revenue").isNull()).alias("revenue_null"),
        F.count_if(c("revenue") == 0).alias("revenue_zero"),
        F.count_if(c("revenue") < 0).alias("revenue_negative"),
        F.count_if(c("sale_date").isNull()).alias("date_null"),
        F.count_if(c("product").isNull()).alias("product_null"),
        F.count_if(c("category").isNull()).alias("category_null"),
        F.count_if(c("customer_id").isNull()).alias("customer_null"),
        F.count_if(c("region").isNull()).alias("region_null"),
        F.count_if(c("quantity").isNull()).alias("quantity_null"),
    )
    repeats = null_safe_dup.agg(F.coalesce(F.sum(c("copies") - 1), F.lit(0)).alias("repeated_row"))
    conflicts = per_id.agg(
        F.coalesce(F.sum(F.when(c("variants") > 1, c("id_rows"))), F.lit(0)).alias("conflicting_id")
    )
    wide = row_counts.crossJoin(repeats).crossJoin(conflicts)
    stacked = ", ".join(f"'{r}', bigint({r})" for r in QUALITY_RULES)
    return wide.selectExpr(f"stack({len(QUALITY_RULES)}, {stacked}) as (rule, flagged_rows)")


def dashboard_series(valid: DataFrame, top_n: int = 10) -> DataFrame:
    """The points of all nine dashboard charts from one scan.

    One grouping-sets aggregate computes the product, month, category,
    region, weekday and quarter totals together (partial aggregation before a
    single shuffle); the panels are then numbered over those few rows.
    """
    cal = calendar_columns("sale_date")
    keyed = valid.select(
        "product",
        "category",
        "region",
        "revenue",
        "quantity",
        cal["year_month"].alias("year_month"),
        cal["year_quarter"].alias("year_quarter"),
        day_number("sale_date").alias("day_number"),
        cal["weekday"].alias("weekday"),
    )
    sets = [["product"], ["year_month"], ["category"], ["region"], ["day_number", "weekday"], ["year_quarter"]]
    grouped = keyed.groupingSets(
        sets, "product", "year_month", "category", "region", "day_number", "weekday", "year_quarter"
    ).agg(
        F.sum("revenue").cast("double").alias("rev"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("qty"),
        F.count(F.lit(1)).cast("double").alias("cnt"),
        F.grouping_id("product", "year_month", "category", "region", "day_number", "weekday", "year_quarter").alias("gid"),
    )
    all_bits = (1 << 7) - 1

    def only(*kept: int) -> int:
        mask = all_bits
        for bit in kept:
            mask &= ~(1 << (6 - bit))
        return mask

    g = F.col("gid")
    # Each aggregated row becomes the points of the panels its grouping set feeds.
    panel_rows = [
        ("top_revenue", only(0), "product", F.col("rev")),
        ("top_quantity", only(0), "product", F.col("qty")),
        ("monthly_revenue", only(1), "year_month", F.col("rev")),
        ("monthly_count", only(1), "year_month", F.col("cnt")),
        ("monthly_mean", only(1), "year_month", F.col("rev") / F.col("cnt")),
        ("category", only(2), "category", F.col("rev")),
        ("region", only(3), "region", F.col("rev")),
        ("weekday", only(4, 5), "weekday", F.col("rev")),
        ("quarter", only(6), "year_quarter", F.col("rev")),
    ]
    points = F.array(
        *[
            F.when(
                (g == gid) & F.col(label).isNotNull(),
                F.struct(F.lit(panel).alias("panel"), F.col(label).alias("label"), value.cast("double").alias("value")),
            )
            for panel, gid, label, value in panel_rows
        ]
    )
    union = grouped.select(
        F.explode(F.array_compact(points)).alias("p"), F.coalesce(F.col("day_number"), F.lit(0)).alias("sort_key")
    ).select("p.panel", "p.label", "p.value", "sort_key")
    order = (
        F.when(F.col("panel").isin("top_revenue", "top_quantity", "category", "region"), -F.col("value"))
        .when(F.col("panel") == "weekday", F.col("sort_key").cast("double"))
        .otherwise(F.lit(0.0))
    )
    w = Window.partitionBy("panel").orderBy(order, F.col("label"))
    numbered = union.withColumn("position", F.row_number().over(w).cast("int"))
    keep = F.when(F.col("panel").isin("top_revenue", "top_quantity"), F.col("position") <= top_n).otherwise(F.lit(True))
    return numbered.filter(keep).select("panel", "position", "label", "value").orderBy("panel", "position")


def _fmt_percent(name: str):
    """One decimal and a percent sign, without thousands separators; null stays null."""
    return F.when(F.col(name).isNotNull(), F.format_string("%.1f%%", F.col(name)))


def _fmt_money(c: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(c.cast("double"), 2))


def insights_table(valid: DataFrame, top_n: int = 10) -> DataFrame:
    """The report's insight list as (position, metric, value, details)."""
    leaders = revenue_leaders(valid)
    conc = revenue_concentration(valid, top_n)
    yoy = yoy_growth(valid)
    avg_month = average_monthly_revenue(valid)
    rows = [
        leaders.filter(F.col("top_product").isNotNull()).select(
            F.lit(1).alias("o"),
            F.lit("Top Product by Revenue").alias("metric"),
            F.col("top_product").alias("value"),
            F.concat(F.lit("Share of revenue: "), _fmt_percent("top_product_pct")).alias("details"),
        ),
        conc.filter(F.col("share_pct").isNotNull()).select(
            F.lit(2).alias("o"),
            F.lit("Revenue Concentration (Top 5)").alias("metric"),
            _fmt_percent("share_pct").alias("value"),
            F.concat(F.lit("Top "), F.col("top_k").cast("string"), F.lit(" products' share of total revenue")).alias("details"),
        ),
        yoy.select(
            F.lit(3).alias("o"),
            F.lit("Year-over-Year Growth").alias("metric"),
            _fmt_percent("growth_pct").alias("value"),
            F.concat(F.col("to_year").cast("string"), F.lit(" vs "), F.col("from_year").cast("string")).alias("details"),
        ),
        avg_month.filter(F.col("months") > 0).select(
            F.lit(4).alias("o"),
            F.lit("Average Monthly Revenue").alias("metric"),
            _fmt_money(F.col("avg_monthly_revenue")).alias("value"),
            F.concat(F.lit("Over "), F.col("months").cast("string"), F.lit(" months with sales")).alias("details"),
        ),
        leaders.filter(F.col("top_category").isNotNull()).select(
            F.lit(5).alias("o"),
            F.lit("Top Category by Revenue").alias("metric"),
            F.col("top_category").alias("value"),
            F.lit("Category with the largest revenue").alias("details"),
        ),
    ]
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    return union.select(
        F.row_number().over(Window.orderBy("o")).cast("int").alias("position"), "metric", "value", "details"
    ).orderBy("position")


def sales_report_lines(valid: DataFrame, top_n: int = 10) -> DataFrame:
    """The plain-text summary report as (section, line_no, text) rows.

    Sections: the four headline lines, the top products by revenue and the
    revenue of every month, in that order.
    """
    kpis = sales_kpis(valid)
    profile = sales_profile(valid)
    head = kpis.crossJoin(profile.select("first_date", "last_date")).select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("n"), F.concat(F.lit("Total Revenue: "), _fmt_money(F.col("total_revenue"))).alias("t")),
                F.struct(F.lit(2).alias("n"), F.concat(F.lit("Total Transactions: "), F.format_number(F.col("transactions").cast("double"), 0)).alias("t")),
                F.struct(F.lit(3).alias("n"), F.concat(F.lit("Average Transaction: "), F.coalesce(_fmt_money(F.col("avg_transaction")), F.lit("n/a"))).alias("t")),
                F.struct(
                    F.lit(4).alias("n"),
                    F.concat(F.lit("Date Range: "), F.coalesce(F.col("first_date").cast("string"), F.lit("n/a")), F.lit(" to "), F.coalesce(F.col("last_date").cast("string"), F.lit("n/a"))).alias("t"),
                ),
            )
        ).alias("x")
    ).select(F.lit(1).alias("section"), F.col("x.n").alias("line_no"), F.col("x.t").alias("text"))
    top = top_products(valid, "revenue", top_n).select(
        F.lit(2).alias("section"),
        F.col("rank").alias("line_no"),
        F.concat(F.col("rank").cast("string"), F.lit(". "), F.col("product"), F.lit(": "), _fmt_money(F.col("total_revenue"))).alias("text"),
    )
    months = monthly_revenue(valid).select(
        F.lit(3).alias("section"),
        F.row_number().over(Window.orderBy("year_month")).alias("line_no"),
        F.concat(F.col("year_month"), F.lit(": "), _fmt_money(F.col("total_revenue"))).alias("text"),
    )
    return head.unionByName(top).unionByName(months).select(
        F.col("section").cast("int"), F.col("line_no").cast("int"), "text"
    ).orderBy("section", "line_no")


def one_spelling(sales: DataFrame, columns: tuple[str, ...] = ("product", "category", "region")) -> DataFrame:
    """Sales whose names are stripped and spelled alike where only their case differs.

    The most frequent spelling wins, on a tie the first in text order; an empty name becomes null.
    """
    named = sales.select("*", *(nonblank(c).alias(f"_{c}") for c in columns))
    for c in columns:
        counts = named.filter(F.col(f"_{c}").isNotNull()).groupBy(f"_{c}").agg(F.count("*").alias("n"))
        best = counts.groupBy(F.lower(f"_{c}").alias("_key")).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col(f"_{c}").alias("name")))["name"].alias("_best"))
        named = named.join(best, F.lower(f"_{c}") == F.col("_key"), "left").withColumn(c, F.col("_best")).drop("_key", "_best", f"_{c}")
    return named.select(*sales.columns)


def clean_ledger(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every sale once, all rows of sales that have several different versions)."""
    rows = one_spelling(sales).distinct()
    versions = rows.groupBy("sale_id").agg(F.count("*").alias("_n")).filter("_n > 1").select("sale_id")
    return rows.join(versions, "sale_id", "left_anti"), rows.join(versions, "sale_id", "left_semi")
