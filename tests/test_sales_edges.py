"""Sales rules on small made-up ledgers: trend windows, ties, empty input, missing months."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.operators import sales as ops

SCHEMA = (
    "sale_id string, sale_date date, product string, category string, quantity long, "
    "unit_price decimal(18,2), revenue decimal(18,2), customer_id string, region string"
)


def _ledger(spark, monthly):
    """One sale per (month index, revenue); month 0 is 2025-01."""
    rows = []
    for i, (m, rev) in enumerate(monthly):
        d = dt.date(2025 + m // 12, m % 12 + 1, 15)
        rows.append((f"S{i}", d, f"P{i % 3}", "C", 1, Decimal(rev), Decimal(rev), f"U{i}", "R"))
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    trend = ops.revenue_trend(empty).first()
    assert (trend.recent_avg, trend.older_avg, trend.trend, trend.trend_pct) == (None, None, "stable", 0.0)
    kpis = ops.sales_kpis(empty).first()
    assert kpis.total_revenue == 0 and kpis.transactions == 0 and kpis.avg_transaction is None
    assert ops.best_worst_month(empty).count() == 0
    assert ops.yoy_growth(empty).count() == 0
    assert ops.top_products(empty).count() == 0
    assert ops.revenue_concentration(empty).first().share_pct is None


@pytest.mark.parametrize(
    "revenues,recent,older,trend",
    [
        ([100], 100.0, 100.0, "decreasing"),
        ([100, 200, 300], 200.0, 200.0, "decreasing"),
        ([100, 200, 300, 400, 500], 400.0, 200.0, "increasing"),
        ([600, 500, 400, 300, 200, 100], 200.0, 500.0, "decreasing"),
    ],
)
def test_trend_windows(spark, revenues, recent, older, trend):
    df = _ledger(spark, list(enumerate(str(r) for r in revenues)))
    row = ops.revenue_trend(df).first()
    assert (row.recent_avg, row.older_avg, row.trend) == (recent, older, trend)
    assert row.trend_pct == pytest.approx(abs(recent - older) / older * 100)


def test_ties_go_to_earliest_month_and_smallest_name(spark):
    df = _ledger(spark, [(0, "50"), (1, "80"), (2, "50"), (4, "80")])
    got = {r.kind: r.year_month for r in ops.best_worst_month(df).collect()}
    assert got == {"best": "2025-02", "worst": "2025-01"}
    growth = {r.year_month: r.revenue_growth for r in ops.monthly_growth(df).collect()}
    # 2025-04 has no sales, so 2025-05 is compared with 2025-03.
    assert set(growth) == {"2025-01", "2025-02", "2025-03", "2025-05"}
    assert growth["2025-05"] == pytest.approx(60.0)
    rows = [("a", "X", "10"), ("b", "W", "10"), ("c", "X", "5"), ("d", "W", "5")]
    sales = spark.createDataFrame(
        [(i, dt.date(2025, 1, 1), p, None, 1, Decimal(r), Decimal(r), None, None) for i, p, r in rows], SCHEMA
    )
    leaders = ops.revenue_leaders(sales).first()
    assert leaders.top_product == "W" and leaders.top_region is None and leaders.top_product_pct == pytest.approx(50.0)


def test_invalid_revenue_is_excluded_but_null_keys_count_in_totals(spark):
    rows = [
        ("1", dt.date(2025, 1, 1), "A", "C", 2, Decimal("5"), Decimal("10"), "U", "R"),
        ("2", dt.date(2025, 1, 1), None, None, None, Decimal("5"), Decimal("20"), None, None),
        ("3", dt.date(2025, 1, 1), "A", "C", 1, Decimal("5"), Decimal("0"), "U", "R"),
        ("4", dt.date(2025, 1, 1), "A", "C", 1, Decimal("5"), Decimal("-5"), "U", "R"),
        ("5", None, "A", "C", 1, Decimal("5"), None, "U", "R"),
    ]
    df = ops.valid_sales(spark.createDataFrame(rows, SCHEMA))
    conc = ops.revenue_concentration(df).first()
    assert (conc.top_revenue, conc.total_revenue) == (Decimal("10.00"), Decimal("30.00"))
    top = ops.top_products(df).collect()
    assert [(r.product, r.total_quantity, r.number_of_sales) for r in top] == [("A", 2, 1)]
