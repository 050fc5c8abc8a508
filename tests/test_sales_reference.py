"""Sales reports against their reference SQL on the sample tables."""

import os

import pytest

from tallyhouse.plans import sales
from tallyhouse.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root

EXACT = [
    "sales_valid_rows", "sales_calendar_features", "sales_profile", "sales_kpis", "monthly_summary",
    "yearly_summary", "average_monthly_revenue", "category_performance", "region_revenue", "weekday_revenue",
    "quarterly_revenue", "top_products_by_revenue", "top_products_by_quantity", "monthly_growth", "yoy_growth",
    "best_worst_month", "revenue_trend", "revenue_concentration", "category_share", "revenue_leaders",
    "currency_convert", "sales_validation_audit", "dashboard_series", "executive_summary",
]

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, name, folder):
    root = _folder(folder)
    actual = getattr(sales, name)(spark, root).collect()
    expected = duck_rows(root, reference_sql(name))
    assert_same_rows(actual, expected)


def test_approx_customers_within_five_percent(spark):
    root = _folder("sf0.01")
    actual = sales.approx_monthly_customers(spark, root).collect()
    expected = duck_rows(root, reference_sql("approx_monthly_customers"))
    assert_same_rows(actual, expected, tolerances={3: 0.05})
