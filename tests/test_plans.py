"""Physical plans of the report queries stay in the JVM and avoid cartesian products."""

import os

import pytest

from tallyhouse.plans import blog, inventory, sales
from tests.conftest import data_root

REPORTS = [
    (sales, n)
    for n in [
        "sales_profile", "sales_kpis", "monthly_summary", "yearly_summary", "category_performance", "region_revenue",
        "weekday_revenue", "quarterly_revenue", "top_products_by_revenue", "top_products_by_quantity", "monthly_growth",
        "yoy_growth", "best_worst_month", "revenue_trend", "revenue_concentration", "category_share", "revenue_leaders",
        "executive_summary", "dashboard_series", "insights_table", "approx_monthly_customers", "sales_validation_audit",
    ]
] + [
    (inventory, n) for n in ["inventory_report", "low_stock_report", "sales_history", "stock_ledger", "constraint_audit", "inventory_valuation"]
] + [
    (blog, n) for n in ["visible_posts", "post_search", "post_feed_page", "comment_threads", "latest_posts", "post_view_counts", "blog_totals"]
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_plan_is_jvm_only(spark, module, name):
    root = os.path.join(data_root(), "sf0.01")
    plan = getattr(module, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan, plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = sales.top_products_by_revenue(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(revenue,0.00)" in plan
    assert "ReadSchema: struct<product:string,quantity:bigint,revenue:decimal(18,2)>" in plan
