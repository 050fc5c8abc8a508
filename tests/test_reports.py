"""Reports and jobs against their reference SQL and against plain models on small rows."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import baskets, blog, demand
from tallyhouse.plans import accounts, expenses, inventory, sales
from tallyhouse.plans import blog as blog_plans
from tallyhouse.plans.publish import current_run_dir
from tallyhouse.plans.reference_sql import reference_sql
from tallyhouse.streaming import sales_mart
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root

REPORTS = [
    (sales, "customer_value_job"), (sales, "cohort_retention"), (accounts, "login_attack_report"), (inventory, "gross_profit_report"),
    (inventory, "replenishment_plan"), (inventory, "stockout_report"), (sales, "sales_cleanup_job"), (blog_plans, "blog_traffic_report"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name", REPORTS)
def test_report_matches_reference_sql(spark, module, name, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(getattr(module, name)(spark, root).collect(), duck_rows(root, reference_sql(name)))


def test_sales_mart_reads_each_file_once(spark, tmp_path):
    root = os.path.join(data_root(), "odd")
    rows = spark.read.parquet(os.path.join(root, "sale_records.parquet"))
    feed, out, saved = (str(tmp_path / n) for n in ("feed", "out", "checkpoint"))
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=3)
    for part in (parts[0], parts[1]):
        part.write.mode("append").parquet(feed)
    sales_mart.run_sales_mart(spark, feed, out, saved, files_per_batch=1)
    parts[2].write.mode("append").parquet(feed)
    for _ in range(2):
        got = sales_mart.run_sales_mart(spark, feed, out, saved)
    assert_same_rows(got.collect(), duck_rows(root, reference_sql("sales_mart_job")))


def test_every_pair_of_a_large_order_meets_once(spark):
    orders = {1: "abcdefghij", 2: "ab", 3: "b", 4: "bca"}
    lines = spark.createDataFrame([(o, p) for o, held in orders.items() for p in held + held[0]], "seg long, product_id string")
    got = {(r.product_a, r.product_b): tuple(r[2:]) for r in baskets.bought_together(lines, "seg", block=3).collect()}
    count = lambda *ps: sum(all(p in held for p in ps) for held in orders.values())
    expected = {(a, b): (count(a, b), count(a), count(b), count(a, b) * 4 / (count(a) * count(b))) for a in "abcdefghij" for b in "abcdefghij" if a < b}
    assert got == expected


def test_forecast_beats_repeating_the_last_month(spark):
    root = os.path.join(data_root(), "sf0.01")
    rows = pd.read_parquet(os.path.join(root, "sale_records.parquet"))
    rows = rows[(rows.revenue.astype(float) > 0) & rows["product"].notna() & rows.sale_date.notna()]
    daily = rows.groupby(["product", "sale_date"]).quantity.sum()
    got = sales.demand_forecast(spark, root).toPandas()
    last = rows.sale_date.max()
    assert got.day.max() == last and got.groupby("product").day.nunique().eq(28).all()
    assert set(got["product"]) == set(rows[rows.sale_date <= last - dt.timedelta(28)]["product"])
    units = lambda p, day: int(daily.get((p, day), 0))
    assert [units(p, d) for p, d in zip(got["product"], got.day)] == got.actual.tolist()
    repeated = [units(p, d - dt.timedelta(28)) for p, d in zip(got["product"], got.day)]
    error = ((got.forecast - got.actual) ** 2).sum()
    assert got.forecast.ge(0).all() and error <= 0.8 * ((pd.Series(repeated) - got.actual) ** 2).sum()


def test_forecast_uses_no_test_day(spark):
    days = [(p, dt.date(2025, 1, 1) + dt.timedelta(d), 1 + d % 7) for p in "ab" for d in range(200)]
    late = [("a", dt.date(2025, 7, 15), 9000)]  # within the last 28 days
    frames = (spark.createDataFrame(rows, "product string, sale_date date, quantity long") for rows in (days, days + late))
    one, two = ({(r["product"], r.day): r.forecast for r in demand.forecasts(f).where("actual is not null").collect()} for f in frames)
    assert one == two and len(one) == 56


def test_expense_categories_add_up(spark):
    root = os.path.join(data_root(), "odd")
    got = expenses.expense_category_report(spark, root).toPandas()
    months = {r.month: (r.total, r.entries) for r in expenses.monthly_expenses(spark, root).collect()}
    sums = got.groupby("month")[["total", "entries"]].sum()
    assert sums.total.to_dict() == pytest.approx({m: t for m, (t, _) in months.items()}) and sums.entries.to_dict() == {m: n for m, (_, n) in months.items()}
    assert (got.category == got.category.str.strip().str.lower()).all() and not got.duplicated(["month", "category"]).any()


def test_access_by_header(spark):
    # Made-up sessions: one ended, one of a deleted user.
    log = [(1, "session", "T1", "ann"), (2, "session", "T2", "bob"), (3, "logout", "T2", None), (4, "session", "T3", "gone"), (5, "session", "T4", "root")]
    requests = [(10, "Bearer T1", False), (11, "bEaReR T1", True), (12, "T2", False), (13, "T3", False), (14, None, False), (15, "T4", True), (16, " T1", False)]
    from tallyhouse.operators.accounts import request_access

    got = request_access(
        spark.createDataFrame(requests, "seq long, header string, admin_only boolean"),
        spark.createDataFrame(log, "seq long, action string, token string, username string"),
        spark.createDataFrame([("1", "ann", None), ("2", "bob", "admin"), ("3", "root", "admin")], "id string, username string, role string"),
    )
    assert {r.seq: (r.token, r.username, r.outcome) for r in got.collect()} == {
        10: ("T1", "ann", "ok"), 11: ("T1", "ann", "forbidden"), 12: ("T2", None, "unauthorized"), 13: ("T3", None, "unauthorized"),
        14: (None, None, "unauthorized"), 15: ("T4", "root", "ok"), 16: (" T1", None, "unauthorized"),
    }


def test_inventory_intake(spark, tmp_path):
    root = os.path.join(data_root(), "odd")
    got = inventory.inventory_intake_job(spark, root, str(tmp_path), "2026-01-01 00:00:00").toPandas().sort_values("product_id")
    products = spark.read.parquet(os.path.join(root, "stock_products.parquet")).toPandas().sort_values("id")
    events = spark.read.parquet(os.path.join(root, "stock_events.parquet")).filter("action = 'set'").toPandas().sort_values("seq").drop_duplicates("product_id").set_index("product_id")
    seen, expected = set(), []
    for p in products.itertuples():
        sku, name = p.sku.strip(), p.name.strip()
        if sku and name and sku not in seen:
            seen.add(sku)
            units = events.quantity.get(p.id)
            created = pd.Timestamp("2026-01-01") if pd.isna(p.created_at) else p.created_at
            expected.append((len(seen), p.id, sku, name, (p.category or "").strip() or None, p.cost_price, p.selling_price, created, 0 if pd.isna(units) else int(units)))
    assert [tuple(None if pd.isna(v) else v for v in r) for r in got.itertuples(index=False)] == expected
    run = current_run_dir(spark, "inventory_intake", str(tmp_path))
    assert spark.read.parquet(f"{run}/refused").count() == len(products) - len(expected)
    assert spark.read.parquet(f"{run}/sales").count() == 0


def test_declared_tables_refuse_missing_values(spark, tmp_path):
    from tallyhouse.operators.declared import Field, conform

    rows = spark.createDataFrame([(1, None), (2, "x")], "id long, name string")
    table = [Field("id", "bigint", True), Field("name", "string", True), Field("level", "int", True, F.lit(3))]
    assert conform(rows.where("id = 2"), "t", table).collect() == [(2, "x", 3)]
    with pytest.raises(Exception, match="t.name must not be null"):
        conform(rows, "t", table).write.parquet(str(tmp_path / "t"))


def test_edits_by_permission_text_and_schedule(spark, tmp_path):
    at, old = dt.datetime(2026, 7, 1), dt.datetime(2025, 1, 1)
    posts = spark.createDataFrame(
        [(i, "Old", "text", 7 if i != 6 else None, "draft", None, old if i == 2 else None, "News", "a,b", old) for i in range(1, 9)],
        "id long, title string, content string, author_id long, status string, scheduled_for timestamp_ntz, published_at timestamp_ntz, category_name string, tag_text string, updated_at timestamp_ntz",
    )
    users = spark.createDataFrame([(7, None), (8, False), (9, True)], "id long, is_admin boolean")
    forms = [  # post, editor, title, schedule
        (1, 7, " New ", ""), (2, 9, "New", None), (3, 8, "New", ""), (4, 7, "  ", ""), (5, 7, "New", "tomorrow"), (6, 7, "New", ""), (7, 7, "New", "2026-08-01T09:00"),
    ]
    edits = spark.createDataFrame([(p, e, at, t, "body", "published", " Tips ", "B, c,b", s) for p, e, t, s in forms],
        "id long, editor_id long, edited_at timestamp_ntz, title string, content string, status string, category_name string, tag_text string, schedule string")
    checked = blog.check_edits(edits, posts, users)
    got = {r.id: (r.outcome, r.title, r.category, r.tags, r.scheduled_for, r.published_at, r.updated_at) for r in checked.collect()}
    none = (None,) * 6
    assert got == {
        1: ("saved", "New", "Tips", ["b", "c"], None, at, at), 2: ("saved", "New", "Tips", ["b", "c"], None, old, at), 3: ("forbidden", *none),
        4: ("text_required", *none), 5: ("bad_schedule", *none), 6: ("forbidden", *none),
        7: ("saved", "New", "Tips", ["b", "c"], dt.datetime(2026, 8, 1, 9), None, at),
    }
    after = {r.id: r for r in blog.apply_edits(posts, checked).collect()}
    assert all(after[r.id] == r for r in posts.collect() if r.id in (3, 4, 5, 6, 8))
    assert (after[1].title, after[1].category_name, after[1].tag_text, after[1].updated_at) == ("New", "Tips", "b,c", at)

    folder = str(tmp_path / "blog")
    posts.withColumn("is_deleted", F.lit(False)).write.parquet(f"{folder}/blog_posts.parquet")
    users.write.parquet(f"{folder}/blog_users.parquet")
    ids = []
    for _ in range(2):
        blog_plans.blog_editing_job(spark, folder, edits, str(tmp_path))
        run = current_run_dir(spark, "blog_editing", str(tmp_path))
        names = {name: spark.read.parquet(f"{run}/{name}") for name in ("categories", "post_categories", "tags", "post_tags", "refused")}
        linked = names["post_tags"].join(names["tags"], "tag_id").groupBy("post_id").agg(F.sort_array(F.collect_list("tag_name")).alias("t"))
        assert {r.post_id: r.t for r in linked.collect()} == {i: ["b", "c"] if i in (1, 2, 7) else ["a", "b"] for i in range(1, 9)}
        assert names["refused"].count() == 4
        ids.append((sorted(map(tuple, names["tags"].collect())), sorted(map(tuple, names["categories"].collect()))))
    assert ids[0] == ids[1] and [n for _, n in ids[0][1]] == ["News", "Tips"]


def test_monthly_results_add_up(spark, tmp_path):
    from tallyhouse.operators import shop
    from tallyhouse.plans.results import monthly_results_job
    from tallyhouse.plans.shop import current_replay

    root = os.path.join(data_root(), "odd")
    got = monthly_results_job(spark, root, str(tmp_path)).toPandas().set_index("month").astype(float)
    undated = spark.read.parquet(f"{current_run_dir(spark, 'monthly_results', str(tmp_path))}/undated").toPandas().groupby("source").amount.sum()
    profit = inventory.gross_profit_report(spark, root).toPandas()
    products = spark.read.parquet(os.path.join(root, "shop_products.parquet"))
    paid = shop.paid_sales(current_replay(spark, root, str(tmp_path)), products).toPandas()
    valid = sales.sales_valid_rows(spark, root).toPandas()
    totals = {
        "ledger_revenue": valid.revenue.astype(float).sum(), "stock_revenue": profit.revenue.astype(float).sum(), "stock_cost": profit.cost.astype(float).sum(),
        "shop_revenue": paid.revenue.astype(float).sum(), "expenses": sum(r.total for r in expenses.monthly_expenses(spark, root).collect()),
    }
    for name, total in totals.items():
        assert got[name].sum() + undated.get(name, 0) == pytest.approx(total), name
    assert got.result.tolist() == pytest.approx((got.ledger_revenue + got.stock_revenue + got.shop_revenue - got.stock_cost - got.expenses).tolist())
    assert undated["ledger_revenue"] > 0 and got.index.str.fullmatch(r"\d{4}-\d\d").all()


def test_word_index_and_ranked_search(spark, tmp_path):
    import math
    from collections import Counter

    import regex

    root = os.path.join(data_root(), "odd")
    posts = [p for p in spark.read.parquet(os.path.join(root, "blog_posts.parquet")).collect() if p.is_deleted is False]
    split = lambda text: regex.findall(r"[\p{L}\p{M}\p{N}]+", "".join(c.lower() if c.isascii() else c for c in text))
    counts = {p.id: Counter(split(p.title) + split(p.content)) for p in posts}
    spread = Counter(term for c in counts.values() for term in c)
    titles = {p.id: set(split(p.title)) for p in posts}
    got = {(r.term, r.post_id): (r.occurrences, r.in_title, r.weight) for r in blog_plans.post_search_index_job(spark, root, str(tmp_path)).collect()}
    weight = lambda term, post: counts[post][term] * math.log(len(posts) / spread[term])
    assert got == {(t, p): (n, t in titles[p], pytest.approx(weight(t, p))) for p, c in counts.items() for t, n in c.items()}
    words = [t for t, _ in spread.most_common(40)[30:33]]
    found = [(r.post_id, r.weight) for r in blog_plans.ranked_search(spark, " ".join(words).upper() if all(map(str.isascii, words)) else " ".join(words), str(tmp_path)).collect()]
    expected = {p: sum(weight(t, p) for t in words) for p in counts if any(t in counts[p] for t in words)}
    assert dict(found) == pytest.approx(expected) and found == sorted(found, key=lambda r: (-r[1], -r[0]))
