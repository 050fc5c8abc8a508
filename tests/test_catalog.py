"""Catalog listing, category deletes, snapshot sections, grade bands and weather payloads."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import catalog as ops
from tallyhouse.operators.grading import grade
from tallyhouse.sources import snapshot
from tallyhouse.sources.weather import flatten_payloads
from tests.conftest import data_root


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def test_grade_band_edges(spark):
    marks = spark.createDataFrame([(m,) for m in [39, 40, 59, 60, 74, 75, 89, 90, 120, -3]] + [(None,)], "marks int")
    graded, rejects = grade(marks)
    got = {r.marks: (r.grade, r.comment) for r in graded.collect()}
    assert got == {
        39: ("F", "Failed"), 40: ("C", "Needs Improvement"), 59: ("C", "Needs Improvement"), 60: ("B", "Good"),
        74: ("B", "Good"), 75: ("A", "Very Good"), 89: ("A", "Very Good"), 90: ("A+", "Excellent"),
        120: ("A+", "Excellent"), -3: ("F", "Failed"),
    }
    assert rejects.count() == 1


def test_weather_flatten(spark):
    # Made-up API responses: numeric and quoted codes, a failure code and broken JSON.
    rows = [
        (1, '{"cod": 200, "name": "Pune", "sys": {"country": "IN"}, "main": {"temp": 30.5, "humidity": 40}, "weather": [{"description": "light rain"}, {"description": "x"}]}'),
        (2, '{"cod": "200", "name": "Oslo", "sys": {"country": "NO"}, "main": {"temp": -2.0, "humidity": 80}, "weather": [{"description": "o\'clear SKY"}]}'),
        (3, '{"cod": "404", "message": "city not found"}'),
        (4, "not json"),
        (5, '{"cod": 200, "name": "Nowhere", "sys": {}, "main": {}, "weather": []}'),
    ]
    payloads = spark.createDataFrame(rows, "event_id long, payload string")
    good, bad = flatten_payloads(payloads)
    got = {r.event_id: tuple(r)[1:] for r in good.collect()}
    assert got[1] == ("Pune", "IN", 30.5, 40, "Light Rain")
    assert got[2] == ("Oslo", "NO", -2.0, 80, "O'Clear Sky")
    assert got[5] == ("Nowhere", None, None, None, None)
    assert sorted(r.event_id for r in bad.collect()) == [3, 4]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_documents_round_trip(spark, folder, tmp_path):
    root = _folder(folder)
    users = spark.read.parquet(os.path.join(root, "shop_users.parquet"))
    path = str(tmp_path / "docs")
    snapshot.write_user_documents(users, path, files=4)
    loaded = snapshot.load_user_documents(spark, path)
    roles = F.when(F.col("role").isin(*snapshot.ROLES), F.col("role")).otherwise(F.lit("customer"))
    expected = users.select(
        "username", "id", "full_name", F.coalesce("active", F.lit(True)), roles, "shipping_address",
        F.coalesce("failed_attempts", F.lit(0)), "locked_until",
    )
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_product_section_export(spark, tmp_path):
    t0 = dt.datetime(2025, 3, 1, 8, 5, 9, 120000, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2025, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = [
        ("p1", "Mug", Decimal("0.50"), 3, "c1", None, [("a", "1"), ("b", "2"), ("a", "3")], t0, t1),
        ("p2", "Lamp", Decimal("1234.00"), 0, "c2", "bright", [], t1, t1),
    ]
    schema = "id string, name string, price decimal(18,2), stock long, category_id string, description string, metadata array<struct<key: string, value: string>>, created_at timestamp, updated_at timestamp"
    products = spark.createDataFrame(rows, schema)
    snapshot.write_section(snapshot.product_records(products), str(tmp_path), "products")
    snapshot.write_section(snapshot.user_records(spark.createDataFrame([("u", "i", "n", True, "admin", None, 0, None)], "username string, id string, full_name string, active boolean, role string, shipping_address string, failed_attempts int, locked_until timestamp")), str(tmp_path), "users")
    got = {r.id: r for r in snapshot.read_section(spark, str(tmp_path), "products", snapshot.PRODUCT_RECORD).collect()}
    assert got["p1"].price_text == "0.50" and got["p2"].price_text == "1234.00"
    assert got["p1"].metadata == {"a": "3", "b": "2"} and got["p1"].description == ""
    assert got["p1"].created_text == "2025-03-01T08:05:09.120000+00:00"
    assert got["p1"].updated_text == "2025-03-02T00:00:00+00:00"
    # Writing the products section again leaves the users section as it was.
    users_before = snapshot.read_section(spark, str(tmp_path), "users", "id string").collect()
    snapshot.write_section(snapshot.product_records(products), str(tmp_path), "products")
    assert snapshot.read_section(spark, str(tmp_path), "users", "id string").collect() == users_before


def test_listing_and_cascade_delete(spark):
    products = spark.createDataFrame(
        [("p1", "A", Decimal("1.00"), 0, "c1", ""), ("p2", "B", Decimal("2.00"), 5, "c2", None), ("p3", "C", Decimal("3.00"), 1, "gone", "text")],
        "id string, name string, price decimal(18,2), stock long, category_id string, description string",
    )
    got = {r.id: (r.description_text, r.in_stock) for r in ops.listing(products).collect()}
    assert got == {"p1": ("No description", False), "p2": ("No description", True), "p3": ("text", True)}
    categories = spark.createDataFrame([("c1",), ("c2",)], "id string")
    keys = spark.createDataFrame([("c1",), ("gone",)], "category_id string")
    cats, kept = ops.delete_categories(categories, products, keys)
    assert [r.id for r in cats.collect()] == ["c2"] and [r.id for r in kept.collect()] == ["p2"]
    admitted = {r.id: r.reject_reason for r in ops.admit_products(products, categories).collect()}
    assert admitted == {"p1": "stock_not_positive", "p2": None, "p3": "unknown_category"}


def test_policy_rules(spark):
    from tallyhouse.operators.policy import audit_actions

    blog_users = spark.createDataFrame([(1, "ann", True), (2, "ben", False), (3, "cas", None)], "id long, username string, is_admin boolean")
    posts = spark.createDataFrame([(10, 2), (11, None)], "id long, author_id long")
    shop_users = spark.createDataFrame([("a", "ada", "admin"), ("c", "cy", "customer")], "id string, username string, role string")
    # Made-up attempted actions covering each rule.
    rows = [
        ("1", "blog", "2", "edit_post", "10"), ("2", "blog", "3", "delete_post", "10"), ("3", "blog", "1", "delete_post", "11"),
        ("4", "blog", "2", "view_dashboard", None), ("5", "shop", "c", "add_product", None), ("6", "shop", "a", "delete_user", "a"),
        ("7", "shop", "a", "delete_user", "c"), ("8", "shop", "c", "create_admin", None), ("9", "shop", "zz", "list_orders", None),
        ("10", "shop", "a", "delete_user", "ada"), ("11", "shop", "a", "delete_user", "cy"),
    ]
    actions = spark.createDataFrame(rows, "action_id string, system string, actor_id string, action string, target_id string")
    got = {r.action_id: (r.allowed, r.reason) for r in audit_actions(actions, blog_users, posts, shop_users).collect()}
    assert got == {
        "1": (True, "author"), "2": (False, "not_author"), "3": (True, "admin"), "4": (False, "not_admin"),
        "5": (False, "not_admin"), "6": (False, "self_delete"), "7": (True, "admin"), "8": (False, "not_admin"),
        "9": (False, "unknown_actor"), "10": (False, "self_delete"), "11": (True, "admin"),
    }
