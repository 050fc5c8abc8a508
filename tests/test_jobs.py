"""Whole jobs agree with the reports they are built from, and reruns give the same result."""

import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import blog as blog_ops
from tallyhouse.operators import inventory as inv_ops
from tallyhouse.plans import blog, inventory
from tests.conftest import data_root


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_sync_job(spark, folder, tmp_path):
    root = _folder(folder)
    products = spark.read.parquet(os.path.join(root, "stock_products.parquet"))
    events = spark.read.parquet(os.path.join(root, "stock_events.parquet"))
    first = {r.id: tuple(r) for r in inventory.inventory_sync_job(spark, root, output=str(tmp_path)).collect()}
    again = {r.id: tuple(r) for r in inventory.inventory_sync_job(spark, root, output=str(tmp_path)).collect()}
    assert first == again
    valid = inv_ops.validate_products(products).filter(F.col("reject_reason").isNull())
    stocked = {r.id: r.stock for r in inv_ops.with_stock(products, events).collect()}
    expected_ids = {r.id for r in valid.collect()}
    assert set(first) == expected_ids
    for pid, row in first.items():
        assert row[4] == stocked[pid] and row[6] == (stocked[pid] <= 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blog_activity_job(spark, folder, tmp_path):
    root = _folder(folder)
    posts = spark.read.parquet(os.path.join(root, "blog_posts.parquet"))
    hits = spark.read.parquet(os.path.join(root, "post_hits.parquet"))
    comments = spark.read.parquet(os.path.join(root, "blog_comments.parquet"))
    users = spark.read.parquet(os.path.join(root, "blog_users.parquet"))
    got = {r.id: (r.views, r.updated_at, r.comments) for r in blog.blog_activity_job(spark, root, output=str(tmp_path)).collect()}
    again = {r.id: (r.views, r.updated_at, r.comments) for r in blog.blog_activity_job(spark, root, output=str(tmp_path)).collect()}
    assert got == again
    views = {r.id: (r.views, r.updated_at) for r in blog_ops.view_counts(posts, hits).collect()}
    accepted = blog_ops.validate_comments(comments, posts, users).filter(F.col("reject_reason").isNull())
    counts = {r.post_id: r["count"] for r in accepted.groupBy("post_id").count().collect()}
    assert got == {pid: (v, u, counts.get(pid, 0)) for pid, (v, u) in views.items()}
