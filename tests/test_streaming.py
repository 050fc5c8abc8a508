"""Streaming twins end with the same rows as their batch reports, across a restart."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tallyhouse.operators import accounts as account_ops
from tallyhouse.operators import blog as blog_ops
from tallyhouse.operators import stock as stock_ops
from tallyhouse.streaming import lockout, stock, views
from tests.conftest import data_root

PARTS = 4


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _split(df, path, parts):
    """Writes the given hash parts of ``df`` as new files (copies of a row may land apart)."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns, F.monotonically_increasing_id()), F.lit(PARTS)))
    for i in parts:
        tagged.filter(F.col("_part") == i).drop("_part").write.mode("append").parquet(path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_view_counts_stream_equals_batch(spark, folder, tmp_path):
    root = _folder(folder)
    posts = spark.read.parquet(os.path.join(root, "blog_posts.parquet"))
    hits = spark.read.parquet(os.path.join(root, "post_hits.parquet"))
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _split(hits, feed, [0, 1])
    views.run_view_counts(spark, feed, posts, out, ckpt, files_per_batch=1)
    _split(hits, feed, [2, 3])
    got = {r.id: (r.hits, r.views) for r in views.run_view_counts(spark, feed, posts, out, ckpt, files_per_batch=1).collect()}
    counts = blog_ops.counted_hits(hits, posts)
    batch = blog_ops.view_counts(posts, hits).join(counts.withColumnRenamed("post_id", "id"), "id")
    assert got == {r.id: (r.hits, r.views) for r in batch.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_stream_equals_batch(spark, folder, tmp_path):
    root = _folder(folder)
    products = spark.read.parquet(os.path.join(root, "stock_products.parquet"))
    events = spark.read.parquet(os.path.join(root, "stock_events.parquet"))
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _split(events, feed, [3, 1])
    stock.run_stock_levels(spark, feed, products, out, ckpt, files_per_batch=1)
    _split(events, feed, [0, 2])
    got = {r.product_id: (r.quantity, r.last_updated) for r in stock.run_stock_levels(spark, feed, products, out, ckpt, files_per_batch=1).collect()}
    batch = stock_ops.current_stock(stock_ops.known_events(events, products))
    assert got == {r.product_id: (r.stock, r.last_updated) for r in batch.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lockout_stream_equals_batch(spark, folder, tmp_path):
    root = _folder(folder)
    users = spark.read.parquet(os.path.join(root, "shop_users.parquet"))
    log = spark.read.parquet(os.path.join(root, "account_events.parquet"))
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _split(log, feed, [2])
    lockout.run_login_outcomes(spark, feed, users, out, ckpt, files_per_batch=1)
    _split(log, feed, [0, 3, 1])
    got = {r.seq: (r.username, r.outcome) for r in lockout.run_login_outcomes(spark, feed, users, out, ckpt, files_per_batch=1).collect()}
    batch = account_ops.login_outcomes(log, users)
    assert got == {r.seq: (r.username, r.outcome) for r in batch.collect()}


def test_state_entries_stay_small_for_one_busy_key(spark, tmp_path):
    """5,000 made-up events of one user and one product, arriving in no order and in several batches."""
    from tallyhouse.streaming.state import RANGE_EVENTS

    n = 5000
    base = spark.range(n).withColumn("seq", F.col("id") * 1_000_003).withColumn("ts", F.timestamp_seconds(1_750_000_000 + F.col("id") * 200))
    part = F.pmod(F.xxhash64("id"), F.lit(3))
    log = base.select("seq", "ts", F.when(F.col("id") % 97 == 0, "reset").otherwise("login").alias("action"), F.lit("busy").alias("username"), (F.col("id") % 6 == 0).alias("password_ok"), part.alias("_part"))
    users = spark.createDataFrame([("1", "busy", True, 0, None)], "id string, username string, active boolean, failed_attempts int, locked_until timestamp")
    moves = base.select("seq", F.col("ts").cast("timestamp_ntz").alias("ts"), F.lit(1).cast("long").alias("product_id"), F.when(F.col("id") == 300, "set").otherwise("adjust").alias("action"), F.col("id").alias("quantity"), part.alias("_part"))
    products = spark.createDataFrame([(1,)], "id long")
    for i in range(3):
        log.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        moves.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(str(tmp_path / "moves"))
    out = lockout.run_login_outcomes(spark, str(tmp_path / "log"), users, str(tmp_path / "o1"), str(tmp_path / "c1"), files_per_batch=1)
    assert sorted(map(tuple, out.collect())) == sorted((r.seq, r.username, r.outcome) for r in account_ops.login_outcomes(log, users).collect())
    levels = stock.run_stock_levels(spark, str(tmp_path / "moves"), products, str(tmp_path / "o2"), str(tmp_path / "c2"), files_per_batch=1)
    assert [r.quantity for r in levels.collect()] == [sum(range(300, n))]
    for checkpoint, name in (("c1/known", "ranges"), ("c2", "changes")):
        state = spark.read.format("statestore").option("stateVarName", name).load(str(tmp_path / checkpoint))
        sizes = [r.n for r in state.select(F.size("user_map_value.seqs").alias("n")).collect()] if "user_map_value" in state.columns else [
            r.n for r in state.select(F.explode("map_value")).select(F.size("value.seqs").alias("n")).collect()
        ]
        assert sum(sizes) >= n - 301 - 60 and max(sizes) <= RANGE_EVENTS


def test_state_has_few_parts_for_each_core(spark, tmp_path):
    """Every part costs time in every batch, so a session made for large shuffles must not set their number."""
    from tallyhouse.streaming.state import PARTITIONS, STATE_PARTS_PER_CORE

    spark.range(20).selectExpr("id as seq", "timestamp_ntz'2025-01-01' as ts", "id % 3 as post_id", "1L as user_id").write.parquet(str(tmp_path / "hits"))
    posts = spark.createDataFrame([(i, False, 0) for i in range(3)], "id long, is_deleted boolean, views long")
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, "40")
    try:
        counts = views.run_view_counts(spark, str(tmp_path / "hits"), posts, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        assert sorted(r.hits for r in counts.collect()) == [6, 7, 7]
        assert spark.conf.get(PARTITIONS) == "40"
    finally:
        spark.conf.set(PARTITIONS, before)
    parts = [p for p in os.listdir(tmp_path / "ckpt" / "state" / "0") if p.isdigit()]
    assert len(parts) == STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism < 40


class MemoryState:
    """The state of one key, kept in a dict in place of a state store."""

    def __init__(self):
        self.held = {}
        self.getValueState = self.getMapState = lambda name, *schemas: self

    def exists(self):
        return () in self.held

    def get(self):
        return self.held.get(())

    def update(self, value):
        self.held[()] = value

    def getValue(self, key):
        return self.held[key]

    def updateValue(self, key, value):
        self.held[key] = value

    def removeKey(self, key):
        del self.held[key]


def test_stock_level_takes_plain_rows():
    """No data frame per product and batch; large quantities stay exact beside missing ones."""
    level = stock.StockLevel()
    level.init(MemoryState())
    event = lambda seq, action, quantity: Row(product_id=7, seq=seq, ts_micros=seq * 10, action=action, quantity=quantity)
    many = 2**53 + 1
    assert list(level.handleInputRows((7,), iter([event(1, "sale", None)]), None)) == [(7, 0, None)]
    assert list(level.handleInputRows((7,), iter([event(5, "adjust", many), event(9, "set", None), event(8, "sale", 2)]), None)) == [(7, many - 2, 80)]
    assert list(level.handleInputRows((7,), iter([event(6, "set", 10)]), None)) == [(7, 8, 80)]
