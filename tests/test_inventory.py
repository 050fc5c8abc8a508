"""Inventory queries against reference SQL and a sequential model of the stock rules."""

import datetime as dt
import os

import pytest

from tallyhouse.operators import inventory as inv_ops
from tallyhouse.operators import stock as stock_ops
from tallyhouse.plans import inventory
from tests.conftest import data_root

SQL_QUERIES = ["inventory_report", "low_stock_report", "sales_history", "sale_posting", "keyed_upsert", "stock_ledger", "constraint_audit", "inventory_valuation"]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _sequential_ledger(rows):
    """Plain-Python replay of the stock rules, one product at a time."""
    out = {}
    state = {}
    for seq, ts, pid, action, qty in sorted(rows, key=lambda r: r[0]):
        level, last = state.get(pid, (0, None))
        if qty is not None:
            if action == "set":
                level = qty
            elif action == "adjust":
                level += qty
            elif action == "sale":
                level -= qty
            last = ts
        state[pid] = (level, last)
        out[seq] = (level, last)
    return out, state


@pytest.mark.parametrize("width", [1, 3, 7, 1 << 40])
def test_chunked_ledger_matches_sequential_replay(spark, width):
    t0 = dt.datetime(2025, 1, 1)
    # Made-up events covering sets, null quantities, negative levels and one hot product.
    rows = []
    for i in range(60):
        pid = 1 if i % 3 else (i % 4) + 2
        action = ["adjust", "sale", "set", "adjust", "sale"][i % 5]
        qty = None if i % 11 == 0 else (i * 7) % 13
        rows.append((i * 2 + 1, t0 + dt.timedelta(minutes=i), pid, action, qty))
    df = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, product_id long, action string, quantity long")
    got = {r.seq: (r.stock_after, r.last_updated) for r in stock_ops.stock_ledger(df, chunk_width=width).collect()}
    expected, final = _sequential_ledger(rows)
    assert got == expected
    levels = {r.product_id: (r.stock, r.last_updated) for r in stock_ops.current_stock(df).collect()}
    assert levels == final


def test_update_rejects_clashing_sku_and_ignores_unknown_ids(spark):
    table = spark.createDataFrame(
        [(1, "A", "one", 1.0), (2, "B", "two", 2.0), (3, "C", "three", 3.0)], "id long, sku string, name string, price double"
    )
    changes = spark.createDataFrame(
        [(1, "B", "uno"), (2, "B", None), (9, "Z", "nine")], "id long, sku string, name string"
    )
    nxt, rejects = inv_ops.update_by_key(table, changes, ["sku", "name"])
    assert sorted(nxt.collect()) == sorted([(1, "A", "one", 1.0), (2, "B", None, 2.0), (3, "C", "three", 3.0)])
    assert [r.id for r in rejects.collect()] == [1]


def test_insert_assigns_ids_in_submission_order(spark):
    subs = spark.createDataFrame(
        [(5, " X ", "x"), (2, "Y", "y"), (7, "X", "x again"), (9, "  ", "blank"), (11, "Z", "z")], "id long, sku string, name string"
    )
    accepted, rejects = inv_ops.insert_products(subs)
    assert [(r.new_id, r.source_id, r.sku) for r in accepted.orderBy("new_id").collect()] == [(1, 2, "Y"), (2, 5, "X"), (3, 11, "Z")]
    assert sorted((r.source_id, r.reject_reason) for r in rejects.collect()) == [(7, "duplicate_sku"), (9, "sku_required")]


def test_sale_postings_accumulate(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    posted = [inventory.sale_posting(spark, root, output=str(tmp_path)).count() for _ in range(2)]
    kept = spark.read.parquet(f"{tmp_path}/sale_posting/sales")
    assert kept.count() == sum(posted) > 0
    assert kept.select("batch").distinct().count() == 2


def test_update_rejects_a_given_value_that_another_row_holds(spark):
    table = spark.createDataFrame([(1, "A", "x"), (2, "A", "y"), (3, "B", "z")], "id long, sku string, name string")
    changes = spark.createDataFrame([(1, "A", "x2", True), (2, "A", "y2", False)], "id long, sku string, name string, sku_given boolean")
    after, rejects = inv_ops.update_by_key(table, changes, ["sku", "name"])
    assert sorted(map(tuple, after.collect())) == [(1, "A", "x"), (2, "A", "y2"), (3, "B", "z")]
    assert [r.id for r in rejects.collect()] == [1]
