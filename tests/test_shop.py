"""Shop replay against a sequential model that applies every event in seq order."""

import os
from collections import OrderedDict, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import shop as ops
from tests.conftest import data_root

METHODS = {"card", "upi", "bank_transfer", "cod"}


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _frame(path):
    df = pd.read_parquet(path, dtype_backend="numpy_nullable")
    return df.astype(object).where(df.notna(), None)


def shop_model(events, products):
    stock = {p.id: int(p.stock) for p in products.itertuples()}
    carts = defaultdict(OrderedDict)
    receipts, orders = {}, {}
    ev_out, ck_out, cf_out = {}, {}, {}
    for r in events.sort_values("seq").itertuples():
        pid, q = r.product_id, r.quantity
        if r.action == "add":
            ok = pid in stock and q is not None and q >= 1 and stock[pid] >= q
            if ok:
                stock[pid] -= q
                carts[r.user_id][pid] = carts[r.user_id].get(pid, 0) + q
            ev_out[r.seq] = (pid, "add", "accepted" if ok else "rejected", stock.get(pid), False)
        elif r.action == "remove":
            if q is not None and q >= 1:
                cart = carts[r.user_id]
                held = cart.get(pid, 0)
                if pid in cart:
                    cart[pid] -= q
                    if cart[pid] <= 0:
                        del cart[pid]
                if pid in stock:
                    stock[pid] += q
                ev_out[r.seq] = (pid, "remove", "accepted", stock.get(pid), q > held)
            else:
                ev_out[r.seq] = (pid, "remove", "rejected", stock.get(pid), False)
        elif r.action == "checkout":
            cart = carts[r.user_id]
            if not cart:
                ck_out[r.seq] = ("rejected", "empty_cart")
            elif r.method not in METHODS:
                ck_out[r.seq] = ("rejected", "unknown_method")
            else:
                items = list(cart.items())
                if r.reference is not None:
                    receipts[r.reference] = {"method": r.method, "code": r.issued_code, "order": r.seq}
                orders[r.seq] = {
                    "order_id": r.order_id,
                    "seq": r.seq, "user": r.user_id, "items": items, "method": r.method, "reference": r.reference,
                    "status": "paid" if r.method == "upi" else "created", "ok": 0, "failed": 0,
                }
                ck_out[r.seq] = ("accepted", None)
                cart.clear()
        elif r.action == "confirm":
            rec = receipts.get(r.reference) if r.reference is not None else None
            if rec is None:
                cf_out[r.seq] = (r.reference, None, "rejected", None, False)
                continue
            m = rec["method"]
            ack, anomaly = None, False
            if m == "upi":
                cf_out[r.seq] = (r.reference, m, "rejected", None, False)
                continue
            if m == "card":
                success = r.otp == rec["code"]
                if success:
                    anomaly = r.otp is None
                    rec["code"] = None
            elif m == "bank_transfer":
                success = True
                ack = r.transaction_id if r.transaction_id is not None else "manual"
            else:
                success = r.delivered is True
            order = orders[rec["order"]]
            if success:
                order["status"] = "paid"
                order["ok"] += 1
            else:
                order["status"] = "failed"
                order["failed"] += 1
                for p, qty in order["items"]:
                    stock[p] += qty
            cf_out[r.seq] = (r.reference, m, "success" if success else "failed", ack, anomaly)
    return stock, carts, orders, ev_out, ck_out, cf_out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = _folder(request.param)
    events = _frame(os.path.join(root, "shop_events.parquet"))
    products = _frame(os.path.join(root, "shop_products.parquet"))
    users = _frame(os.path.join(root, "shop_users.parquet"))
    model = shop_model(events, products)
    replay = ops.replay_shop(spark.read.parquet(os.path.join(root, "shop_events.parquet")), spark.read.parquet(os.path.join(root, "shop_products.parquet")))
    return root, events, products, users, model, replay


def test_reservations_and_stock(spark, case):
    root, events, products, users, model, replay = case
    stock, _, _, ev_out, _, _ = model
    got = {r.seq: (r.product_id, r.action, r.outcome, r.stock_after, r.anomaly) for r in replay.events.collect()}
    assert got == ev_out
    assert {r.product_id: r.stock for r in replay.stock.collect()} == stock
    # The last ledger entry of each product is its final stock.
    ledger = ops.stock_ledger(replay).groupBy("product_id").agg(F.max_by("stock_after", "seq").alias("last"))
    assert {r.product_id: r["last"] for r in ledger.collect()} == {p: s for p, s in stock.items() if p in {r.product_id for r in ledger.collect()}}


def test_cart_contents_and_totals(spark, case):
    root, events, products, users, model, replay = case
    _, carts, _, _, _, _ = model
    expected = {(u, p): (q, i + 1) for u, c in carts.items() for i, (p, q) in enumerate(c.items())}
    got = {(r.user_id, r.product_id): (r.quantity, r.position) for r in ops.cart_contents(replay).collect()}
    assert got == expected
    price = {p.id: p.price for p in products.itertuples()}
    totals = {}
    for u in users.id:
        c = carts.get(u, {})
        totals[u] = (len(c), sum(c.values()), sum((price[p] * q for p, q in c.items()), Decimal("0")))
    spark_products = spark.read.parquet(os.path.join(root, "shop_products.parquet"))
    spark_users = spark.read.parquet(os.path.join(root, "shop_users.parquet"))
    got = {r.user_id: (r.lines, r.units, r.total) for r in ops.cart_totals(replay, spark_products, spark_users).collect()}
    assert got == totals


def test_orders_payments_and_reconciliation(spark, case):
    root, events, products, users, model, replay = case
    _, _, orders, _, ck_out, cf_out = model
    spark_products = spark.read.parquet(os.path.join(root, "shop_products.parquet"))
    price = {p.id: p.price for p in products.itertuples()}
    name = {p.id: p.name for p in products.itertuples()}
    accepted, refused = ops.checkout_orders(replay, spark_products)
    got = {
        r.seq: (r.order_id, r.user_id, r.method, r.reference, r.status, r.lines, r.units, r.subtotal)
        for r in accepted.collect()
    }
    expected = {
        o: (v["order_id"], v["user"], v["method"], v["reference"], "paid" if v["method"] == "upi" else "created", len(v["items"]),
            sum(q for _, q in v["items"]), sum((price[p] * q for p, q in v["items"]), Decimal("0")))
        for o, v in orders.items()
    }
    assert got == expected
    assert {r.seq: r.reject_reason for r in refused.collect()} == {s: v[1] for s, v in ck_out.items() if v[0] == "rejected"}
    got_cf = {r.seq: (r.reference, r.method, r.outcome, r.ack, r.anomaly) for r in replay.confirmations.collect()}
    assert got_cf == cf_out
    # Order ids are compared where they are present and unique; a NULL id cannot key a result.
    keyed = {v["order_id"]: v for v in orders.values() if v["order_id"] is not None}
    result, _ = ops.order_reconciliation(replay, spark_products)
    got = {r.order_id: (r.status, r.successes, r.failures, r.restocked_units) for r in result.collect() if r.order_id is not None}
    expected = {o: (v["status"], v["ok"], v["failed"], v["failed"] * sum(q for _, q in v["items"])) for o, v in keyed.items()}
    assert got == expected
    lines, _ = ops.order_lines(replay, spark_products)
    got = {(r.order_id, r.position): (r.product_id, r.name, r.price, r.quantity, r.line_total) for r in lines.collect() if r.order_id is not None}
    expected = {
        (o, i + 1): (p, name[p], price[p], q, price[p] * q) for o, v in keyed.items() for i, (p, q) in enumerate(v["items"])
    }
    assert got == expected
    summaries = {r.order_id: (r.short_id, r.summary) for r in ops.order_summaries(replay, spark_products).collect() if r.order_id is not None}
    assert summaries == {o: (o[:8], ", ".join(f"{name[p]} x{q}" for p, q in v["items"])) for o, v in keyed.items()}


def test_repeated_failures_and_over_removal(spark):
    """A cash order refused at the door twice returns its units twice; removing more than the cart holds still restocks."""
    products = spark.createDataFrame(
        [("tea", "Tea", Decimal("4.20"), 40), ("pot", "Pot", Decimal("31.00"), 9)], "id string, name string, price decimal(18,2), stock long"
    )
    names = "seq ts user_id action product_id quantity method order_id reference issued_code otp transaction_id delivered".split()
    kinds = dict(seq="long", ts="timestamp", quantity="long", delivered="boolean")
    # Made-up log: 7 tea bought on delivery and refused twice; 2 pots added, 3 removed.
    log = [
        dict(seq=10, user_id="ida", action="add", product_id="tea", quantity=7),
        dict(seq=20, user_id="ida", action="checkout", method="cod", order_id="K-77", reference="COD-77"),
        dict(seq=30, user_id="ida", action="confirm", reference="COD-77", delivered=False),
        dict(seq=40, user_id="ida", action="confirm", reference="COD-77", delivered=False),
        dict(seq=50, user_id="ole", action="add", product_id="pot", quantity=2),
        dict(seq=60, user_id="ole", action="remove", product_id="pot", quantity=3),
    ]
    events = spark.createDataFrame([tuple(r.get(n) for n in names) for r in log], ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names))
    replay = ops.replay_shop(events, products)
    result, returned = ops.order_reconciliation(replay, products)
    assert [(r.order_id, r.status, r.failures, r.restocked_units) for r in result.collect()] == [("K-77", "failed", 2, 14)]
    assert {r.product_id: r.returned_units for r in returned.collect()} == {"tea": 14}
    assert {r.product_id: r.stock for r in replay.stock.collect()} == {"tea": 47, "pot": 10}


def test_open_carts_per_product(spark, case):
    root, events, products, users, model, replay = case
    _, carts, _, _, _, _ = model
    price = {p.id: p.price for p in products.itertuples()}
    expected = {}
    for c in carts.values():
        for p, q in c.items():
            n, u = expected.get(p, (0, 0))
            expected[p] = (n + 1, u + q)
    spark_products = spark.read.parquet(os.path.join(root, "shop_products.parquet"))
    got = {r.product_id: (r.carts, r.units, r.value) for r in ops.open_carts(replay, spark_products).collect()}
    assert got == {p: (n, u, price[p] * u) for p, (n, u) in expected.items()}


def test_shop_order_job_publishes_model_stock(spark, tmp_path):
    from tallyhouse.plans import publish
    from tallyhouse.plans import shop as shop_plans
    from tallyhouse.sources import snapshot

    root = _folder("sf0.01")
    events = _frame(os.path.join(root, "shop_events.parquet"))
    products = _frame(os.path.join(root, "shop_products.parquet"))
    stock, _, orders, _, _, _ = shop_model(events, products)
    got = {r.product_id: r.stock for r in shop_plans.shop_order_job(spark, root, output=str(tmp_path)).collect()}
    assert got == stock
    run = publish.current_run_dir(spark, "shop_orders", str(tmp_path))
    published = spark.read.parquet(f"{run}/orders")
    assert published.count() == len(orders)

    listed = set(products.id)
    asked = {e.seq: e for e in events.itertuples() if e.action in ("add", "remove")}
    reasons = set()
    for r in spark.read.parquet(f"{run}/cart_events").collect():
        event = asked[r.seq]
        if not event.quantity >= 1:
            expected = "bad_quantity"
        elif event.action == "remove" or event.product_id in listed and r.outcome == "accepted":
            expected = None
        else:
            expected = "out_of_stock" if event.product_id in listed else "unknown_product"
        assert r.reject_reason == expected
        reasons.add(expected)
    assert {None, "bad_quantity", "unknown_product"} <= reasons

    sections = str(tmp_path / "shop_snapshot")
    exported = snapshot.read_section(spark, sections, "products", snapshot.PRODUCT_RECORD).collect()
    assert {p.id: p.stock for p in exported} == stock
    items = "array<struct<product_id string, quantity long, price_text string>>"
    saved = snapshot.read_section(spark, sections, "orders", f"id string, user_id string, status string, items {items}")
    assert saved.count() == len(orders)
    assert saved.where("status is null or user_id is null").count() == 0


def test_orders_without_an_id_keep_their_lines(spark, tmp_path):
    from tallyhouse.plans import publish
    from tallyhouse.plans import shop as shop_plans
    from tallyhouse.sources import snapshot

    shop_plans.shop_order_job(spark, _folder("odd"), output=str(tmp_path))
    orders = spark.read.parquet(f"{publish.current_run_dir(spark, 'shop_orders', str(tmp_path))}/orders")
    nameless = orders.where("order_id is null").count()
    assert nameless > 0 and orders.where("items is null or size(items) = 0").count() == 0
    saved = snapshot.read_section(spark, str(tmp_path / "shop_snapshot"), "orders", "id string, items array<struct<product_id string>>")
    assert saved.where("id is null and size(items) > 0").count() == nameless


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stopping_and_going_on_gives_the_rows_of_one_run(spark, tmp_path, name):
    from tallyhouse.plans import shop as plans
    from tallyhouse.sources import snapshot

    root = _folder(name)
    events, products = (_frame(os.path.join(root, f"shop_{t}.parquet")) for t in ("events", "products"))
    stock, carts, orders, _, _, _ = shop_model(events, products)
    price = {p.id: p.price for p in products.itertuples()}
    expected = {
        s: (o["order_id"], o["user"], o["reference"], o["status"], o["items"], sum((price[p] * q for p, q in o["items"]), Decimal("0")))
        for s, o in orders.items()
    }
    stops = sorted(events.seq)[len(events) // 3 :: len(events) // 3][:2]
    for until in [*stops, None]:
        loaded = plans.shop_snapshot_job(spark, root, str(tmp_path), until)
        if until is not None:
            assert {r.created_seq for r in loaded.collect()} == {s for s in orders if s <= until}
    got = {r.created_seq: (r.order_id, r.user_id, r.payment_reference, r.status, [tuple(i) for i in r["items"]], r.subtotal) for r in loaded.collect()}
    assert got == expected
    times = {r.seq: pd.Timestamp(r.ts) for r in events.itertuples()}
    assert all(pd.Timestamp(r.created_at, tz="UTC") == times[r.created_seq].tz_convert("UTC") for r in loaded.collect())

    replay = plans.current_replay(spark, root, str(tmp_path))
    assert {r.product_id: r.stock for r in replay.stock.collect()} == stock
    left = {(r.user_id, r.product_id): (r.quantity, r.position) for r in ops.cart_contents(replay).collect()}
    assert left == {(u, p): (q, i + 1) for u, c in carts.items() for i, (p, q) in enumerate(c.items())}
    assert replay.events.count() == events.action.isin(["add", "remove"]).sum()

    sections = str(tmp_path / "shop_snapshot")
    assert snapshot.load_users(spark, sections).count() == spark.read.parquet(os.path.join(root, "shop_users.parquet")).count()
    assert {c.id for c in snapshot.load_categories(spark, sections).collect()} == set(products.category_id)
    table = {p.id: (p.price, p.stock, p.category_id) for p in snapshot.load_products(spark, sections).collect()}
    assert table == {p.id: (p.price, stock[p.id], p.category_id) for p in products.itertuples()}


def test_a_run_reads_later_events_only(spark, tmp_path):
    from tallyhouse.plans.progress import begin, finish

    log, start = str(tmp_path / "log.parquet"), str(tmp_path / "start.parquet")
    spark.range(10).write.parquet(start)
    spark.range(0, 100).write.parquet(log)
    before, run = begin(spark, "count", log, "id", [start], str(tmp_path))
    assert before.last is None and before.later(spark.read.parquet(log), "id", 60).count() == 61
    finish(before, run, 60)
    spark.range(100, 120).write.mode("append").parquet(log)
    before, run = begin(spark, "count", log, "id", [start], str(tmp_path))
    assert before.last == 60 and before.later(spark.read.parquet(log), "id").count() == 59
    finish(before, run, 119)
    spark.range(50, 51).write.mode("append").parquet(log)  # an event from the past: the log must be replayed
    assert begin(spark, "count", log, "id", [start], str(tmp_path))[0].last is None
    spark.range(3).write.mode("append").parquet(start)
    assert begin(spark, "count", log, "id", [start], str(tmp_path))[0].last is None


def test_cart_view_and_paid_sales(spark, case):
    root, events, products, users, model, replay = case
    _, carts, orders, _, _, cf_out = model
    table = spark.read.parquet(os.path.join(root, "shop_products.parquet"))
    item = {p.id: p for p in products.itertuples()}
    view = {(r.user_id, r.product_id): tuple(r[2:]) for r in ops.cart_view(replay, table).collect()}
    expected = {}
    for u, cart in carts.items():
        total = sum((item[p].price * q for p, q in cart.items()), Decimal(0))
        expected |= {(u, p): (i + 1, item[p].name, q, item[p].price * q, total) for i, (p, q) in enumerate(cart.items())}
    assert view == expected

    at = {r.seq: pd.Timestamp(r.ts).tz_convert("UTC") for r in events.itertuples()}
    got = {r.sale_id: tuple(r[1:]) for r in ops.paid_sales(replay, table).collect()}
    expected = {
        f"{s}-{i + 1}": (at[s].date(), item[p].name, item[p].category_id, q, item[p].price, item[p].price * q, o["user"], None)
        for s, o in orders.items() if o["status"] == "paid" for i, (p, q) in enumerate(o["items"])
    }
    assert got == expected

    references = {o["reference"]: s for s, o in orders.items() if o["reference"] is not None}
    paid_at = {}
    for seq, (reference, _, outcome, _, _) in sorted(cf_out.items()):
        if outcome == "success":
            paid_at.setdefault(references[reference], at[seq])
    groups = {}
    for s, o in orders.items():
        groups.setdefault((at[s].strftime("%Y-%m"), o["method"]), []).append((s, o, sum(item[p].price * q for p, q in o["items"])))
    report = {(r.month, r.method): r for r in ops.payment_success(replay, table).collect()}
    assert report.keys() == groups.keys()
    for key, members in groups.items():
        r, count = report[key], {k: sum(o["status"] == k for _, o, _ in members) for k in ("paid", "failed", "created")}
        assert (r.orders, r.paid, r.failed, r.open) == (len(members), *count.values())
        assert r.paid_amount == sum(a for _, o, a in members if o["status"] == "paid") and r.lost_amount == sum(a for _, o, a in members if o["status"] != "paid")
        hours = [(paid_at[s] - at[s]).total_seconds() / 3600 for s, _, _ in members if s in paid_at]
        assert r.hours_to_pay == (pytest.approx(sum(hours) / len(hours)) if hours else None) and r.paid_pct == pytest.approx(100 * count["paid"] / len(members))


def test_joins_over_the_log_send_little_through_the_driver(spark, tmp_path, monkeypatch):
    """While the log is replayed only small tables are broadcast, and orders never are."""
    from tallyhouse.plans import shop as plans
    from tallyhouse.session import BROADCAST_KEY

    limits, replay_shop = [], ops.replay_shop

    def watched(*args, **kwargs):
        limits.append(int(spark.conf.get(BROADCAST_KEY)))
        return replay_shop(*args, **kwargs)

    monkeypatch.setattr(ops, "replay_shop", watched)
    before, root = spark.conf.get(BROADCAST_KEY), _folder("sf0.001")
    replay = plans.current_replay(spark, root, str(tmp_path))
    assert limits == [1 << 20] and spark.conf.get(BROADCAST_KEY) == before
    products = spark.read.parquet(os.path.join(root, "shop_products.parquet"))
    for report, joins in ((ops.checkout_orders(replay, products)[0], 2), (ops.order_reconciliation(replay, products)[0], 1), (ops.paid_sales(replay, products), 4)):
        assert report._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == joins
