"""Erasure of deleted accounts and linking of accounts, against plain Python models."""

from collections import Counter

import pytest

from tallyhouse.operators import shop as shop_ops
from tallyhouse.operators.linking import link_accounts
from tallyhouse.plans import accounts
from tallyhouse.plans.publish import current_run_dir
from tallyhouse.tables import TableSource
from tests.test_jobs import _folder


def _replayed(events, products):
    replay = shop_ops.replay_shop(events, products)
    orders, _ = shop_ops.checkout_orders(replay, products)
    final, _ = shop_ops.order_reconciliation(replay, products)
    return (
        sorted(map(repr, orders.drop("user_id").collect())),
        sorted(map(repr, final.collect())),
        sorted(map(repr, replay.stock.collect())),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_erasure_job(spark, folder, tmp_path):
    root = _folder(folder)
    old = TableSource(spark, root)
    got = {r.user_id: tuple(r)[1:] for r in accounts.account_erasure_job(spark, root, output=str(tmp_path)).collect()}
    new = TableSource(spark, current_run_dir(spark, "account_erasure", str(tmp_path)))

    users, log = old.shop_users.collect(), old.action_log.collect()
    admins = {u.id: u.username for u in users if u.role == "admin"}
    deleted = {a.target for a in log if a.system == "shop" and a.action == "delete_user" and a.shop_user_id in admins and admins[a.shop_user_id] != a.target}
    erased = {u.id: u.username for u in users if u.username in deleted}
    assert erased
    events, shop = old.account_events.collect(), old.shop_events.collect()
    want, gone = {}, set()
    for uid, name in erased.items():
        tokens = {e.token for e in events if e.action in ("session", "issue") and e.username == name and e.token is not None}
        rows = [i for i, e in enumerate(events) if e.username == name or e.token in tokens]
        gone.update(rows)
        want[uid] = (sum(e.user_id == uid for e in shop), len(rows), sum(a.shop_user_id == uid or a.target == name for a in log))
    assert got == want

    assert Counter(map(repr, new.shop_users.collect())) == Counter(repr(u) for u in users if u.id not in erased)
    assert Counter(map(repr, new.account_events.collect())) == Counter(repr(e) for i, e in enumerate(events) if i not in gone)
    names = set(erased) | set(erased.values())
    for table, columns in (("shop_events", ["user_id"]), ("action_log", ["shop_user_id", "target"])):
        before, after = old.table(table), new.table(table)
        assert after.columns == before.columns
        assert not any(value in names for row in after.collect() for value in row if isinstance(value, str))
        assert Counter(map(repr, before.drop(*columns).collect())) == Counter(map(repr, after.drop(*columns).collect()))
    used = {r.user_id for r in new.shop_events.collect() if (r.user_id or "").startswith("erased-")}
    assert len(used) == sum(n > 0 for n, _, _ in want.values())
    assert _replayed(old.shop_events, old.shop_products) == _replayed(new.shop_events, old.shop_products)


def _people(rows):
    """Merges sets of accounts that share a name until none is left to merge."""
    person, first, changed = {r[0]: r[0] for r in rows}, {}, True
    while changed:
        changed = False
        for account, *names in rows:
            for kind, name in enumerate(names):
                key = (name or "").strip().lower()
                if key:
                    low = min(first.get((kind, key), person[account]), person[account])
                    changed |= first.get((kind, key)) != low or person[account] != low
                    first[kind, key] = person[account] = low
    sizes = Counter(person.values())
    return {account: (p, sizes[p]) for account, p in person.items()}


def test_accounts_link_through_others(spark):
    # Made-up accounts: a chain over usernames and emails, a username that equals an email, blanks, and a repeated row.
    rows = [
        ("blog:1", "Ann", "a@x"), ("shop:2", " ann ", None), ("signup:3", "bo", "A@X "), ("signup:4", "BO", "b@x"), ("blog:5", "cy", "b@x"),
        ("blog:6", "z@x", "d@x"), ("blog:7", "dee", "z@x"), ("shop:8", " ", None), ("shop:9", None, ""), ("shop:9", None, ""),
    ]
    got = {r.account: (r.person, r.accounts) for r in link_accounts(spark.createDataFrame(rows, "account string, username string, email string")).collect()}
    alone = {a: (a, 1) for a in ("blog:6", "blog:7", "shop:8", "shop:9")}
    assert got == {a: ("blog:1", 5) for a in ("blog:1", "shop:2", "signup:3", "signup:4", "blog:5")} | alone


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_accounts(spark, folder):
    root = _folder(folder)
    t = TableSource(spark, root)
    rows = [(f"blog:{r.id}", r.username, r.email) for r in t.blog_users.collect()]
    rows += [(f"shop:{r.id}", r.username) for r in t.shop_users.collect()]
    rows += [(f"signup:{r.seq}", r.username, r.email) for r in t.account_events.filter("action = 'signup'").collect()]
    got = accounts.linked_accounts(spark, root).collect()
    assert {r.account: (r.person, r.accounts) for r in got} == _people(rows) and len(got) == len({r[0] for r in rows})
