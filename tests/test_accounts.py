"""Account rules against plain sequential Python models of the same rules."""

import datetime as dt
import os

import pandas as pd
import pytest

from tallyhouse.operators import accounts as ops
from tallyhouse.plans import accounts
from tests.conftest import data_root

LOCK = dt.timedelta(minutes=15)
RESET = dt.timedelta(minutes=30)


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _load(root):
    log = pd.read_parquet(os.path.join(root, "account_events.parquet"))
    users = pd.read_parquet(os.path.join(root, "shop_users.parquet"))
    log = log.sort_values("seq")
    log = log.astype(object).where(log.notna(), None)
    users = users.sort_values("id").astype(object).where(users.notna(), None)
    return log, users


def _to_utc(x):
    if x is None:
        return None
    ts = pd.Timestamp(x)
    ts = ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")
    return ts.to_pydatetime().replace(tzinfo=None)


def lockout_model(log, users, resets=None):
    """Sequential lockout rule; ``resets`` maps extra clearing events (seq -> username)."""
    resets = resets or {}
    state = {}
    for u in users.itertuples():
        if u.username not in state:
            state[u.username] = [u.active, int(u.failed_attempts or 0), _to_utc(u.locked_until), 0]
    out = {}
    for r in log.itertuples():
        if r.seq in resets or r.action in ("reset", "unlock"):
            s = state.get(resets.get(r.seq, r.username))
            if s is not None:
                s[1], s[2] = 0, None
            continue
        if r.action != "login":
            continue
        ts = _to_utc(r.ts)
        s = state.get(r.username)
        if s is None or not s[0]:
            out[r.seq] = (r.username, "invalid", None, None)
            continue
        if s[2] is not None and s[2] > ts:
            out[r.seq] = (r.username, "locked", s[1], s[2])
        elif r.password_ok is True:
            s[1], s[2] = 0, None
            s[3] += 1
            out[r.seq] = (r.username, "ok", 0, None)
        else:
            s[1] += 1
            if s[1] >= 5:
                s[1], s[2] = 0, ts + LOCK
            out[r.seq] = (r.username, "failed", s[1], s[2])
    return out, state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lockout_matches_sequential_model(spark, folder):
    root = _folder(folder)
    log, users = _load(root)
    expected, _ = lockout_model(log, users)
    got = {r.seq: (r.username, r.outcome, r.failures, r.locked_until) for r in accounts.login_lockout(spark, root).collect()}
    assert got == expected


def redemption_model(log, users):
    names = set(users.username)
    issued = {}
    used = set()
    out = {}
    for r in log.itertuples():
        if r.action == "issue" and r.username in names and r.token is not None:
            issued[r.token] = (_to_utc(r.ts), r.username)
        elif r.action == "redeem":
            hit = issued.get(r.token) if r.token is not None else None
            if hit and _to_utc(r.ts) <= hit[0] + RESET and r.token not in used:
                used.add(r.token)
                out[r.seq] = (r.token, hit[1], "ok")
            else:
                out[r.seq] = (r.token, None, "invalid")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_redemptions_match_sequential_model(spark, folder):
    root = _folder(folder)
    log, users = _load(root)
    got = {r.seq: (r.token, r.username, r.outcome) for r in accounts.reset_token_redemptions(spark, root).collect()}
    assert got == redemption_model(log, users)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_match_sequential_model(spark, folder):
    root = _folder(folder)
    log, users = _load(root)
    names = set(users.username)
    live = {}
    expected = {}
    for r in log.itertuples():
        if r.token is None:
            if r.action == "request":
                expected[r.seq] = (None, None, "expired")
            continue
        if r.action == "session":
            live[r.token] = r.username
        elif r.action == "logout":
            live.pop(r.token, None)
        elif r.action == "request":
            if r.token in live:
                user = live[r.token]
                expected[r.seq] = (r.token, user, "ok" if user in names else "user_gone")
            else:
                expected[r.seq] = (r.token, None, "expired")
    got = {r.seq: (r.token, r.username, r.outcome) for r in accounts.session_attribution(spark, root).collect()}
    assert got == expected


def registration_model(signups, usernames):
    taken_u, taken_e = set(usernames), set()
    out = {}
    first = not usernames
    for seq, u, e, confirmed in signups:
        u = u.strip() if u is not None else None
        e = e.strip() if e is not None else None
        if not u or not e:
            out[seq] = (u, e, "missing_field", False)
        elif confirmed is not True:
            out[seq] = (u, e, "not_confirmed", False)
        elif u in taken_u or e in taken_e:
            out[seq] = (u, e, "taken", False)
        else:
            taken_u.add(u)
            taken_e.add(e)
            out[seq] = (u, e, "accepted", first)
            first = False
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registration_matches_sequential_model(spark, folder):
    root = _folder(folder)
    log, users = _load(root)
    s = log[log.action == "signup"]
    expected = registration_model(list(zip(s.seq, s.username, s.email, s.confirmed)), list(users.username))
    got = {r.seq: (r.username, r.email, r.outcome, r.is_admin) for r in accounts.account_registration(spark, root).collect()}
    assert got == expected


def test_registration_rounds_on_shared_keys(spark):
    # Made-up sign-ups: (a,x), (a,y), (b,y) -> first and third accepted; chains need several rounds.
    rows = [(1, "a", "x", True), (2, "a", "y", True), (3, "b", "y", True), (4, "c", "x", True), (5, "c", "z", True), (6, " d ", "w", None), (7, "", "q", True)]
    signups = spark.createDataFrame(rows, "seq long, username string, email string, confirmed boolean")
    users = spark.createDataFrame([], "id string, username string")
    got = {r.seq: (r.outcome, r.is_admin) for r in ops.register_accounts(signups, users).collect()}
    expected = {k: (v[2], v[3]) for k, v in registration_model(rows, []).items()}
    assert got == expected
    assert got[1] == ("accepted", True)


def test_lockout_boundaries(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up attempts: five failures lock; an attempt exactly at the unlock time counts again.
    rows = [(i, t0 + dt.timedelta(minutes=i), "login", "amy", False) for i in range(1, 6)]
    rows += [(6, t0 + dt.timedelta(minutes=6), "login", "amy", True)]
    rows += [(7, t0 + dt.timedelta(minutes=5) + LOCK, "login", "amy", True)]
    rows += [(8, t0 + dt.timedelta(minutes=30), "login", "ghost", True)]
    log = spark.createDataFrame(rows, "seq long, ts timestamp, action string, username string, password_ok boolean")
    users = spark.createDataFrame([("u1", "amy", True, 0, None)], "id string, username string, active boolean, failed_attempts int, locked_until timestamp")
    got = {r.seq: r.outcome for r in ops.login_outcomes(log, users).collect()}
    assert got == {1: "failed", 2: "failed", 3: "failed", 4: "failed", 5: "failed", 6: "locked", 7: "ok", 8: "invalid"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_security_job_final_state_matches_model(spark, folder, tmp_path):
    root = _folder(folder)
    log, users = _load(root)
    resets = {seq: v[1] for seq, v in redemption_model(log, users).items() if v[2] == "ok"}
    _, state = lockout_model(log, users, resets)
    got = {r.username: (r.failures, r.locked_until, r.logins_ok) for r in accounts.account_security_job(spark, root, output=str(tmp_path)).collect()}
    expected = {u: (s[1], s[2], s[3]) for u, s in state.items()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["keyed_lookup", "account_resolve"])
def test_lookups_match_reference_sql(spark, name, folder):
    from tallyhouse.plans.reference_sql import reference_sql
    from tests.compare import assert_same_rows, duck_rows

    root = _folder(folder)
    assert_same_rows(getattr(accounts, name)(spark, root).collect(), duck_rows(root, reference_sql(name)))


def test_redemption_at_exactly_thirty_minutes(spark):
    t0 = dt.datetime(2026, 5, 1, 9, 0, tzinfo=dt.timezone.utc)
    # Made-up tokens: one redeemed at exactly 30 minutes, then again; one a second too late.
    rows = [
        (1, t0, "issue", "amy", "tok-a"),
        (2, t0 + RESET, "redeem", None, "tok-a"),
        (3, t0 + RESET, "redeem", None, "tok-a"),
        (4, t0, "issue", "amy", "tok-b"),
        (5, t0 + RESET + dt.timedelta(seconds=1), "redeem", None, "tok-b"),
        (6, t0, "redeem", None, None),
    ]
    log = spark.createDataFrame(rows, "seq long, ts timestamp, action string, username string, token string")
    users = spark.createDataFrame([("u1", "amy")], "id string, username string")
    got = {r.seq: (r.username, r.outcome) for r in ops.reset_redemptions(log, users).collect()}
    assert got == {2: ("amy", "ok"), 3: (None, "invalid"), 5: (None, "invalid"), 6: (None, "invalid")}


def test_chunked_lockout_composes_across_ranges(spark, monkeypatch):
    import random

    from tallyhouse.operators import lockout

    monkeypatch.setattr(lockout, "CHUNKS_PER_RANGE", 3)
    rng = random.Random(7)
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    # Made-up attempts for two users: bursts of failures with short and long pauses, resets and good logins.
    for seq in range(1, 1200):
        t += dt.timedelta(minutes=rng.choice([1, 2, 3, 16, 40]))
        user = "amy" if seq % 3 else "bob"
        action = rng.choices(["login", "reset", "unlock"], weights=[30, 1, 1])[0]
        ok = rng.random() < 0.15
        rows.append((seq, t, action, user, ok))
    log = spark.createDataFrame(rows, "seq long, ts timestamp, action string, username string, password_ok boolean")
    locked0 = t.replace(year=2026, month=1, day=1, hour=5)
    users = spark.createDataFrame(
        [("u1", "amy", True, 3, None), ("u2", "bob", True, 0, locked0)],
        "id string, username string, active boolean, failed_attempts int, locked_until timestamp",
    )
    pdf_log = pd.DataFrame(rows, columns=["seq", "ts", "action", "username", "password_ok"]).astype(object)
    pdf_users = pd.DataFrame(
        [("u1", "amy", True, 3, None), ("u2", "bob", True, 0, locked0)],
        columns=["id", "username", "active", "failed_attempts", "locked_until"],
    ).astype(object)
    expected, _ = lockout_model(pdf_log, pdf_users)
    got = {r.seq: (r.username, r.outcome, r.failures, r.locked_until) for r in ops.login_outcomes(log, users).collect()}
    assert got == expected


def test_security_job_goes_on_from_its_last_run(spark, tmp_path):
    root = _folder("odd")
    whole = str(tmp_path / "whole")
    expected = {r.username: tuple(r) for r in accounts.account_security_job(spark, root, whole).collect()}
    seqs = sorted(r.seq for r in spark.read.parquet(os.path.join(root, "account_events.parquet")).select("seq").collect())
    parts = str(tmp_path / "parts")
    for until in (seqs[len(seqs) // 3], seqs[len(seqs) // 2], None, None):
        got = {r.username: tuple(r) for r in accounts.account_security_job(spark, root, parts, until).collect()}
    assert got == expected
    for table in ("login_outcomes", "requests", "redemptions", "signups"):
        one, several = (spark.read.parquet(f"{f}/account_security/run-*/{table}") for f in (whole, parts))
        assert one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty(), table
