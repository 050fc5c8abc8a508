"""The lockout rule replayed in parallel, even for one user with a huge log.

Rule, per user in ``seq`` order: a login of an inactive account is invalid;
while ``locked_until > ts`` a login is refused and not counted; a good
password clears the counter and the lock; any other attempt counts, and the
fifth consecutive one locks for fifteen minutes and zeroes the counter;
reset and unlock clear both.

A lock made by the rule lasts fifteen minutes, so after a pause of at least
that long between two events of a user no lock made before the pause is
still active.  The user's log therefore splits at such pauses into *chunks*
whose only unknown on entry is the failure counter, one of five values.

1. Chunk numbers come from a two-level running count of pauses.
2. Each chunk is replayed once with five states side by side (one per entry
   counter), giving every event five candidate results and the chunk a
   transfer table: exit counter and lock for each entry counter.
3. Transfer tables compose associatively; they are composed inside ranges
   of chunk numbers, then across ranges per user, then again inside each
   range from its now known entry, giving every chunk its real entry.
4. Each event takes the candidate of its chunk's entry counter.

Only the first chunk of a user can start inside a lock from the account
table; it is replayed from that known state.  A user without pauses is one
chunk replayed in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.replay import carry_last, keyed_fold, running_sum
from tallyhouse.session import durable

MAX_FAILURES = 5
LOCK_MICROS = 15 * 60_000_000
CHUNKS_PER_RANGE = 1024
ENTRIES = range(MAX_FAILURES)


def step(failures: int, locked, ts: int, action: str, ok: int, active: bool):
    """(outcome, failures, locked, touched) after one event of a known user."""
    if action in ("reset", "unlock"):
        return "cleared", 0, None, True
    if not active:
        return "invalid", failures, locked, False
    if locked is not None and locked > ts:
        return "locked", failures, locked, False
    if ok == 1:
        return "ok", 0, None, True
    failures += 1
    if failures >= MAX_FAILURES:
        return "failed", 0, ts + LOCK_MICROS, True
    return "failed", failures, locked, False


def _chunk_fold(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows: (seq, ts, action, ok, active, failures0, locked0).  Five states in lockstep.

    Yields per event ("event", seq, action, outcomes, failures, locks, touched) and
    finally ("chunk", ..., exit failures, exit locks, exit touched).
    """
    _, chunk = key
    states = None
    for seq, ts, action, ok, active, failures0, locked0 in rows:
        if states is None:
            if chunk == 1:
                # The account table's state is known and its lock is the one to report.
                start = (int(failures0 or 0), locked0, True)
                states = [list(start) for _ in ENTRIES]
            else:
                states = [[e, None, False] for e in ENTRIES]
        outcomes, fails, locks, touched = [], [], [], []
        for st in states:
            outcome, st[0], st[1], t = step(st[0], st[1], ts, action, ok, active)
            st[2] = st[2] or t
            outcomes.append(outcome)
            fails.append(st[0])
            locks.append(st[1])
            touched.append(st[2])
        yield ("event", seq, action, outcomes, fails, locks, touched)
    if states is not None:
        yield ("chunk", None, None, None, [s[0] for s in states], [s[1] for s in states], [s[2] for s in states])


CHUNK_SCHEMA = (
    "username string, chunk long, kind string, seq long, action string, outcomes array<string>, "
    "failures array<int>, locks array<long>, touched array<boolean>"
)


def _compose(states: list, exit_f: list, exit_l: list, exit_t: list) -> None:
    """Applies one chunk's transfer table to the (counter, lock, touched) of each entry."""
    for st in states:
        f = st[0]
        if exit_t[f]:
            st[1], st[2] = exit_l[f], True
        st[0] = exit_f[f]


def _range_fold(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows: (chunk, exit failures, exit locks, exit touched).  Composes a range's chunks."""
    states = [[e, None, False] for e in ENTRIES]
    for _, exit_f, exit_l, exit_t in rows:
        _compose(states, exit_f, exit_l, exit_t)
    yield ([s[0] for s in states], [s[1] for s in states], [s[2] for s in states])


def _ranges_fold(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows: (range, exit failures, exit locks, exit touched).  Entry of each range."""
    f, lock = 0, None
    for rng, exit_f, exit_l, exit_t in rows:
        yield (rng, f, lock)
        if exit_t[f]:
            lock = exit_l[f]
        f = exit_f[f]


def _entry_fold(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows: (chunk, exit failures, exit locks, exit touched, range entry failures, range entry lock)."""
    f = lock = None
    for chunk, exit_f, exit_l, exit_t, entry_f, entry_l in rows:
        if f is None:
            f, lock = int(entry_f), entry_l
        yield (chunk, f, lock)
        if exit_t[f]:
            lock = exit_l[f]
        f = exit_f[f]


def replay_known(known: DataFrame) -> DataFrame:
    """Lockout results of known users' events.

    ``known`` holds (username, seq, ts_micros, action, password_ok, active,
    failures0, locked0).  Returns (seq, username, action, outcome, failures,
    locked_micros) per event.
    """
    k = known.withColumn("ok", F.when(F.col("password_ok"), F.lit(1)).otherwise(F.lit(0)))
    k = carry_last(k, ["username"], "seq", F.col("ts_micros"), "prev_ts", inclusive=False)
    pause = F.col("prev_ts").isNull() | (
        (F.col("ts_micros") - F.col("prev_ts") >= LOCK_MICROS) & (F.col("locked0").isNull() | (F.col("ts_micros") >= F.col("locked0")))
    )
    k = running_sum(k, ["username"], "seq", pause.cast("long"), "chunk")
    # The chunk results feed both the event picks and the transfer tables; replay the chunks once.
    chunks = durable(
        keyed_fold(
            k,
            ["username", "chunk"],
            ["seq"],
            ["seq", "ts_micros", "action", "ok", "active", "failures0", "locked0"],
            _chunk_fold,
            CHUNK_SCHEMA,
        )
    )
    events = chunks.filter(F.col("kind") == "event")
    tables = chunks.filter(F.col("kind") == "chunk").select(
        "username", "chunk", F.floor(F.col("chunk") / CHUNKS_PER_RANGE).cast("long").alias("rng"),
        F.col("failures").alias("exit_f"), F.col("locks").alias("exit_l"), F.col("touched").alias("exit_t"),
    )
    ranges = keyed_fold(
        tables, ["username", "rng"], ["chunk"], ["chunk", "exit_f", "exit_l", "exit_t"], _range_fold,
        "username string, rng long, exit_f array<int>, exit_l array<long>, exit_t array<boolean>",
    )
    range_entries = keyed_fold(
        ranges, ["username"], ["rng"], ["rng", "exit_f", "exit_l", "exit_t"], _ranges_fold,
        "username string, rng long, entry_f int, entry_l long",
    )
    chunk_entries = keyed_fold(
        tables.join(range_entries, ["username", "rng"]),
        ["username", "rng"],
        ["chunk"],
        ["chunk", "exit_f", "exit_l", "exit_t", "entry_f", "entry_l"],
        _entry_fold,
        "username string, rng long, chunk long, f int, stale long",
    )
    picked = events.join(chunk_entries.select("username", "chunk", "f", "stale"), ["username", "chunk"])
    i = F.col("f") + 1
    outcome = F.element_at("outcomes", i)
    settled = outcome != "invalid"
    return picked.select(
        "seq",
        "username",
        "action",
        outcome.alias("outcome"),
        F.when(settled, F.element_at("failures", i)).alias("failures"),
        F.when(settled, F.when(F.element_at("touched", i), F.element_at("locks", i)).otherwise(F.col("stale"))).alias("locked_micros"),
    )
