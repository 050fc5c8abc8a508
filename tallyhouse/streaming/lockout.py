"""Login outcomes under the lockout rule as account events stream in.

Attempts may arrive out of ``seq`` order, and the outcome of an attempt
depends on every earlier one.  Each user's events are kept in ranges of
``seq``, each one entry of a state map with at most ``RANGE_EVENTS`` events and
the failures and the lock at its end.  New events rewrite their own range; the replay goes on into the next
one only while that end state changes.  The sink keeps the latest outcome per
``seq``, so a late attempt corrects the outcomes it changes.  Logins of
unknown users are settled without state.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tallyhouse.operators.lockout import step
from tallyhouse.streaming.state import RANGE_EVENTS, entry_wise_state, latest_rows, write_batches

EVENTS_SCHEMA = "seq long, ts timestamp, action string, username string, password_ok boolean, token string, email string, confirmed boolean"
OUTPUT_SCHEMA = "seq long, username string, outcome string"
RANGE_SCHEMA = "seqs array<long>, times array<long>, actions array<string>, oks array<int>, failures int, locked long"


def _int(value) -> int | None:
    return None if pd.isna(value) else int(value)


class Lockout(StatefulProcessor):
    """The lockout rule of one user over a log that arrives in any order."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.account = handle.getValueState("account", "active boolean, failures int, locked long, ranges array<long>")
        self.ranges = handle.getMapState("ranges", "first long", RANGE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fresh, start = {}, None
        for part in rows:
            for row in part.itertuples(index=False):
                start = start or (bool(row.active), int(row.failures0), _int(row.locked0), [])
                fresh[int(row.seq)] = (int(row.ts_micros), row.action, -1 if pd.isna(row.password_ok) else int(row.password_ok))
        active, failures0, locked0, ranges = self.account.get() if self.account.exists() else start
        ranges, new = list(ranges) or [min(fresh)], defaultdict(dict)
        for seq, event in fresh.items():
            new[max(bisect_right(ranges, seq) - 1, 0)][seq] = event
        found, added, end, changed = [], [], None, False
        for i, first in enumerate(ranges):
            if i not in new and not changed:
                end = None
                continue
            if end is None:
                end = tuple(self.ranges.getValue((ranges[i - 1],))[4:]) if i else (failures0, locked0)
            before, events = None, new.get(i, {})
            if self.ranges.containsKey((first,)):
                seqs, times, actions, oks, *before = self.ranges.getValue((first,))
                events = {**events, **dict(zip(seqs, zip(times, actions, oks)))}
            events = sorted(events.items())
            size = RANGE_EVENTS if len(events) <= RANGE_EVENTS else RANGE_EVENTS // 2
            for at in range(0, len(events), size):
                piece = events[at : at + size]
                for seq, (ts, action, ok) in piece:
                    outcome, *end, _ = step(*end, ts, action, ok, active)
                    if action == "login":
                        found.append((seq, key[0], outcome))
                if at:
                    added.append(piece[0][0])
                columns = [list(c) for c in zip(*(e for _, e in piece))]
                self.ranges.updateValue((added[-1] if at else first,), ([s for s, _ in piece], *columns, *end))
            changed = before is None or tuple(before) != tuple(end)
        self.account.update((active, failures0, locked0, sorted(ranges + added)))
        yield pd.DataFrame(found, columns=["seq", "username", "outcome"])


def login_outcome_stream(spark: SparkSession, events_path: str, users: DataFrame, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(outcomes of known users' logins, logins of unknown users settled as invalid)."""
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    events = reader.parquet(events_path).filter(F.col("action").isin("login", "reset", "unlock"))
    accounts = users.groupBy("username").agg(
        F.min_by(F.struct("active", "failed_attempts", "locked_until"), F.col("id")).alias("u")
    ).select(
        "username",
        F.col("u.active").alias("active"),
        F.coalesce(F.col("u.failed_attempts"), F.lit(0)).alias("failures0"),
        F.unix_micros(F.col("u.locked_until")).alias("locked0"),
    )
    known = events.join(accounts, "username").select(
        "username", "seq", F.unix_micros("ts").alias("ts_micros"), "action", "password_ok", "active", "failures0", "locked0"
    )
    outcomes = known.groupBy("username").transformWithStateInPandas(Lockout(), OUTPUT_SCHEMA, "update", "None")
    unknown = events.filter(F.col("action") == "login").join(accounts, "username", "left_anti").select(
        "seq", "username", F.lit("invalid").alias("outcome")
    )
    return outcomes, unknown


def run_login_outcomes(
    spark: SparkSession, events_path: str, users: DataFrame, output: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Applies every available event file and returns the current outcome of every login."""
    outcomes, unknown = login_outcome_stream(spark, events_path, users, files_per_batch)
    with entry_wise_state(spark):
        q1 = write_batches(outcomes, f"{output}/known", f"{checkpoint}/known")
        q2 = write_batches(unknown, f"{output}/unknown", f"{checkpoint}/unknown", mode="append")
    q1.awaitTermination()
    q2.awaitTermination()
    known = latest_rows(spark, f"{output}/known", ["seq"], OUTPUT_SCHEMA)
    settled = latest_rows(spark, f"{output}/unknown", ["seq"], OUTPUT_SCHEMA)
    return known.unionByName(settled)
