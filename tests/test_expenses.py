"""Expense ledger: monthly totals, file round trips and the streaming jobs across a restart."""

import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import expenses as ops
from tallyhouse.plans import expenses
from tallyhouse.sources import ledger
from tallyhouse.streaming import expenses as stream
from tests.conftest import data_root

PLAIN = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _model(entries):
    totals = {}
    for r in entries.itertuples():
        a = r.amount.strip() if r.amount is not None else None
        if a is None or not PLAIN.match(a):
            continue
        if not r.entry_date:
            continue
        m = r.entry_date[:7]
        t, n = totals.get(m, (0.0, 0))
        totals[m] = (t + float(a), n + 1)
    return totals


def _close(a, b):
    return a.keys() == b.keys() and all(math.isclose(a[k][0], b[k][0], rel_tol=1e-9, abs_tol=1e-6) and a[k][1] == b[k][1] for k in a)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_totals_match_python(spark, folder):
    root = _folder(folder)
    entries = pd.read_parquet(os.path.join(root, "expense_entries.parquet"))
    entries = entries.astype(object).where(entries.notna(), None)
    got = {r.month: (r.total, r.entries) for r in expenses.monthly_expenses(spark, root).collect()}
    assert _close(got, _model(entries))


def test_ledger_round_trip_keeps_text(spark, tmp_path):
    # Made-up entries with commas, quotes, line breaks, blanks and empty fields.
    rows = [
        ("2025-01-05", " 42.5", "food", 'lunch, "big" one'),
        ("2025-01-06", "abc", " Travel ", "line one\nline two"),
        (None, "", "", None),
        ("2025-02-01", "1,250.00", "rent", "   "),
    ]
    df = spark.createDataFrame(rows, "entry_date string, amount string, category string, note string")
    path = str(tmp_path / "ledger")
    ledger.write_ledger(df, path)
    got = sorted(tuple(r) for r in ledger.read_ledger(spark, path).collect())
    assert got == sorted(tuple("" if v is None else v for v in r) for r in rows)
    assert ledger.read_ledger(spark, str(tmp_path / "missing")).count() == 0


def test_append_never_rewrites(spark, tmp_path):
    df = spark.createDataFrame([("x", "1", "c", "n")], "entry_date string, amount string, category string, note string")
    path = str(tmp_path / "ledger")
    ledger.append_expenses(df, path, "2026-03-04")
    ledger.append_expenses(df, path, "2026-03-05")
    assert sorted(r.entry_date for r in ledger.read_ledger(spark, path).collect()) == ["2026-03-04", "2026-03-05"]


def test_stream_survives_restart_and_matches_batch(spark, tmp_path):
    root = _folder("sf0.01")
    entries = spark.read.parquet(os.path.join(root, "expense_entries.parquet"))
    incoming, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    hi = entries.agg(F.max("line_no")).first()[0]
    half = hi // 2
    ledger.write_ledger(entries.filter(F.col("line_no") <= half).coalesce(1), incoming, numbered=True)
    stream.run_ledger_job(spark, incoming, out, ckpt, files_per_batch=1)
    first = stream.read_totals(spark, out).count()
    assert first > 0
    ledger.write_ledger(entries.filter(F.col("line_no") > half).repartition(3), incoming, numbered=True)
    clean = stream.run_ledger_job(spark, incoming, out, ckpt, files_per_batch=1)
    batch_clean, _ = ops.clean_and_rejects(entries)
    assert clean.count() == batch_clean.count()
    assert clean.select("line_no").distinct().count() == clean.count()
    got = {r.month: (r.total, r.entries) for r in stream.read_totals(spark, out).collect()}
    want = {r.month: (r.total, r.entries) for r in ops.monthly_totals(batch_clean).collect()}
    assert _close(got, want)
