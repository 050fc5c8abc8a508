"""Expense ledger reports over ``expense_entries`` and ledger files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import expenses as ops
from tallyhouse.plans.publish import publish_tables
from tallyhouse.session import scratch_dir
from tallyhouse.sources import ledger
from tallyhouse.streaming import expenses as stream
from tallyhouse.tables import TableSource


def monthly_expenses(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Monthly totals of valid entries; rejected entries are published with line_no and reason."""
    clean, rejects = ops.clean_and_rejects(TableSource(spark, root).expense_entries)
    publish_tables(spark, "expense_rejects", {"rejects": rejects}, output)
    return ops.monthly_totals(clean)


def expense_category_report(spark: SparkSession, root: str) -> DataFrame:
    clean, _ = ops.clean_and_rejects(TableSource(spark, root).expense_entries)
    return ops.category_totals(clean)


def expense_csv_scan(spark: SparkSession, ledger_path: str) -> DataFrame:
    return ledger.read_ledger(spark, ledger_path)


def expense_csv_append(spark: SparkSession, root: str, ledger_path: str | None = None, as_of=None) -> DataFrame:
    """Appends every entry, stamped with ``as_of``, to a ledger folder and returns the ledger read back."""
    path = ledger_path or scratch_dir(spark, "expense-ledger")
    entries = TableSource(spark, root).expense_entries.orderBy("line_no")
    ledger.append_expenses(entries, path, as_of)
    return ledger.read_ledger(spark, path)


def expense_ledger_job(spark: SparkSession, incoming: str, output: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingests numbered ledger files from ``incoming``; resumes from ``checkpoint`` when rerun."""
    output = output or scratch_dir(spark, "expense-ledger-out")
    checkpoint = checkpoint or f"{output}/_checkpoints"
    return stream.run_ledger_job(spark, incoming, output, checkpoint, files_per_batch)


def stream_monthly_expenses(spark: SparkSession, incoming: str, output: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    output = output or scratch_dir(spark, "expense-totals-out")
    checkpoint = checkpoint or f"{output}/_checkpoints"
    return stream.run_monthly_totals(spark, incoming, output, checkpoint, files_per_batch)
