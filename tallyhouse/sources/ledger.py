"""Headerless expense ledger files: comma-separated, fields by position, all text.

Fields are ``entry_date, amount, category, note``; a field holding a comma,
quote or line break is quoted with double quotes (a quote inside doubles).
The ingest format used by the streaming ledger job puts the ledger's line
number first.  Reading keeps blanks inside fields as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_FIELDS = ["entry_date", "amount", "category", "note"]
LEDGER_SCHEMA = "entry_date string, amount string, category string, note string"
NUMBERED_SCHEMA = "line_no string, entry_date string, amount string, category string, note string"

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/*"))
    return any(not s.getPath().getName().startswith(("_", ".")) for s in statuses or [])


def _as_text(columns: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Ledger records as text; NULL or empty fields come back as ''.  No files, no rows."""
    if not has_files(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    raw = spark.read.schema(LEDGER_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return raw.select(*_as_text(LEDGER_FIELDS))


def write_ledger(entries: DataFrame, path: str, mode: str = "append", numbered: bool = False) -> None:
    """Writes ledger records (appending by default; earlier files are never rewritten)."""
    cols = (["line_no"] if numbered else []) + LEDGER_FIELDS
    out = entries.select(*[F.col(c).cast("string").alias(c) for c in cols])
    out.write.mode(mode).options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")}).csv(path)


def append_expenses(entries: DataFrame, path: str, as_of=None) -> None:
    """Appends entries stamped with the entry date ``as_of`` (yyyy-MM-dd); amounts are not checked."""
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    stamped = entries.withColumn("entry_date", F.date_format(day, "yyyy-MM-dd"))
    write_ledger(stamped, path, "append")


def ledger_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Numbered ledger files as a stream (line_no first), every field as text."""
    reader = spark.readStream.schema(NUMBERED_SCHEMA).options(**CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    raw = reader.csv(path)
    return raw.select(F.col("line_no").cast("bigint").alias("line_no"), *_as_text(LEDGER_FIELDS))
