"""Streaming expense ledger: ingest files as they arrive and keep monthly totals current.

Two queries read the incoming ledger folder:

* the ingest query validates each micro-batch and writes its clean rows and
  rejects into folders named by batch id, so a batch replayed after a
  failure rewrites exactly its own output and nothing else;
* the totals query is a streaming aggregation by month in complete mode; its
  state lives in the checkpoint, so a restart resumes the running totals.
  Months are the keys, so state stays small however long the ledger grows,
  and entries dated far in the past are never dropped as late.

Both queries keep their progress in checkpoint folders, so after a stop and
restart every ledger line is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.expenses import classify
from tallyhouse.sources.ledger import ledger_stream
from tallyhouse.streaming.state import batches

CLEAN_COLUMNS = ["line_no", "entry_date", "amount", "category", "note", "month"]


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:012d}"


def _clean(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNull()).select(
        "line_no", "entry_date", F.col("amount_value").alias("amount"), "category", "note", "month"
    )


def start_ingest(spark: SparkSession, incoming: str, output: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    checked = classify(ledger_stream(spark, incoming, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _clean(batch).write.mode("overwrite").parquet(_batch_path(f"{output}/ledger", batch_id))
        batch.filter(F.col("reject_reason").isNotNull()).select(
            "line_no", "entry_date", "amount", "category", "note", "reject_reason"
        ).write.mode("overwrite").parquet(_batch_path(f"{output}/rejects", batch_id))
        batch.unpersist()

    writer = checked.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{checkpoint}/ingest")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_totals(spark: SparkSession, incoming: str, output: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    clean = _clean(classify(ledger_stream(spark, incoming, files_per_batch)))
    totals = clean.groupBy("month").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("entries"))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{output}/totals", batch_id))

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_totals)
        .option("checkpointLocation", f"{checkpoint}/totals")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean(spark: SparkSession, output: str) -> DataFrame:
    if not batches(spark, f"{output}/ledger"):
        return spark.createDataFrame([], "line_no long, entry_date string, amount double, category string, note string, month string")
    return spark.read.option("basePath", f"{output}/ledger").parquet(f"{output}/ledger/batch=*").select(*CLEAN_COLUMNS)


def read_rejects(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.option("basePath", f"{output}/rejects").parquet(f"{output}/rejects/batch=*").drop("batch")


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals written by the latest completed batch."""
    done = batches(spark, f"{output}/totals")
    if not done:
        return spark.createDataFrame([], "month string, total double, entries long")
    return spark.read.parquet(f"{output}/totals/{done[-1]}").select("month", "total", "entries")


def run_ledger_job(
    spark: SparkSession, incoming: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Processes every ledger file available now (resuming from the checkpoint) and returns the clean ledger."""
    ingest = start_ingest(spark, incoming, output, checkpoint, files_per_batch)
    totals = start_totals(spark, incoming, output, checkpoint, files_per_batch)
    ingest.awaitTermination()
    totals.awaitTermination()
    return read_clean(spark, output)


def run_monthly_totals(spark: SparkSession, incoming: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Brings the running monthly totals up to date with every available file and returns them."""
    totals = start_totals(spark, incoming, output, checkpoint, files_per_batch)
    totals.awaitTermination()
    return read_totals(spark, output)
