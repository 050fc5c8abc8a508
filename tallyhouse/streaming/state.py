"""Shared pieces of the stateful streaming jobs.

Stateful queries emit changed rows (update mode).  Each micro-batch's rows
land in a folder named by batch id, so a batch replayed after a failure
rewrites exactly its own folder; the current view keeps, per key, the row of
the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import ship_library

#: Most events of one key in a single entry of state.
RANGE_EVENTS = 1024
#: Parts of a new query's state for each core: every part is opened, saved and served by a Python worker in every batch.
STATE_PARTS_PER_CORE = 2
PARTITIONS = "spark.sql.shuffle.partitions"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:012d}"


def write_batches(
    rows: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    mode: str = "update",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
):
    """Starts a query writing each micro-batch of ``rows``, after ``prepare``, into its own folder."""
    ship_library(rows.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(batch_folder(output, batch_id))

    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def batches(spark: SparkSession, base: str) -> list[str]:
    """Names of the batch folders written so far, oldest first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(n for n in names if n.startswith("batch="))


def written_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The rows of all batches with their ``batch``; none before the first batch."""
    if not batches(spark, output):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").option("basePath", output).parquet(f"{output}/batch=*")


def latest_rows(spark: SparkSession, output: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the row written by the latest batch."""
    rows = written_rows(spark, output, schema)
    cols = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


@contextmanager
def entry_wise_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in a store that reads and writes single entries of a map.

    A new query deals its state to ``STATE_PARTS_PER_CORE`` tasks a core, or to the session's shuffle partitions if
    these are fewer; one that goes on from a checkpoint keeps its number.
    """
    parts = min(int(spark.conf.get(PARTITIONS)), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    wanted = {PROVIDER: ROCKSDB, PARTITIONS: str(parts)}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
