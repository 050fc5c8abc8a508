"""Post view counts kept current as page hits stream in.

Copies of a hit share its ``seq``; they are dropped with streaming
deduplication on ``seq``.  Without a lateness bound the deduplication state
remembers every ``seq`` (exact whatever the delivery delay), one small entry
each in a store on disk; with ``lateness`` it expires keys once the event-time
watermark passes, which bounds the state but lets a copy arriving later than
that count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.streaming.state import entry_wise_state, latest_rows, write_batches

HITS_SCHEMA = "seq long, ts timestamp_ntz, post_id long, user_id long"


def view_count_stream(spark: SparkSession, hits_path: str, posts: DataFrame, files_per_batch: int | None = None, lateness: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(HITS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    hits = reader.parquet(hits_path)
    if lateness:
        once = hits.withColumn("event_time", F.col("ts").cast("timestamp")).withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["seq"])
    else:
        once = hits.dropDuplicates(["seq"])
    live = posts.filter(F.col("is_deleted") == F.lit(False)).select(F.col("id").alias("post_id"), "views").dropDuplicates(["post_id"])
    counted = once.join(live.select("post_id"), "post_id", "left_semi")
    per_post = counted.groupBy("post_id").agg(F.count(F.lit(1)).alias("hits"))
    return per_post


def run_view_counts(
    spark: SparkSession, hits_path: str, posts: DataFrame, output: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Brings the counts up to date with every available hit file and returns them per live post."""
    with entry_wise_state(spark):
        query = write_batches(view_count_stream(spark, hits_path, posts, files_per_batch), f"{output}/counts", checkpoint)
    query.awaitTermination()
    counts = latest_rows(spark, f"{output}/counts", ["post_id"], "post_id long, hits long")
    stored = posts.filter(F.col("is_deleted") == F.lit(False)).select(F.col("id").alias("post_id"), "views").dropDuplicates(["post_id"])
    return counts.join(stored, "post_id").select(
        F.col("post_id").alias("id"), "hits", (F.coalesce(F.col("views"), F.lit(0)) + F.col("hits")).cast("bigint").alias("views")
    )
