"""Distributed numbering agrees with a window numbering, also when one key holds most rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.ids import number_rows, with_sequence


def test_numbering_with_a_hot_key_matches_window(spark):
    rows = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(99)).alias("key"),
        ((F.col("id") * 7919) % 1000).alias("ts"),
        F.col("id"),
    )
    order = [F.desc("ts"), F.col("id")]
    got = {r.id: r.pos for r in number_rows(rows, order, "pos", keys=["key"], partitions=8).collect()}
    want = {r.id: r.pos for r in rows.withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy(*order))).collect()}
    assert got == want


def test_sequence_starts_where_asked(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    got = [(r.name, r.n) for r in with_sequence(rows, ["name"], "n", start=10).orderBy("n").collect()]
    assert got == [("a", 10), ("b", 11), ("c", 12)]
