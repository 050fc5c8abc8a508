"""A word index over blog posts, and ranked searches answered from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_ascii
from tallyhouse.operators.blog import live_posts

TERM = r"[\p{L}\p{M}\p{N}]+"


def terms(text) -> Column:
    """The words of a text: unbroken runs of letters, marks and numbers, ASCII letters in lower case."""
    return F.regexp_extract_all(fold_ascii(text), F.lit(TERM), F.lit(0))


def build_index(posts: DataFrame) -> DataFrame:
    """(term, post_id, occurrences, in_title, weight) for every word of every post that is not deleted.

    Words are counted per post before anything else, so a word of every post is spread over all tasks.
    """
    live = live_posts(posts)
    words = live.select(F.col("id").alias("post_id"), F.explode(terms("title")).alias("term"), F.lit(1).alias("title")).unionByName(
        live.select(F.col("id").alias("post_id"), F.explode(terms("content")).alias("term"), F.lit(0).alias("title"))
    )
    entries = words.groupBy("term", "post_id").agg(F.count("*").alias("occurrences"), (F.max("title") == 1).alias("in_title"))
    spread = entries.groupBy("term").agg(F.count("*").alias("_posts"))
    total = live.agg(F.count("*").alias("_total"))
    weight = F.col("occurrences") * F.log(F.col("_total") / F.col("_posts"))
    return entries.join(spread, "term").crossJoin(total).select("term", "post_id", "occurrences", "in_title", weight.alias("weight"))


def ranked_search(index: DataFrame, query: str) -> DataFrame:
    """(post_id, weight) of the posts that hold any word of ``query``, the best first."""
    asked = index.sparkSession.range(1).select(F.explode(F.array_distinct(terms(F.lit(query)))).alias("term"))
    found = index.join(F.broadcast(asked), "term", "left_semi").groupBy("post_id").agg(F.sum("weight").alias("weight"))
    return found.orderBy(F.desc("weight"), F.desc("post_id"))
