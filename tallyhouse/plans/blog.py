"""Blog reports and jobs over ``blog_posts``, ``blog_users``, ``blog_comments`` and ``post_hits``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import blog as ops
from tallyhouse.operators import post_index
from tallyhouse.plans.publish import JobRun, current_run_dir, publish_tables, read_published
from tallyhouse.tables import TableSource


def _t(spark: SparkSession, root: str) -> TableSource:
    return TableSource(spark, root)


def visible_posts(spark: SparkSession, root: str, now=None) -> DataFrame:
    return ops.visible(_t(spark, root).blog_posts, now).select("id", "title", "status", "scheduled_for", "created_at")


def post_search(spark: SparkSession, root: str, now=None, q: str = "") -> DataFrame:
    return ops.search(ops.visible(_t(spark, root).blog_posts, now), q).select("id", "title")


def post_feed_page(spark: SparkSession, root: str, now=None, q: str = "", page: int = 1) -> DataFrame:
    matches = ops.search(ops.visible(_t(spark, root).blog_posts, now), q)
    rows, pages, page = ops.feed_page(matches, page)
    return rows.crossJoin(pages).select(
        "id",
        "place",
        F.lit(page).cast("int").alias("page"),
        "pages",
        F.lit(page > 1).alias("has_prev"),
        (F.lit(page) < F.col("pages")).alias("has_next"),
    )


def blog_feed_job(spark: SparkSession, root: str, now=None, q: str = "", page: int = 1) -> DataFrame:
    """The front page: visible posts, searched, newest first, paged, enriched after the limit."""
    matches = ops.search(ops.visible(_t(spark, root).blog_posts, now), q)
    rows, pages, _ = ops.feed_page(matches, page)
    return ops.with_taxonomy(rows).crossJoin(pages).select(
        "id", "title", "author", "created_at", "place", "category", "tags", "pages"
    )


def post_validate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.validate_posts(t.blog_posts, t.blog_users)


def comment_validate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.validate_comments(t.blog_comments, t.blog_posts, t.blog_users).select(
        "id", "post_id", "author", "body", "reject_reason"
    )


def post_publish_stamp(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ops.publish_stamp(_t(spark, root).blog_posts, as_of).select("id", "published_at")


def post_display_columns(spark: SparkSession, root: str) -> DataFrame:
    return ops.display_columns(_t(spark, root).blog_posts)


def posts_with_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return ops.posts_with_taxonomy(_t(spark, root).blog_posts)


def comment_threads(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.comment_threads(t.blog_comments, t.blog_posts)


def latest_posts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.latest_posts(t.blog_posts, t.blog_comments)


def posts_by_recency(spark: SparkSession, root: str) -> DataFrame:
    return ops.posts_by_recency(_t(spark, root).blog_posts)


def blog_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.blog_totals(t.blog_posts, t.blog_comments)


def post_view_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.view_counts(t.blog_posts, t.post_hits)


def post_soft_delete(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    return ops.soft_delete(_t(spark, root).blog_posts, keys).select("id", "is_deleted", "views")


def category_get_or_create(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Creates the categories named on posts; publishes the category table and each post's link."""
    posts = _t(spark, root).blog_posts
    table, links = ops.categories_from_posts(posts)
    publish_tables(spark, "post_categories", {"categories": table, "post_links": links}, output)
    return ops.category_usage(posts)


def post_tags_replace(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Replaces each post's tag set; publishes the tag table (each name once) and the post-tag bridge."""
    tags, bridge = ops.replace_tags(_t(spark, root).blog_posts.select("id", "tag_text"))
    run = publish_tables(spark, "post_tags", {"tags": tags, "post_tags": bridge}, output)
    return run.read("post_tags").join(run.read("tags"), "tag_id").select("post_id", "tag_name", "tag_id")


def table_load_defaults(spark: SparkSession, root: str, as_of=None, output: str | None = None) -> DataFrame:
    """Writes the post table with defaults filled; returns the written rows."""
    run = JobRun(spark, "post_table", output)
    run.write(ops.load_with_defaults(_t(spark, root).blog_posts, as_of), "posts")
    run.publish()
    return run.read("posts")


def blog_activity_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Count hits, validate comments, publish the next posts table and dashboard tables.

    Outputs of one run: ``comment_rejects``, ``comments`` (accepted),
    ``posts`` (next posts table), ``totals`` and ``latest``.  Returns, per
    live post, its views, update time and accepted comments.
    """
    t = _t(spark, root)
    posts, hits = t.blog_posts, t.post_hits
    checked = ops.validate_comments(t.blog_comments, posts, t.blog_users)
    accepted = checked.filter(F.col("reject_reason").isNull()).select(
        "id", "post_id", "user_id", F.col("author").alias("author_name"), "body", "created_at"
    )
    rejects = checked.filter(F.col("reject_reason").isNotNull())
    counts = ops.counted_hits(hits, posts).withColumnRenamed("post_id", "id")
    live = ops.is_live()
    next_posts = posts.join(counts, "id", "left").select(
        *[c for c in posts.columns if c not in ("views", "updated_at")],
        F.when(live, F.coalesce(F.col("views"), F.lit(0)) + F.coalesce(F.col("hits"), F.lit(0))).otherwise(F.col("views")).cast("bigint").alias("views"),
        F.when(live, F.coalesce(F.col("last_hit"), F.col("updated_at"))).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    run = JobRun(spark, "blog_activity", output)
    run.write(rejects, "comment_rejects")
    run.write(accepted, "comments")
    run.write(next_posts, "posts")
    new_posts, new_comments = run.read("posts"), run.read("comments")
    run.write(ops.blog_totals(new_posts, new_comments), "totals")
    run.write(ops.latest_posts(new_posts, new_comments), "latest")
    per_post = ops.comment_counts(new_comments).withColumnRenamed("post_id", "id")
    result = ops.live_posts(new_posts).join(per_post, "id", "left").select(
        "id", "views", "updated_at", F.coalesce(F.col("comments"), F.lit(0)).cast("bigint").alias("comments")
    )
    run.write(result, "activity")
    run.publish()
    return run.read("activity")


def blog_author_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.author_activity(t.blog_posts, t.blog_comments, t.blog_users)


def blog_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.traffic(t.post_hits, t.blog_posts)


def blog_editing_job(spark: SparkSession, root: str, edits: DataFrame, output: str | None = None) -> DataFrame:
    """Applies a batch of post edits and publishes posts, categories, tags and their links as one version.

    ``categories``, ``post_categories``, ``tags`` and ``post_tags`` follow from the posts as they are after the edits;
    names that an earlier version knows keep their ids.  ``refused`` lists the other edits with the reason.  Returns the
    outcome of every edit.
    """
    t = _t(spark, root)
    earlier = current_run_dir(spark, "blog_editing", output)
    known = {name: spark.read.parquet(f"{earlier}/{name}") if earlier else None for name in ("categories", "tags")}
    run = JobRun(spark, "blog_editing", output)
    run.write(ops.check_edits(edits, t.blog_posts, t.blog_users), "edits")
    checked = run.read("edits")
    run.write(ops.apply_edits(t.blog_posts, checked), "posts")
    posts = run.read("posts")
    categories, links = ops.categories_from_posts(posts, known["categories"])
    run.write(categories, "categories")
    run.write(links, "post_categories")
    tags, bridge = ops.replace_tags(posts.select("id", "tag_text"), known["tags"])
    run.write(tags, "tags")
    run.write(bridge, "post_tags")
    run.write(checked.filter(F.col("outcome") != "saved").select("id", F.col("outcome").alias("reject_reason")), "refused")
    run.publish()
    return checked.select("id", "outcome", "title", "category", "tags", "scheduled_for", "published_at", "updated_at")


def post_search_index_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the word index of the posts, which ``ranked_search`` reads."""
    run = JobRun(spark, "post_index", output)
    post_index.build_index(_t(spark, root).blog_posts).repartitionByRange("term").sortWithinPartitions("term").write.parquet(run.path("terms"))
    run.publish()
    return run.read("terms")


def ranked_search(spark: SparkSession, query: str, output: str | None = None) -> DataFrame:
    """Posts that hold any word of ``query``, best first, from the published index."""
    return post_index.ranked_search(read_published(spark, "post_index", "terms", output), query)
