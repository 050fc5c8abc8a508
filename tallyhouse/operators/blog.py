"""Blog content: visibility, search, feed pages, taxonomy, comments and counters.

Posts are ``(id, title, content, author, author_id, status, scheduled_for,
is_deleted, published_at, views, category_name, tag_text, created_at,
updated_at)``; users ``(id, username, email, is_admin, created_at)``;
comments ``(id, post_id, user_id, author_name, body, created_at)``; page
hits ``(seq, ts, post_id, user_id)``, where rows sharing a ``seq`` are one
hit delivered twice.

A NULL ``is_deleted`` never counts as "not deleted", and statuses compare
exactly ('Published' is not 'published').
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_contains, capitalize_first, nonblank, strip_unicode
from tallyhouse.operators.ids import number_rows, with_sequence

PER_PAGE = 5


def as_timestamp(value: dt.datetime | str | None) -> Column:
    """A naive UTC timestamp parameter; None means the current time."""
    if value is None:
        return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast(
        "timestamp_ntz"
    )


def is_live(col: str = "is_deleted") -> Column:
    return F.col(col) == F.lit(False)


def live_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(is_live())


def visible(posts: DataFrame, now=None) -> DataFrame:
    """Not deleted, and published or a draft whose schedule is due."""
    due_draft = (F.col("status") == "draft") & (F.col("scheduled_for") <= as_timestamp(now))
    return posts.filter(is_live() & ((F.col("status") == "published") | due_draft))


def search(posts: DataFrame, q: str | None) -> DataFrame:
    """Posts whose title or content contains the stripped term (ASCII case folded)."""
    term = (q or "").strip()
    if term == "":
        return posts
    return posts.filter(ascii_contains("title", term) | ascii_contains("content", term))


def feed_order() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def feed_page(posts: DataFrame, page: int = 1, per_page: int = PER_PAGE) -> tuple[DataFrame, DataFrame, int]:
    """(rows of the page with ``place``, one-row match count, effective page).

    The page is a top-k: ``offset`` + ``limit`` on the ordering plan as a
    per-partition top (page * per_page) merged once; places are numbered over
    at most ``per_page`` rows.
    """
    page = max(int(page), 1)
    skip = (page - 1) * per_page
    rows = posts.orderBy(*feed_order()).offset(skip).limit(per_page)
    rows = rows.withColumn("place", F.row_number().over(Window.orderBy(*feed_order())).cast("int"))
    count = posts.agg(F.count(F.lit(1)).alias("matches")).select(
        F.greatest(F.lit(1), F.ceil(F.col("matches") / F.lit(per_page))).cast("bigint").alias("pages")
    )
    return rows, count, page


def tag_list(col: str = "tag_text") -> Column:
    """Comma-separated tags: stripped, lower-cased, blanks and repeats dropped, sorted."""
    pieces = F.split(F.coalesce(F.col(col), F.lit("")), ",")
    cleaned = F.transform(pieces, lambda p: F.lower(strip_unicode(p)))
    return F.array_sort(F.array_distinct(F.filter(cleaned, lambda p: p != F.lit(""))))


def with_taxonomy(posts: DataFrame) -> DataFrame:
    return posts.withColumns({"category": nonblank("category_name"), "tags": tag_list()})


def posts_with_taxonomy(posts: DataFrame) -> DataFrame:
    return with_taxonomy(posts).select("id", "title", "category", "tags", F.array_join("tags", ", ").alias("tag_line"))


def validate_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Stripped title and content are required; a blank author falls back to the writer's username."""
    names = users.select(F.col("id").alias("author_id"), F.col("username").alias("_username"))
    joined = posts.join(names, "author_id", "left")
    title = strip_unicode("title")
    content = strip_unicode("content")
    reason = F.when(F.coalesce(title, F.lit("")) == "", F.lit("title_required")).when(
        F.coalesce(content, F.lit("")) == "", F.lit("content_required")
    )
    return joined.select(
        "id",
        title.alias("title"),
        content.alias("content"),
        F.coalesce(nonblank("author"), F.col("_username")).alias("author"),
        reason.alias("reject_reason"),
    )


def validate_comments(comments: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Live post and non-blank body required; author is the given name, else username, else Anonymous."""
    live = live_posts(posts).select(F.col("id").alias("post_id")).distinct().withColumn("_live", F.lit(True))
    names = users.select(F.col("id").alias("user_id"), F.col("username").alias("_username"))
    joined = comments.join(live, "post_id", "left").join(names, "user_id", "left")
    body = strip_unicode("body")
    author = F.coalesce(F.nullif(F.col("author_name"), F.lit("")), F.col("_username"), F.lit("Anonymous"))
    reason = F.when(F.col("_live").isNull(), F.lit("post_missing")).when(F.coalesce(body, F.lit("")) == "", F.lit("body_required"))
    return joined.select(
        "id", "post_id", author.alias("author"), body.alias("body"), reason.alias("reject_reason"), "user_id", "created_at"
    )


def publish_stamp(posts: DataFrame, as_of=None) -> DataFrame:
    """Sets published_at once: published status with an absent or due schedule."""
    now = as_timestamp(as_of)
    due = (F.col("status") == "published") & (F.col("scheduled_for").isNull() | (F.col("scheduled_for") <= now))
    return posts.withColumn("published_at", F.coalesce(F.col("published_at"), F.when(due, now)))


def display_columns(posts: DataFrame) -> DataFrame:
    content = F.col("content")
    excerpt = F.when(F.length(content) > 200, F.concat(F.substring(content, 1, 200), F.lit("..."))).otherwise(content)
    return posts.select(
        "id",
        excerpt.alias("excerpt"),
        F.date_format("created_at", "MMMM dd, yyyy").alias("date_text"),
        F.date_format("created_at", "MMMM dd, yyyy 'at' hh:mm a").alias("detail_date"),
        capitalize_first("status").alias("status_text"),
        (F.col("updated_at") != F.col("created_at")).alias("edited"),
        F.replace(content, F.lit("\n"), F.lit("<br>")).alias("body_html"),
    )


def comment_threads(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments of live posts numbered per post, oldest first."""
    live = live_posts(posts).select(F.col("id").alias("post_id"))
    kept = comments.join(live, "post_id", "left_semi")
    numbered = number_rows(kept, [F.col("created_at").asc_nulls_first(), F.col("id")], "position", keys=["post_id"])
    return numbered.select("post_id", F.col("id").alias("comment_id"), "author_name", "body", "created_at", "position")


def comment_counts(comments: DataFrame) -> DataFrame:
    return comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("comments"))


def latest_posts(posts: DataFrame, comments: DataFrame, n: int = 10) -> DataFrame:
    top = live_posts(posts).orderBy(*feed_order()).limit(n)
    top = top.withColumn("place", F.row_number().over(Window.orderBy(*feed_order())).cast("int"))
    counts = comments.join(top.select(F.col("id").alias("post_id")), "post_id", "left_semi").groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments")
    )
    return top.join(counts.withColumnRenamed("post_id", "id"), "id", "left").select(
        "place", "id", "title", "status", "views", F.coalesce(F.col("comments"), F.lit(0)).cast("bigint").alias("comments")
    )


def posts_by_recency(posts: DataFrame) -> DataFrame:
    return number_rows(posts.select("id", "created_at"), feed_order(), "position")


def blog_totals(posts: DataFrame, comments: DataFrame) -> DataFrame:
    p = posts.agg(
        F.count_if(is_live()).alias("posts"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
    )
    c = comments.agg(F.count(F.lit(1)).alias("comments"))
    return p.crossJoin(c)


def counted_hits(hits: DataFrame, posts: DataFrame) -> DataFrame:
    """Per live post: hits counted once per ``seq`` and the time of the last one.

    Copies are merged by grouping on (post_id, seq) first, so a post that
    draws most hits is still spread over many tasks; the second grouping
    combines partial counts per post.
    """
    live = live_posts(posts).select(F.col("id").alias("post_id")).distinct()
    once = hits.join(live, "post_id", "left_semi").groupBy("post_id", "seq").agg(F.max("ts").alias("ts"))
    return once.groupBy("post_id").agg(F.count(F.lit(1)).alias("hits"), F.max("ts").alias("last_hit"))


def view_counts(posts: DataFrame, hits: DataFrame) -> DataFrame:
    counts = counted_hits(hits, posts).withColumnRenamed("post_id", "id")
    return live_posts(posts).join(counts, "id", "left").select(
        "id",
        (F.coalesce(F.col("views"), F.lit(0)) + F.coalesce(F.col("hits"), F.lit(0))).cast("bigint").alias("views"),
        F.coalesce(F.col("last_hit"), F.col("updated_at")).alias("updated_at"),
    )


def soft_delete(posts: DataFrame, keys: DataFrame) -> DataFrame:
    """Flags the listed posts deleted; nothing is removed."""
    marked = keys.select(F.col("id")).distinct().withColumn("_hit", F.lit(True))
    joined = posts.join(marked, "id", "left")
    return joined.withColumn("is_deleted", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_deleted"))).drop("_hit")


def categories_from_posts(posts: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(category table, post links) after creating unseen category names.

    Names are stripped and case-sensitive; a blank name links the post to no
    category.  New categories get ids above the existing ones, in name order.
    """
    named = posts.select(F.col("id").alias("post_id"), nonblank("category_name").alias("name"))
    spark = posts.sparkSession
    if existing is None:
        existing = spark.createDataFrame([], "category_id bigint, name string")
    high = existing.agg(F.coalesce(F.max("category_id"), F.lit(0)).alias("high"))
    unseen = named.filter(F.col("name").isNotNull()).select("name").distinct().join(existing.select("name"), "name", "left_anti")
    fresh = with_sequence(unseen, ["name"], "seqno").crossJoin(high).select(
        (F.col("high") + F.col("seqno")).cast("bigint").alias("category_id"), "name"
    )
    table = existing.select("category_id", "name").unionByName(fresh)
    links = named.join(table, "name", "left").select("post_id", "category_id")
    return table, links


def category_usage(posts: DataFrame) -> DataFrame:
    table, links = categories_from_posts(posts)
    usage = links.filter(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.min("post_id").alias("first_post_id"), F.count(F.lit(1)).alias("posts")
    )
    return table.join(usage, "category_id", "left").select(
        "category_id", "name", "first_post_id", F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts")
    )


def replace_tags(
    edited: DataFrame, tags: DataFrame | None = None, bridge: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(tag table, post-tag bridge) after replacing the tag sets of edited posts.

    ``edited`` holds ``(id, tag_text)``.  Bridge rows of edited posts are
    replaced, not appended; unseen tag names get new ids.
    """
    spark = edited.sparkSession
    if tags is None:
        tags = spark.createDataFrame([], "tag_id bigint, tag_name string")
    if bridge is None:
        bridge = spark.createDataFrame([], "post_id bigint, tag_id bigint")
    wanted = edited.select(F.col("id").alias("post_id"), F.explode(tag_list()).alias("tag_name"))
    high = tags.agg(F.coalesce(F.max("tag_id"), F.lit(0)).alias("high"))
    unseen = wanted.select("tag_name").distinct().join(tags.select("tag_name"), "tag_name", "left_anti")
    fresh = with_sequence(unseen, ["tag_name"], "seqno").crossJoin(high).select(
        (F.col("high") + F.col("seqno")).cast("bigint").alias("tag_id"), "tag_name"
    )
    next_tags = tags.select("tag_id", "tag_name").unionByName(fresh)
    kept = bridge.join(edited.select(F.col("id").alias("post_id")), "post_id", "left_anti")
    new_rows = wanted.join(next_tags, "tag_name").select("post_id", "tag_id")
    return next_tags, kept.unionByName(new_rows)


def load_with_defaults(posts: DataFrame, as_of=None) -> DataFrame:
    """Post rows with column defaults in place of NULLs (declared not-null columns)."""
    now = as_timestamp(as_of)
    return posts.select(
        "id",
        F.coalesce(F.col("author"), F.lit("Admin")).alias("author"),
        F.coalesce(F.col("status"), F.lit("published")).alias("status"),
        F.coalesce(F.col("is_deleted"), F.lit(False)).alias("is_deleted"),
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.col("created_at"), now).alias("created_at"),
        F.coalesce(F.col("updated_at"), now).alias("updated_at"),
    )


def author_activity(posts: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """Per author and month of writing: live posts, their stored views and accepted comments."""
    live = live_posts(posts).filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("post_id"), "author_id", F.date_format("created_at", "yyyy-MM").alias("month"), "views"
    )
    accepted = validate_comments(comments, posts, users).filter(F.col("reject_reason").isNull())
    per_post = accepted.groupBy("post_id").agg(F.count(F.lit(1)).alias("comments"))
    joined = live.join(per_post, "post_id", "left")
    return joined.groupBy("author_id", "month").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.sum("comments"), F.lit(0)).cast("bigint").alias("comments"),
    )


def traffic(hits: DataFrame, posts: DataFrame) -> DataFrame:
    """Per day: hits on live posts, guests, readers, readers never seen before, posts read and the most read post.

    Readers are counted from one row per reader and day, and the day a reader first came is a plain minimum, so no day
    and no reader is gathered in one task.
    """
    live = live_posts(posts).select(F.col("id").alias("post_id")).distinct()
    once = hits.join(live, "post_id", "left_semi").groupBy("seq").agg(F.min(F.struct("ts", "post_id", "user_id")).alias("h"))
    counted = once.select(F.to_date("h.ts").alias("day"), "h.post_id", "h.user_id")
    per_post = counted.groupBy("day", "post_id").agg(F.count("*").alias("hits"), F.count_if(F.col("user_id").isNull()).alias("guests"))
    days = per_post.groupBy("day").agg(
        F.sum("hits").alias("hits"),
        F.sum("guests").alias("guest_hits"),
        F.count("*").alias("posts_read"),
        (-F.max(F.struct("hits", (-F.col("post_id")).alias("p")))["p"]).alias("top_post"),
    )
    visits = counted.filter(F.col("user_id").isNotNull()).select("day", "user_id").distinct()
    readers = visits.groupBy("day").agg(F.count("*").alias("readers"))
    fresh = visits.groupBy("user_id").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new_readers"))
    joined = days.join(readers, "day", "left").join(fresh, "day", "left")
    none = F.lit(0).cast("bigint")
    return joined.select(
        "day", "hits", "guest_hits", F.coalesce("readers", none).alias("readers"), F.coalesce("new_readers", none).alias("new_readers"), "posts_read", "top_post"
    )


#: A date, or a date and time, as the editor's schedule field takes it.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"


def check_edits(edits: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Every edit with its outcome and, where it is saved, the post's new fields.

    ``edits`` holds the post's ``id``, ``editor_id``, ``edited_at`` and the form: ``title``, ``content``, ``status``,
    ``category_name``, ``tag_text`` and the schedule as text.  Only the author and admins may edit.
    """
    editors = users.groupBy("id").agg(F.max(F.coalesce("is_admin", F.lit(False))).alias("_admin")).withColumnRenamed("id", "editor_id")
    stored = posts.select("id", "author_id", F.col("published_at").alias("_published"))
    joined = edits.join(stored, "id").join(editors, "editor_id", "left")
    allowed = F.col("_admin").isNotNull() & (F.col("_admin") | F.coalesce(F.col("author_id") == F.col("editor_id"), F.lit(False)))
    time = F.when(F.col("schedule").rlike(ISO_TIME), F.col("schedule").try_cast("timestamp_ntz"))
    given = F.coalesce("schedule", F.lit("")) != ""
    outcome = (
        F.when(~allowed, "forbidden")
        .when(nonblank("title").isNull() | nonblank("content").isNull(), "text_required")
        .when(given & time.isNull(), "bad_schedule")
        .otherwise("saved")
    )
    due = (F.col("status") == "published") & (time.isNull() | (time <= F.col("edited_at")))
    saved = {
        "title": strip_unicode("title"),
        "content": strip_unicode("content"),
        "status": F.col("status"),
        "category": nonblank("category_name"),
        "tags": tag_list(),
        "scheduled_for": time,
        "published_at": F.coalesce("_published", F.when(due, F.col("edited_at"))),
        "updated_at": F.col("edited_at"),
    }
    checked = joined.withColumn("outcome", outcome)
    return checked.select("id", "outcome", *(F.when(F.col("outcome") == "saved", value).alias(name) for name, value in saved.items()))


def apply_edits(posts: DataFrame, checked: DataFrame) -> DataFrame:
    """The posts table after the saved edits; other posts stay as they are."""
    fields = ["title", "content", "status", "scheduled_for", "published_at", "updated_at"]
    new = checked.filter(F.col("outcome") == "saved").select(
        "id",
        F.struct(*fields, F.col("category").alias("category_name"), F.array_join("tags", ",").alias("tag_text")).alias("_new"),
    )
    changed = {*fields, "category_name", "tag_text"}
    columns = [F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in posts.columns]
    return posts.join(new, "id", "left").select(*columns)
