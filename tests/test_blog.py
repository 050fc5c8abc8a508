"""Blog queries against reference SQL and plain-Python versions of the rules."""

import datetime as dt
import os

import pandas as pd
import pytest

from tallyhouse.operators import blog as ops
from tallyhouse.plans import blog
from tests.conftest import data_root

SQL_QUERIES = [
    "visible_posts", "post_search", "post_feed_page", "latest_posts", "posts_by_recency", "blog_totals",
    "post_view_counts", "comment_threads", "post_display_columns",
]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _strip(s):
    return None if s is None else s.strip()


def _tags(text):
    if text is None:
        return []
    return sorted({p.strip().lower() for p in text.split(",") if p.strip() != ""})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taxonomy_matches_python(spark, folder):
    root = _folder(folder)
    posts = pd.read_parquet(os.path.join(root, "blog_posts.parquet"))
    expected = []
    for r in posts.itertuples():
        cat = r.category_name
        cat = None if cat is None or cat.strip() == "" else cat.strip()
        tags = _tags(r.tag_text)
        expected.append((r.id, r.title, cat, tags, ", ".join(tags)))
    actual = [(r.id, r.title, r.category, list(r.tags), r.tag_line) for r in blog.posts_with_taxonomy(spark, root).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_post_and_comment_validation_match_python(spark, folder):
    root = _folder(folder)
    posts = pd.read_parquet(os.path.join(root, "blog_posts.parquet"))
    users = pd.read_parquet(os.path.join(root, "blog_users.parquet"))
    comments = pd.read_parquet(os.path.join(root, "blog_comments.parquet"))
    names = dict(zip(users.id, users.username))
    expected = []
    for r in posts.itertuples():
        title, content = _strip(r.title), _strip(r.content)
        author = _strip(r.author) or (names.get(int(r.author_id)) if pd.notna(r.author_id) else None)
        reason = "title_required" if not title else ("content_required" if not content else None)
        expected.append((r.id, title, content, author, reason))
    actual = [tuple(x) for x in blog.post_validate(spark, root).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    live = set(posts[posts.is_deleted == False].id)
    expected = []
    for r in comments.itertuples():
        body = _strip(r.body)
        uname = names.get(int(r.user_id)) if pd.notna(r.user_id) else None
        author = r.author_name if r.author_name else (uname or "Anonymous")
        reason = "post_missing" if r.post_id not in live else ("body_required" if not body else None)
        expected.append((r.id, r.post_id, author, body, reason))
    actual = [tuple(x) for x in blog.comment_validate(spark, root).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_search_is_ascii_case_insensitive_with_wildcards(spark):
    # Made-up posts exercising case folding, wildcards and a literal backslash.
    rows = [
        (1, "Hello World", "x"), (2, "hello_world", "x"), (3, "ÜBER", "x"), (4, "über", "x"),
        (5, "path\\to", "x"), (6, "100% sure", "x"), (7, "other", "HELLO there"),
    ]
    posts = spark.createDataFrame(rows, "id long, title string, content string")

    def ids(q):
        return sorted(r.id for r in ops.search(posts, q).collect())

    assert ids("  hello ") == [1, 2, 7]
    assert ids("hello_w") == [1, 2]
    assert ids("über") == [4]
    assert ids("h\\t") == [5]
    assert ids("0%s") == [6]
    assert ids("") == [1, 2, 3, 4, 5, 6, 7]


def test_feed_page_bounds(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(i, f"t{i}", "c", t0 + dt.timedelta(days=i % 4)) for i in range(1, 13)]
    posts = spark.createDataFrame(rows, "id long, title string, content string, created_at timestamp_ntz")
    page, pages, p = ops.feed_page(posts, 0)
    assert p == 1 and pages.first().pages == 3
    first = [r.id for r in page.orderBy("place").collect()]
    expected = [r[0] for r in sorted(rows, key=lambda r: (r[3], r[0]), reverse=True)][:5]
    assert first == expected
    last, _, _ = ops.feed_page(posts, 3)
    assert last.count() == 2
    past, _, _ = ops.feed_page(posts, 4)
    assert past.count() == 0


def test_view_counts_count_each_seq_once(spark):
    t0 = dt.datetime(2026, 1, 1)
    posts = spark.createDataFrame(
        [(1, False, None, t0), (2, None, 5, t0), (3, True, 1, t0), (4, False, 2, t0)],
        "id long, is_deleted boolean, views long, updated_at timestamp_ntz",
    )
    hits = spark.createDataFrame(
        [(10, t0 + dt.timedelta(hours=1), 1), (10, t0 + dt.timedelta(hours=1), 1), (11, t0 + dt.timedelta(hours=2), 1), (12, t0, 2), (13, t0, 3), (14, t0, 99)],
        "seq long, ts timestamp_ntz, post_id long",
    )
    got = sorted(tuple(r) for r in ops.view_counts(posts, hits).collect())
    assert got == [(1, 2, t0 + dt.timedelta(hours=2)), (4, 2, t0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_author_activity_matches_python(spark, folder):
    root = _folder(folder)
    posts = pd.read_parquet(os.path.join(root, "blog_posts.parquet"), dtype_backend="numpy_nullable")
    comments = pd.read_parquet(os.path.join(root, "blog_comments.parquet"), dtype_backend="numpy_nullable")
    posts = posts.astype(object).where(posts.notna(), None)
    comments = comments.astype(object).where(comments.notna(), None)
    live_ids = {r.id for r in posts.itertuples() if r.is_deleted is False}
    accepted = {}
    for c in comments.itertuples():
        if c.post_id in live_ids and _strip(c.body):
            accepted[c.post_id] = accepted.get(c.post_id, 0) + 1
    expected = {}
    for r in posts.itertuples():
        if r.is_deleted is not False or r.created_at is None:
            continue
        key = (r.author_id, r.created_at.strftime("%Y-%m"))
        n, v, k = expected.get(key, (0, 0, 0))
        expected[key] = (n + 1, v + (r.views or 0), k + accepted.get(r.id, 0))
    got = {(r.author_id, r.month): (r.posts, r.views, r.comments) for r in blog.blog_author_activity(spark, root).collect()}
    assert got == expected
