"""Permission rules of the blog and the shop applied to a log of attempted actions.

The log is ``(action_id, system, actor_id, action, target_id)``, as ``logged_actions`` reads it from the action log:

* blog: ``edit_post`` and ``delete_post`` need an admin or the post's author;
  ``view_dashboard`` needs an admin.  Actors are blog users (``is_admin``).
* shop: catalog changes (``create_category``, ``delete_category``,
  ``add_product``, ``remove_product``), ``list_orders``, ``view_dashboard``,
  ``unlock_user`` and ``delete_user`` need an admin (role ``admin``); nobody
  may delete themselves, by id or by username; ``create_admin`` needs an admin actor.

Each action is joined to its actor and, for posts, to the post; the verdict
is one column expression, so the audit is a pair of joins at any log size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOG_AUTHOR_ACTIONS = ["edit_post", "delete_post"]
BLOG_ADMIN_ACTIONS = ["view_dashboard"]
SHOP_ADMIN_ACTIONS = [
    "create_category",
    "delete_category",
    "add_product",
    "remove_product",
    "list_orders",
    "view_dashboard",
    "unlock_user",
    "delete_user",
    "create_admin",
]


def logged_actions(log: DataFrame) -> DataFrame:
    """The rows of ``action_log`` in the form that ``audit_actions`` takes; ``action_id`` is the row's ``seq``."""
    blog = F.col("system") == "blog"
    return log.select(
        F.col("seq").cast("string").alias("action_id"),
        "system",
        F.when(blog, F.col("blog_user_id").cast("string")).otherwise(F.col("shop_user_id")).alias("actor_id"),
        F.when(F.col("action") == "dashboard", "view_dashboard").otherwise(F.col("action")).alias("action"),
        F.when(blog, F.col("post_id").cast("string")).otherwise(F.col("target")).alias("target_id"),
    )


def audit_actions(actions: DataFrame, blog_users: DataFrame, blog_posts: DataFrame, shop_users: DataFrame) -> DataFrame:
    blog_actors = blog_users.select(
        F.lit("blog").alias("system"),
        F.col("id").cast("string").alias("actor_id"),
        F.coalesce(F.col("is_admin"), F.lit(False)).alias("is_admin"),
        F.col("username").alias("_name"),
    )
    shop_actors = shop_users.select(
        F.lit("shop").alias("system"),
        F.col("id").cast("string").alias("actor_id"),
        (F.col("role") == "admin").alias("is_admin"),
        F.col("username").alias("_name"),
    )
    actors = blog_actors.unionByName(shop_actors).dropDuplicates(["system", "actor_id"]).withColumn("_known", F.lit(True))
    authors = blog_posts.select(
        F.lit("blog").alias("system"), F.col("id").cast("string").alias("target_id"), F.col("author_id").cast("string").alias("author_id")
    ).dropDuplicates(["system", "target_id"])
    a = actions.join(actors, ["system", "actor_id"], "left").join(authors, ["system", "target_id"], "left")
    admin = F.coalesce(F.col("is_admin"), F.lit(False))
    is_author = F.col("author_id").isNotNull() & (F.col("author_id") == F.col("actor_id"))
    blog = F.col("system") == "blog"
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_actor"))
        .when(blog & F.col("action").isin(*BLOG_AUTHOR_ACTIONS), F.when(admin, F.lit("admin")).when(is_author, F.lit("author")).otherwise(F.lit("not_author")))
        .when(blog & F.col("action").isin(*BLOG_ADMIN_ACTIONS), F.when(admin, F.lit("admin")).otherwise(F.lit("not_admin")))
        .when(~blog & (F.col("action") == "delete_user") & F.col("target_id").isin(F.col("actor_id"), F.col("_name")), F.lit("self_delete"))
        .when(~blog & F.col("action").isin(*SHOP_ADMIN_ACTIONS), F.when(admin, F.lit("admin")).otherwise(F.lit("not_admin")))
        .otherwise(F.lit("unknown_action"))
    )
    return a.select(
        "action_id", "system", "actor_id", "action", "target_id", reason.isin("admin", "author").alias("allowed"), reason.alias("reason")
    )
