"""Erasure of deleted shop accounts from the tables that name them.

Sign-in data of an erased account goes; its shop events and the actions it took or
suffered stay, under a stand-in, so that orders, sales and stock come out as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.policy import audit_actions, logged_actions


def erased_accounts(log: DataFrame, shop_users: DataFrame, blog_users: DataFrame, blog_posts: DataFrame) -> DataFrame:
    """Rows (user_id, username): the shop accounts that an allowed ``delete_user`` action names exactly."""
    deletions = logged_actions(log.filter((F.col("system") == "shop") & (F.col("action") == "delete_user")))
    names = audit_actions(deletions, blog_users, blog_posts, shop_users).filter("allowed").select(F.col("target_id").alias("username"))
    return shop_users.join(names, "username", "left_semi").select(F.col("id").alias("user_id"), "username").distinct()


def _own_tokens(accounts: DataFrame, account_events: DataFrame) -> DataFrame:
    """Rows (username, token): the session and reset tokens given to each of the accounts."""
    given = account_events.filter(F.col("action").isin("session", "issue") & F.col("token").isNotNull())
    return given.join(accounts, "username", "left_semi").select("username", "token").distinct()


def erasure_report(accounts: DataFrame, shop_events: DataFrame, account_events: DataFrame, log: DataFrame) -> DataFrame:
    """Rows (user_id, shop_rows, account_rows, action_rows): how many rows of each table name the account.

    A row of the account log counts if it holds the username or one of the account's tokens, a row of the action log if
    the account is its actor or its target; either way once.  Rows are counted per name before they meet the accounts,
    so a busy account joins as a single row.
    """
    shop = shop_events.groupBy("user_id").agg(F.count("*").alias("n"))
    names = account_events.groupBy("username").agg(F.count("*").alias("n"))
    holders = _own_tokens(accounts, account_events).withColumnRenamed("username", "owner")
    tokens = account_events.groupBy("username", "token").agg(F.count("*").alias("n")).join(holders, "token")
    tokens = tokens.filter(~F.col("username").eqNullSafe(F.col("owner"))).select(F.col("owner").alias("username"), "n")
    actions = log.groupBy("shop_user_id", "target").agg(F.count("*").alias("n"))
    actors = actions.select(F.col("shop_user_id").alias("user_id"), "n")
    targets = actions.join(accounts, F.col("target") == F.col("username")).filter(~F.col("shop_user_id").eqNullSafe(F.col("user_id")))
    counted = [
        ("shop_rows", accounts.join(shop, "user_id")),
        ("account_rows", accounts.join(names.unionByName(tokens), "username")),
        ("action_rows", accounts.join(actors, "user_id").select("user_id", "n").unionByName(targets.select("user_id", "n"))),
    ]
    report = accounts.select("user_id").distinct()
    for name, rows in counted:
        report = report.join(rows.groupBy("user_id").agg(F.sum("n").alias(name)), "user_id", "left")
    return report.na.fill(0, [name for name, _ in counted])


def without_accounts(accounts: DataFrame, shop_users: DataFrame, account_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The user table and the account log without the accounts and all rows that ``erasure_report`` counts."""
    users = shop_users.join(accounts, shop_users.id == accounts.user_id, "left_anti")
    tokens = _own_tokens(accounts, account_events).select("token").distinct()
    return users, account_events.join(accounts, "username", "left_anti").join(tokens, "token", "left_anti").select(account_events.columns)


def stand_ins(accounts: DataFrame, key: str) -> DataFrame:
    """Rows (name, stand_in): one stand-in for the id and the username of each account.

    It is a digest of the id under the secret ``key``: the same in every table and in every retried task, and of no use
    for finding the account once the key is forgotten.
    """
    stand_in = F.concat(F.lit("erased-"), F.substring(F.sha2(F.concat_ws(":", F.lit(key), "user_id"), 256), 1, 32))
    names = accounts.select(F.explode(F.array("user_id", "username")).alias("name"), stand_in.alias("stand_in"))
    return names.groupBy("name").agg(F.min("stand_in").alias("stand_in"))


def rename_accounts(df: DataFrame, columns: list[str], names: DataFrame) -> DataFrame:
    """``df`` with every erased name in ``columns`` replaced by its stand-in; all other values and columns stay."""
    for column in columns:
        lookup = names.select(F.col("name").alias("_name"), F.col("stand_in").alias("_stand_in"))
        renamed: Column = F.coalesce("_stand_in", F.col(column))
        df = df.join(lookup, F.col(column) == F.col("_name"), "left").withColumn(column, renamed).drop("_name", "_stand_in")
    return df
