"""Accounts of the blog and the shop that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import nonblank
from tallyhouse.operators.components import components


def account_names(blog_users: DataFrame, shop_users: DataFrame, account_events: DataFrame) -> DataFrame:
    """Rows (account, username, email) of blog accounts, shop accounts and sign-ups, accepted or not."""
    named = lambda kind, key: F.concat(F.lit(f"{kind}:"), F.col(key).cast("string")).alias("account")
    blog = blog_users.select(named("blog", "id"), "username", "email")
    shop = shop_users.select(named("shop", "id"), "username", F.lit(None).cast("string").alias("email"))
    signups = account_events.filter(F.col("action") == "signup").select(named("signup", "seq"), "username", "email")
    return blog.unionByName(shop).unionByName(signups)


def link_accounts(accounts: DataFrame) -> DataFrame:
    """Rows (account, person, accounts): each account, the first account of its person and how many that person has.

    Accounts with the same username or the same email belong together, directly or through others.  Names compare
    without surrounding white space and in lower case; missing and blank ones link nothing.  Every holder of a name is
    linked to the name's first holder only, so a name that many share adds one link per account.
    """
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lower(nonblank(kind)).alias("name")) for kind in ("username", "email")])
    holders = accounts.select("account", F.explode(kinds).alias("key")).select("account", "key.*").filter("name is not null")
    first = holders.groupBy("kind", "name").agg(F.min("account").alias("first"))
    linked = components(holders.join(first, ["kind", "name"]).select("account", "first"), "account", "first")
    people = accounts.select("account").distinct().join(linked, F.col("account") == F.col("node"), "left")
    people = people.select("account", F.coalesce("component", "account").alias("person"))
    return people.join(people.groupBy("person").agg(F.count("*").alias("accounts")), "person").select("account", "person", "accounts")
