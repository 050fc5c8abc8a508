"""Account service reports and the account security job over ``account_events`` and ``shop_users``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import accounts as ops
from tallyhouse.operators import erasure
from tallyhouse.operators.linking import account_names, link_accounts
from tallyhouse.operators.policy import audit_actions, logged_actions
from tallyhouse.plans.progress import begin, finish
from tallyhouse.plans.publish import publish_tables
from tallyhouse.tables import TableSource


def _t(spark: SparkSession, root: str) -> TableSource:
    return TableSource(spark, root)


def login_lockout(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.login_outcomes(t.account_events, t.shop_users)


def session_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.session_attribution(t.account_events, t.shop_users)


def reset_token_redemptions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.reset_redemptions(t.account_events, t.shop_users)


def account_registration(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    signups = t.account_events.filter(F.col("action") == "signup")
    return ops.register_accounts(signups, t.shop_users)


def keyed_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ops.lookup_usernames(t.account_events, t.shop_users)


def account_resolve(spark: SparkSession, root: str) -> DataFrame:
    return ops.resolve_identifiers(_t(spark, root).blog_users)


def login_attack_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.failed_login_runs(_t(spark, root).account_events)


def api_request_access(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    t = _t(spark, root)
    return ops.request_access(requests, t.account_events, t.shop_users)


def action_policy_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every logged admin and author action with its verdict under the permission rules."""
    t = _t(spark, root)
    return audit_actions(logged_actions(t.action_log), t.blog_users, t.blog_posts, t.shop_users)


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return link_accounts(account_names(t.blog_users, t.shop_users, t.account_events))


def account_erasure_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Erases the shop accounts that administrators deleted and reports how many rows named each of them.

    Publishes ``shop_users`` and ``account_events`` without these accounts, and ``shop_events`` and ``action_log`` with
    stand-ins for them.  The key of the stand-ins is drawn anew for every run and not stored; Spark's own event log may
    show it, so that log must not outlive the old tables.
    """
    t = _t(spark, root)
    accounts = erasure.erased_accounts(t.action_log, t.shop_users, t.blog_users, t.blog_posts)
    users, account_events = erasure.without_accounts(accounts, t.shop_users, t.account_events)
    names = erasure.stand_ins(accounts, secrets.token_hex(32))
    tables = {
        "shop_users.parquet": users,
        "account_events.parquet": account_events,
        "shop_events.parquet": erasure.rename_accounts(t.shop_events, ["user_id"], names),
        "action_log.parquet": erasure.rename_accounts(t.action_log, ["shop_user_id", "target"], names),
    }
    publish_tables(spark, "account_erasure", tables, output)
    return erasure.erasure_report(accounts, t.shop_events, t.account_events, t.action_log)


def account_security_job(spark: SparkSession, root: str, output: str | None = None, until: int | None = None) -> DataFrame:
    """Applies the account events since the last run and publishes the users' security state.

    Each run writes the outcomes of its own events (``login_outcomes``, ``requests``, ``redemptions``, ``signups``) and
    the state that the next run starts from: ``user_state`` and ``tokens``, the last events of each token.  ``until``
    stops after that event.  Returns the state of every user.
    """
    t = _t(spark, root)
    users = t.shop_users
    before, run = begin(spark, "account_security", t.path("account_events"), "seq", [t.path("shop_users")], output)
    log = before.later(t.account_events, "seq", until)
    last = log.agg(F.max("seq")).first()[0]
    columns = ["username", "failures", "locked_until", "logins_ok"]
    if last is None and before.runs:
        return before.latest(spark, "user_state").select(columns)
    signups, known, used, counted = log.filter(F.col("action") == "signup"), log, None, None
    if before.runs:
        state = before.latest(spark, "user_state")
        counted = state.select("id", F.col("logins_ok").alias("_before"))
        users = users.drop("failed_attempts", "locked_until").join(state.select("id", F.col("failures").alias("failed_attempts"), "locked_until"), "id", "left")
        known = log.unionByName(before.latest(spark, "tokens"))
        used = before.read(spark, "redemptions").filter(F.col("outcome") == "ok")
        accepted = before.read(spark, "signups").filter(F.col("outcome") == "accepted")
        signups = signups.unionByName(accepted.select("seq", "username", "email", F.lit(True).alias("confirmed")), allowMissingColumns=True)
    new = F.lit(True) if before.last is None else F.col("seq") > before.last
    run.write(ops.reset_redemptions(known, users, used), "redemptions")
    replay, state = ops.security_state(log, users, run.read("redemptions"))
    run.write(replay.filter(F.col("action") == "login").select("seq", "username", "outcome", "failures", "locked_until"), "login_outcomes")
    run.write(ops.session_attribution(known, users), "requests")
    run.write(ops.register_accounts(signups, users).filter(new), "signups")
    if counted is not None:
        state = state.join(counted, "id", "left").withColumn("logins_ok", F.col("logins_ok") + F.coalesce("_before", F.lit(0))).drop("_before")
    run.write(state, "user_state")
    run.write(ops.token_events(known, users), "tokens")
    return finish(before, run, last).latest(spark, "user_state").select(columns)
