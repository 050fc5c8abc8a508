"""Account service rules replayed over the account event log.

The log is ``(seq, ts, action, username, password_ok, token, email,
confirmed)``.  Actions: ``login`` (an attempt), ``reset`` and ``unlock``
(clear a lockout), ``session`` (token handed to username), ``request`` and
``logout`` (by token), ``issue`` (reset token for username), ``redeem`` (by
token) and ``signup`` (username, email, confirmed).  ``seq`` is the order.

Users are the shop accounts ``(id, username, full_name, active, role, ...,
failed_attempts, locked_until)``, matched on the exact username.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip_unicode
from tallyhouse.session import checkpoint_root, durable
from tallyhouse.operators.lockout import replay_known
from tallyhouse.operators.replay import carry_last, range_width, running_min, running_sum

MAX_FAILURES = 5
LOCK_MINUTES = 15
RESET_TOKEN_MINUTES = 30


def lockout_replay(events: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome and account state after every login, reset and unlock event.

    ``events`` holds (seq, ts, action, username, password_ok) with actions
    login, reset or unlock.  Events of unknown users are settled without
    replay; the others are replayed per user in seq order, split at pauses
    (see :mod:`tallyhouse.operators.lockout`) so one busy user still spreads
    over many tasks.
    """
    # A username held by several accounts keeps the first one (by id).
    accounts = users.groupBy("username").agg(
        F.min_by(F.struct("active", "failed_attempts", "locked_until"), F.col("id")).alias("u")
    ).select(
        "username",
        F.lit(True).alias("known"),
        F.col("u.active").alias("active"),
        F.coalesce(F.col("u.failed_attempts"), F.lit(0)).alias("failures0"),
        F.unix_micros(F.col("u.locked_until")).alias("locked0"),
    )
    joined = events.join(accounts, "username", "left")
    unknown = joined.filter(F.col("known").isNull()).select(
        "seq",
        "username",
        "action",
        F.when(F.col("action") == "login", F.lit("invalid")).otherwise(F.lit("ignored")).alias("outcome"),
        F.lit(None).cast("int").alias("failures"),
        F.lit(None).cast("timestamp").alias("locked_until"),
    )
    known = joined.filter(F.col("known")).withColumn("ts_micros", F.unix_micros("ts"))
    replayed = replay_known(known).select(
        "seq",
        "username",
        "action",
        "outcome",
        "failures",
        F.timestamp_micros("locked_micros").alias("locked_until"),
    )
    return replayed.unionByName(unknown)


def login_events(log: DataFrame) -> DataFrame:
    return log.filter(F.col("action").isin("login", "reset", "unlock")).select("seq", "ts", "action", "username", "password_ok")


def login_outcomes(log: DataFrame, users: DataFrame) -> DataFrame:
    """One row per login attempt: outcome and the account state right after it."""
    replay = lockout_replay(login_events(log), users)
    return replay.filter(F.col("action") == "login").select("seq", "username", "outcome", "failures", "locked_until")


def session_attribution(log: DataFrame, users: DataFrame) -> DataFrame:
    """Each request attributed through its token to the session's user.

    The last ``session`` or ``logout`` of the token before the request decides:
    a session makes it live for that username, a logout (or nothing) ends it.
    """
    marks = log.filter(F.col("action").isin("session", "logout", "request") & F.col("token").isNotNull())
    state = F.when(F.col("action") == "session", F.struct(F.lit(True).alias("live"), F.col("username").alias("user"))).when(
        F.col("action") == "logout", F.struct(F.lit(False).alias("live"), F.lit(None).cast("string").alias("user"))
    )
    carried = carry_last(marks, ["token"], "seq", state, "_state", inclusive=False)
    # A request without a token belongs to no session.
    tokenless = log.filter((F.col("action") == "request") & F.col("token").isNull()).select("seq", "token")
    requests = carried.filter(F.col("action") == "request").select("seq", "token", "_state").unionByName(tokenless, allowMissingColumns=True)
    names = users.select(F.col("username").alias("_u")).distinct().withColumn("_exists", F.lit(True))
    live = F.coalesce(F.col("_state.live"), F.lit(False))
    joined = requests.join(names, F.col("_state.user") == F.col("_u"), "left")
    outcome = F.when(~live, F.lit("expired")).when(F.col("_exists").isNull(), F.lit("user_gone")).otherwise(F.lit("ok"))
    return joined.select(
        "seq",
        "token",
        F.when(live, F.col("_state.user")).alias("username"),
        outcome.alias("outcome"),
    )


def token_events(log: DataFrame, users: DataFrame) -> DataFrame:
    """The events of ``log`` that say what later requests and redemptions with the same token mean.

    These are the last session start or logout and the last issue (to an existing username) of each token.
    """
    names = users.select("username").distinct()
    marks = log.filter(F.col("token").isNotNull() & F.col("action").isin("session", "logout"))
    marks = marks.unionByName(log.filter(F.col("token").isNotNull() & (F.col("action") == "issue")).join(names, "username", "left_semi"))
    last = marks.groupBy("token", (F.col("action") == "issue").alias("_reset")).agg(F.max_by(F.struct(*log.columns), "seq").alias("_e"))
    return last.select("_e.*")


def header_token(header) -> Column:
    """The token of an Authorization header: what follows a leading ``bearer``, in any letter case, or all of it."""
    return F.regexp_replace(header, "(?i)^bearer ", "")


def request_access(requests: DataFrame, log: DataFrame, users: DataFrame) -> DataFrame:
    """Decides every request (seq, header, admin_only) by its session in ``log`` and its user's role.

    Without a live session of an existing user it is ``unauthorized``; at an administrator endpoint it is ``forbidden``
    to others than admins.
    """
    asked = requests.select("seq", F.lit("request").alias("action"), header_token("header").alias("token"))
    sessions = log.filter(F.col("action").isin("session", "logout")).select("seq", "action", "token", "username")
    found = session_attribution(sessions.unionByName(asked, allowMissingColumns=True), users)
    roles = users.groupBy("username").agg(F.min_by(F.struct("role"), "id").alias("_user"))
    joined = found.join(requests.select("seq", "admin_only"), "seq").join(roles, "username", "left")
    live = F.col("outcome") == "ok"
    barred = F.col("admin_only") & ~F.coalesce(F.col("_user.role") == "admin", F.lit(False))
    outcome = F.when(~live, "unauthorized").when(barred, "forbidden").otherwise("ok")
    return joined.select("seq", "token", "admin_only", F.when(live, F.col("username")).alias("username"), outcome.alias("outcome"))


def reset_redemptions(log: DataFrame, users: DataFrame, used: DataFrame | None = None) -> DataFrame:
    """Each redemption: valid within 30 minutes of its token's issue, once per token.

    Only issues for an existing username create a token.  An invalid attempt
    does not use the token up.  ``used`` holds tokens redeemed before ``log``.
    """
    names = users.select("username").distinct()
    issues = log.filter(F.col("action") == "issue").join(names, "username", "left_semi")
    redeems = log.filter(F.col("action") == "redeem")
    marks = issues.unionByName(redeems).filter(F.col("token").isNotNull())
    issued = F.when(F.col("action") == "issue", F.struct(F.col("ts").alias("at"), F.col("username").alias("user")))
    carried = carry_last(marks, ["token"], "seq", issued, "_issue", inclusive=False).filter(F.col("action") == "redeem")
    # A redemption without a token matches no issue.
    tokenless = redeems.filter(F.col("token").isNull()).select("seq", "token", "ts")
    carried = carried.select("seq", "token", "ts", "_issue").unionByName(tokenless, allowMissingColumns=True)
    limit = F.col("_issue.at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(RESET_TOKEN_MINUTES))
    valid = F.col("_issue").isNotNull() & (F.col("ts") <= limit)
    checked = carried.withColumn("_valid", valid)
    first_ok = checked.filter("_valid").select("token", "seq")
    if used is not None:
        first_ok = first_ok.unionByName(used.select("token", F.lit(-1).cast("long").alias("seq")))
    first_ok = first_ok.groupBy("token").agg(F.min("seq").alias("_first"))
    return checked.join(first_ok, "token", "left").select(
        "seq",
        "token",
        F.when(F.col("seq") == F.col("_first"), F.col("_issue.user")).alias("username"),
        F.when(F.col("seq") == F.col("_first"), F.lit("ok")).otherwise(F.lit("invalid")).alias("outcome"),
    )


def register_accounts(signups: DataFrame, users: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Sign-up outcomes when username and email must both be free.

    A rejected sign-up reserves neither value, so duplicates cannot be
    dropped independently per key.  Rounds settle it: a candidate that is
    the earliest remaining one for both its username and its email is
    accepted; remaining candidates sharing a key with an accepted one are
    rejected; repeat until none remain.  Each round is a few aggregations and
    joins; lineage is cut with ``checkpoint()`` between rounds.
    """
    s = signups.select(
        "seq", strip_unicode("username").alias("username"), strip_unicode("email").alias("email"), "confirmed"
    )
    taken = users.select(F.col("username").alias("_taken")).distinct()
    missing = (F.coalesce(F.col("username"), F.lit("")) == "") | (F.coalesce(F.col("email"), F.lit("")) == "")
    base = s.join(taken, F.col("username") == F.col("_taken"), "left").withColumn(
        "outcome",
        F.when(missing, F.lit("missing_field"))
        .when(~F.coalesce(F.col("confirmed"), F.lit(False)), F.lit("not_confirmed"))
        .when(F.col("_taken").isNotNull(), F.lit("taken")),
    ).drop("_taken")
    settled = base.filter(F.col("outcome").isNotNull()).select("seq", "username", "email", "outcome")
    pending = base.filter(F.col("outcome").isNull()).select("seq", "username", "email")
    accepted_parts = []
    rejected_parts = []
    if checkpoint:
        checkpoint_root(signups.sparkSession)
    while True:
        if checkpoint:
            pending = durable(pending)
        if pending.isEmpty():
            break
        by_user = pending.groupBy("username").agg(F.min("seq").alias("_u_first"))
        by_mail = pending.groupBy("email").agg(F.min("seq").alias("_m_first"))
        ranked = pending.join(by_user, "username").join(by_mail, "email")
        winners = ranked.filter((F.col("seq") == F.col("_u_first")) & (F.col("seq") == F.col("_m_first"))).select("seq", "username", "email")
        if checkpoint:
            winners = durable(winners)
        accepted_parts.append(winners)
        rest = pending.join(winners.select("seq"), "seq", "left_anti")
        lost = rest.join(winners.select(F.col("username").alias("_wu")), F.col("username") == F.col("_wu"), "left_semi").unionByName(
            rest.join(winners.select(F.col("email").alias("_we")), F.col("email") == F.col("_we"), "left_semi")
        ).distinct()
        rejected_parts.append(lost)
        pending = rest.join(lost.select("seq"), "seq", "left_anti")
    spark = signups.sparkSession
    empty = spark.createDataFrame([], "seq long, username string, email string")
    accepted = empty
    for part in accepted_parts:
        accepted = accepted.unionByName(part)
    rejected = empty
    for part in rejected_parts:
        rejected = rejected.unionByName(part)
    no_accounts = users.agg((F.count(F.lit(1)) == 0).alias("_empty"))
    first = accepted.agg(F.min("seq").alias("_first"))
    result = (
        settled.unionByName(accepted.withColumn("outcome", F.lit("accepted")))
        .unionByName(rejected.withColumn("outcome", F.lit("taken")))
        .crossJoin(no_accounts)
        .crossJoin(first)
    )
    return result.select(
        "seq",
        "username",
        "email",
        "outcome",
        ((F.col("outcome") == "accepted") & F.col("_empty") & (F.col("seq") == F.col("_first"))).alias("is_admin"),
    )


def lookup_usernames(log: DataFrame, users: DataFrame) -> DataFrame:
    """Login usernames looked up exactly in the account table (first account by id wins)."""
    probes = log.filter((F.col("action") == "login") & F.col("username").isNotNull()).select("username").distinct()
    first = users.groupBy("username").agg(F.min_by(F.struct("id", "full_name", "active", "role"), F.col("id")).alias("_hit"))
    return probes.join(first, "username", "left").select(
        "username",
        F.col("_hit").isNotNull().alias("found"),
        F.col("_hit.id").alias("user_id"),
        F.col("_hit.full_name").alias("full_name"),
        F.col("_hit.active").alias("active"),
        F.col("_hit.role").alias("role"),
    )


def resolve_identifiers(users: DataFrame) -> DataFrame:
    """Every username or email resolved to the lowest user id holding it.

    The two unique keys are unpivoted into one equi-joinable column, which
    avoids a disjunctive (nested-loop) join.
    """
    keyed = users.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.col("username").alias("identifier"), F.lit(0).alias("rank"), F.lit("username").alias("kind")),
                F.struct(F.col("email").alias("identifier"), F.lit(1).alias("rank"), F.lit("email").alias("kind")),
            )
        ).alias("k"),
    ).select("id", "k.*").filter(F.col("identifier").isNotNull())
    best = keyed.groupBy("identifier").agg(F.min_by(F.struct("id", "kind"), F.struct("id", "rank")).alias("b"))
    return best.select("identifier", F.col("b.id").alias("user_id"), F.col("b.kind").alias("matched_on"))


def security_state(log: DataFrame, users: DataFrame, redemptions: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(per-event lockout replay including valid reset redemptions, final state per user).

    The replay is materialized once, since both results read it.
    """
    redemptions = redemptions if redemptions is not None else reset_redemptions(log, users)
    redeemed = redemptions.filter(F.col("outcome") == "ok").select(
        "seq", F.col("username"), F.lit("reset").alias("action")
    )
    redeem_rows = log.filter(F.col("action") == "redeem").select("seq", "ts").join(redeemed, "seq").select(
        "seq", "ts", "action", "username", F.lit(None).cast("boolean").alias("password_ok")
    )
    replay = durable(lockout_replay(login_events(log).unionByName(redeem_rows), users))
    last = replay.filter(F.col("outcome").isin("ok", "failed", "locked", "cleared"))
    final = last.groupBy("username").agg(
        F.max_by(F.struct("failures", "locked_until"), F.col("seq")).alias("s"),
        F.count_if(F.col("outcome") == "ok").alias("logins_ok"),
    )
    state = users.select("id", "username", "failed_attempts", "locked_until").join(final, "username", "left").select(
        "id",
        "username",
        F.coalesce(F.col("s.failures"), F.coalesce(F.col("failed_attempts"), F.lit(0))).cast("int").alias("failures"),
        F.when(F.col("s").isNotNull(), F.col("s.locked_until")).otherwise(F.col("locked_until")).alias("locked_until"),
        F.coalesce(F.col("logins_ok"), F.lit(0)).cast("bigint").alias("logins_ok"),
    )
    return replay, state


def failed_login_runs(log: DataFrame) -> DataFrame:
    """Runs of failed logins per username, each at most 15 minutes after the one before.

    A run of five or more is an attack.  It is breached if a later login of that username succeeds within 15 minutes
    after the run's last failure.  Every step is a two-level scan, so a username under constant attack takes many tasks.
    """
    pause = LOCK_MINUTES * 60_000_000
    logins = log.filter((F.col("action") == "login") & F.col("username").isNotNull())
    failed = ~F.coalesce("password_ok", F.lit(False))
    rows = logins.select("username", "seq", (-F.col("seq")).alias("_back"), F.unix_micros("ts").alias("at"), failed.alias("failed"))
    width = range_width(logins, "seq")
    rows = running_min(rows, ["username"], "_back", F.when(~F.col("failed"), F.col("at")), "next_success", width)
    rows = carry_last(rows.filter("failed"), ["username"], "seq", F.col("at"), "before", width, inclusive=False)
    starts = F.coalesce(F.col("at") - F.col("before") > pause, F.lit(True))
    runs = running_sum(rows, ["username"], "seq", starts.cast("long"), "run", width).groupBy("username", "run").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("at", "seq").alias("first"),
        F.max_by("at", "seq").alias("last"),
        F.count("*").alias("failures"),
        F.min_by("next_success", "seq").alias("success"),
    )
    return runs.select(
        "first_seq",
        "username",
        F.timestamp_micros("first").alias("first_ts"),
        F.timestamp_micros("last").alias("last_ts"),
        "failures",
        (F.col("failures") >= MAX_FAILURES).alias("is_attack"),
        F.coalesce(F.col("success") <= F.col("last") + pause, F.lit(False)).alias("breached"),
    )
