"""Account and session upkeep: sign-ups, profile edits, logins, logouts, sessions.

Form rows arrive in ``seq`` order; each job applies them in bulk with joins
and aggregations instead of one statement per form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.request_fields import text
from clicktide.functions.text import slugify
from clicktide.session import shared_dir

DEFAULT_PROFILE_COLOR = "#56738c"
SESSION_LIFETIME_HOURS = 30 * 24
SIGNUP_KEYS = ("email_key", "username", "slug")


def signups(forms: DataFrame) -> DataFrame:
    """Sign-up forms with NULL strings as '', the derived slug and the lower-cased email."""
    return forms.filter(F.col("kind") == "signup").select(
        "seq",
        "user_id",
        "at",
        text("email").alias("email"),
        text("username").alias("username"),
        text("first_name").alias("first_name"),
        text("last_name").alias("last_name"),
        slugify("username").alias("slug"),
        F.lower(text("email")).alias("email_key"),
    )


def _taken_by_accounts(accounts: DataFrame) -> dict[str, DataFrame]:
    return {
        "email_key": accounts.select(F.lower("email").alias("email_key")).distinct(),
        "username": accounts.select("username").distinct(),
        "slug": accounts.select("slug").distinct(),
    }


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def accept_signups(forms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sign-ups accepted in seq order: non-empty slug and an email (any case), username
    and slug held by no account and no earlier accepted sign-up. A rejected sign-up
    blocks nothing.

    Sequential acceptance is resolved in rounds: a pending sign-up that has the
    smallest seq on each of its three keys is certainly accepted; every other
    pending sign-up sharing a key with it is certainly rejected. Both are removed
    and the round repeats on the rest, so the number of rounds is the length of
    the longest chain of conflicting forms, not the number of forms. Each round's
    input is checkpointed to cut the lineage.
    """
    shared_dir(forms.sparkSession)
    rows = signups(forms)
    pending = rows.filter(F.col("slug") != "")
    for key, taken in _taken_by_accounts(accounts).items():
        pending = pending.join(taken, key, "left_anti")
    pending = _checkpoint(pending)
    accepted = []
    while not pending.isEmpty():
        firsts = {key: pending.groupBy(key).agg(F.min("seq").alias(f"first_{key}")) for key in SIGNUP_KEYS}
        winners = pending
        for key in SIGNUP_KEYS:
            winners = winners.join(firsts[key], key)
        winners = winners.filter(
            (F.col("seq") == F.col("first_email_key"))
            & (F.col("seq") == F.col("first_username"))
            & (F.col("seq") == F.col("first_slug"))
        ).select(*rows.columns)
        winners = _checkpoint(winners)
        accepted.append(winners)
        rest = pending
        for key in SIGNUP_KEYS:
            rest = rest.join(winners.select(key), key, "left_anti")
        pending = _checkpoint(rest.select(*rows.columns))
    if not accepted:
        return rows.limit(0)
    out = accepted[0]
    for more in accepted[1:]:
        out = out.unionByName(more)
    return out


def registered_accounts(accepted: DataFrame) -> DataFrame:
    """Account rows of accepted sign-ups."""
    return accepted.select(
        F.col("user_id").alias("id"), "email", "username", "slug", "first_name", "last_name",
        F.lit("").alias("bio"), F.lit(DEFAULT_PROFILE_COLOR).alias("profile_color"),
        F.col("at").alias("created_at"), F.col("at").alias("updated_at"),
    )


def signup_rejections(forms: DataFrame, accounts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each rejected sign-up with the first rule it breaks: empty_slug, email_taken,
    username_taken, slug_taken (taken by an account or an earlier accepted sign-up)."""
    rows = signups(forms)
    flagged = rows
    for key, taken in _taken_by_accounts(accounts).items():
        by_account = taken.withColumn(f"acct_{key}", F.lit(True))
        by_signup = accepted.select(key, F.col("seq").alias(f"won_{key}"))
        flagged = flagged.join(by_account, key, "left").join(by_signup, key, "left")
    def taken(key):
        return F.coalesce(F.col(f"acct_{key}"), F.lit(False)) | F.coalesce(F.col(f"won_{key}") < F.col("seq"), F.lit(False))
    reason = (
        F.when(F.col("slug") == "", F.lit("empty_slug"))
        .when(taken("email_key"), F.lit("email_taken"))
        .when(taken("username"), F.lit("username_taken"))
        .when(taken("slug"), F.lit("slug_taken"))
    )
    return flagged.select("seq", reason.alias("reason")).filter(F.col("reason").isNotNull())


def apply_profile_edits(accounts: DataFrame, forms: DataFrame) -> DataFrame:
    """The latest edit (highest seq) per account replaces names and bio, even with '',
    and sets updated_at; edits of unknown ids do nothing."""
    edits = forms.filter(F.col("kind") == "profile").groupBy("user_id").agg(
        F.max(
            F.struct(
                "seq", text("first_name").alias("first_name"), text("last_name").alias("last_name"),
                text("bio").alias("bio"), F.col("at"),
            )
        ).alias("e")
    )
    joined = accounts.join(edits, accounts["id"] == edits["user_id"], "left")
    edited = F.col("e").isNotNull()
    replaced = {
        "first_name": F.col("e.first_name"), "last_name": F.col("e.last_name"),
        "bio": F.col("e.bio"), "updated_at": F.col("e.at"),
    }
    return joined.select(
        *[
            F.when(edited, replaced[c]).otherwise(accounts[c]).alias(c) if c in replaced else accounts[c]
            for c in accounts.columns
        ]
    )


def logins(auth: DataFrame) -> DataFrame:
    """Login form posts."""
    return auth.filter(F.col("kind") == "login")


def logouts(auth: DataFrame) -> DataFrame:
    """Logout form posts."""
    return auth.filter(F.col("kind") == "logout")


def match_logins(auth: DataFrame, accounts: DataFrame) -> DataFrame:
    """(login, account) pairs with equal lower-cased emails; no trimming, '' matches nothing."""
    posts = logins(auth).filter(text("email") != "").withColumn("email_key", F.lower("email"))
    people = accounts.select(F.col("id").alias("user_id"), F.lower("email").alias("email_key"))
    return posts.join(people, "email_key")


def open_sessions(auth: DataFrame, accounts: DataFrame) -> DataFrame:
    """One session per matched login, expiring 30 x 24 hours after it."""
    matched = match_logins(auth, accounts)
    one = matched.groupBy("seq", "session_id", "at", "ip_address", "user_agent").agg(F.min("user_id").alias("user_id"))
    return one.select(
        F.col("session_id").alias("id"),
        "user_id",
        "ip_address",
        "user_agent",
        (F.col("at") + F.expr(f"INTERVAL {SESSION_LIFETIME_HOURS} HOURS")).alias("expires_at"),
        F.col("at").alias("created_at"),
    )


def revoke_sessions(sessions: DataFrame, auth: DataFrame) -> DataFrame:
    """Sessions not named by any logout (exact id); expiry plays no part."""
    gone = logouts(auth).select(F.col("session_id").alias("id"))
    return sessions.join(gone, "id", "left_anti")


def valid_sessions(sessions: DataFrame, as_of) -> DataFrame:
    """Sessions still valid at ``as_of`` (expiry strictly later)."""
    return sessions.filter(F.col("expires_at") > F.lit(as_of).cast("timestamp"))


def resolve_sessions(sessions: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Sessions valid at ``as_of`` (strictly later expiry) with their account."""
    people = accounts.select(F.col("id").alias("user_id"), "email", "slug", "first_name", "last_name")
    return valid_sessions(sessions, as_of).join(people, "user_id").select(
        F.col("id").alias("session_id"), "user_id", "email", "slug", "first_name", "last_name"
    )


def active_sessions_per_account(accounts: DataFrame, sessions: DataFrame, auth: DataFrame, as_of) -> DataFrame:
    """Per account: unexpired, not logged-out sessions at ``as_of`` and the latest creation time."""
    live = valid_sessions(revoke_sessions(sessions, auth), as_of)
    per = live.groupBy("user_id").agg(
        F.count("*").alias("active_sessions"), F.max("created_at").alias("last_created_at")
    )
    return accounts.select(F.col("id").alias("user_id")).join(per, "user_id", "left").select(
        "user_id", F.coalesce("active_sessions", F.lit(0)).alias("active_sessions"), "last_created_at"
    )


def email_case_collisions(accounts: DataFrame) -> DataFrame:
    """Groups of two or more accounts whose emails are equal ignoring case."""
    return (
        accounts.groupBy(F.lower("email").alias("email_lower"))
        .agg(F.sort_array(F.collect_list("id")).alias("accounts"), F.count("*").alias("n"))
        .filter(F.col("n") >= 2)
    )


def idle_accounts(accounts: DataFrame, links: DataFrame, log: DataFrame) -> DataFrame:
    """Accounts owning no link and no logged click."""
    with_links = links.select(F.col("user_id").alias("id")).distinct()
    with_clicks = log.select(F.col("user_id").alias("id")).distinct()
    return (
        accounts.join(with_links, "id", "left_anti")
        .join(with_clicks, "id", "left_anti")
        .select("id", "slug", "created_at")
    )


def session_activity_daily(auth: DataFrame, accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per UTC day of the form posts: logins, sessions they opened (email matched an
    account), logouts, and logouts that named a stored session."""
    opened = match_logins(auth, accounts).select("seq").distinct().withColumn("_opened", F.lit(True))
    known = sessions.select(F.col("id").alias("session_id")).distinct().withColumn("_known", F.lit(True))
    rows = auth.join(opened, "seq", "left").join(known, "session_id", "left")
    is_login, is_logout = F.col("kind") == "login", F.col("kind") == "logout"
    return rows.groupBy(F.to_date("at").alias("day")).agg(
        F.count_if(is_login).alias("logins"),
        F.count_if(is_login & F.col("_opened").isNotNull()).alias("sessions_opened"),
        F.count_if(is_logout).alias("logouts"),
        F.count_if(is_logout & F.col("_known").isNotNull()).alias("sessions_revoked"),
    )


def signup_funnel_daily(forms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per UTC day of the forms: sign-ups, accepted ones and rejections by first broken rule."""
    accepted = accept_signups(forms, accounts)
    reasons = signup_rejections(forms, accounts, accepted)
    rows = signups(forms).select("seq", F.to_date("at").alias("day")).join(reasons, "seq", "left")
    reason = F.col("reason")
    return rows.groupBy("day").agg(
        F.count("*").alias("signups"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason == "empty_slug").alias("empty_slug"),
        F.count_if(reason == "email_taken").alias("email_taken"),
        F.count_if(reason == "username_taken").alias("username_taken"),
        F.count_if(reason == "slug_taken").alias("slug_taken"),
    )
