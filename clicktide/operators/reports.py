"""Per-owner reports: link lists, top links, recent daily rows, totals, dashboards,
public profiles and keyset-paged click history.

Every report is computed for all owners at once; one owner is a filter.
Top-k lists use ``row_number() <= k`` windows, which Spark turns into a
WindowGroupLimit applied before the shuffle, so a hot owner contributes at
most k rows per input partition. Lists are collected only after that limit,
so no collected list exceeds k entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.params import page_limit, page_limit_value, parse_query_int
from clicktide.functions.text import initials, is_routable_slug
from clicktide.operators.ordinals import running_count

LINK_FIELDS = ["id", "title", "url", "position", "public", "click_count"]
DAILY_FIELDS = ["date", "total_clicks", "unique_visitors", "top_link_id", "top_link_clicks"]
HISTORY_FIELDS = [
    "id", "idempotency_key", "user_id", "link_id", "referrer", "user_agent", "ip_address",
    "country_code", "device_type", "browser_name", "event_time",
]


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows per group in ``order`` with their 1-based ``rank``.

    Spark limits each input partition to k rows per group before the shuffle
    (WindowGroupLimit) for k up to ``spark.sql.optimizer.windowGroupLimitThreshold``,
    which ``clicktide.session.configure`` raises to cover every k used here.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def list_links(links: DataFrame, only_public: bool = False, limit: int = 100, after_id: int = 0) -> DataFrame:
    """Each owner's links with id > after_id in display order (position, then id), first page."""
    rows = links.filter(F.col("id") > F.lit(after_id))
    if only_public:
        rows = rows.filter(F.col("public"))
    return top_per_group(rows, "user_id", [F.col("position"), F.col("id")], page_limit_value(limit))


def top_links(links: DataFrame, k: int = 5) -> DataFrame:
    """k links per owner by lifetime counter, then id; private and unclicked ones included."""
    return top_per_group(links, "user_id", [F.col("click_count").desc(), F.col("id")], k)


def recent_daily(daily: DataFrame, n: int = 14) -> DataFrame:
    """The n latest stored daily rows per owner (rows, not calendar days); NULL top link as 0."""
    latest = top_per_group(daily, "user_id", [F.col("date").desc()], n)
    return latest.withColumn("top_link_id", F.coalesce("top_link_id", F.lit(0).cast("long")))


def totals_per_owner(log: DataFrame) -> DataFrame:
    """Clicks and exact distinct visitor IPs per owner with events."""
    return log.groupBy("user_id").agg(
        F.count("*").alias("total_clicks"), F.count_distinct("ip_address").alias("unique_visitors")
    )


def owner_totals(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Clicks and exact distinct visitor IPs per account; 0 and 0 without events."""
    per_owner = totals_per_owner(log)
    return accounts.select(F.col("id").alias("user_id")).join(per_owner, "user_id", "left").select(
        "user_id",
        F.coalesce("total_clicks", F.lit(0)).alias("total_clicks"),
        F.coalesce("unique_visitors", F.lit(0)).alias("unique_visitors"),
    )


def history_page(log: DataFrame, after_id: int = 0, limit: int = 50) -> DataFrame:
    """First history page of every owner: events with id > after_id in id order."""
    rows = log.filter(F.col("id") > F.lit(after_id)).select(*HISTORY_FIELDS)
    return top_per_group(rows, "user_id", [F.col("id")], page_limit_value(limit))


def _ordered_list(ranked: DataFrame, group: str, order: str, fields: list[str], name: str) -> DataFrame:
    """Collect a ranked, already limited list per group, in ``order``."""
    entry = F.struct(F.col(order).alias("_o"), F.struct(*fields).alias("v"))
    return ranked.groupBy(group).agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["v"]).alias(name)
    )


def _or_empty(df: DataFrame, name: str) -> Column:
    return F.coalesce(F.col(name), F.array().cast(df.schema[name].dataType)).alias(name)


def owner_dashboards(accounts: DataFrame, links: DataFrame, log: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per account: profile, first 100 links, retained-log totals, top five links
    and the latest fourteen daily rows. Idle accounts get zeros and empty lists."""
    first_links = _ordered_list(list_links(links, limit=100), "user_id", "rank", LINK_FIELDS, "links")
    best = _ordered_list(top_links(links, 5), "user_id", "rank", LINK_FIELDS, "top_links")
    recent = _ordered_list(recent_daily(daily, 14), "user_id", "rank", DAILY_FIELDS, "daily")
    totals = totals_per_owner(log)
    people = accounts.select(F.col("id").alias("user_id"), "slug", "first_name", "last_name")
    joined = (
        people.join(totals, "user_id", "left")
        .join(first_links, "user_id", "left")
        .join(best, "user_id", "left")
        .join(recent, "user_id", "left")
    )
    return joined.select(
        "user_id", "slug", "first_name", "last_name",
        F.coalesce("total_clicks", F.lit(0)).alias("total_clicks"),
        F.coalesce("unique_visitors", F.lit(0)).alias("unique_visitors"),
        _or_empty(joined, "links"), _or_empty(joined, "top_links"), _or_empty(joined, "daily"),
    )


def public_profiles(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Every routable account with initials and up to 100 public links in display order."""
    shown = _ordered_list(list_links(links, only_public=True, limit=100), "user_id", "rank", LINK_FIELDS, "links")
    people = accounts.filter(is_routable_slug("slug")).select(
        F.col("id").alias("user_id"), "slug", "first_name", "last_name", "bio",
        initials("first_name", "last_name").alias("initials"),
    )
    joined = people.join(shown, "user_id", "left")
    return joined.select("user_id", "slug", "first_name", "last_name", "bio", "initials", _or_empty(joined, "links"))


def authorize_calls(calls: DataFrame, sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each history call with the caller's user_id (NULL when unauthorized) and parsed paging.

    A caller is the owner of the session named by the call, still valid at the
    call's time (``expires_at > at``), provided that owner is an account.
    """
    valid = sessions.join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(
        F.col("id").alias("session_id"), F.col("user_id").alias("caller"), "expires_at"
    )
    joined = calls.join(valid, (calls["session_id"] == valid["session_id"]) & (valid["expires_at"] > calls["at"]), "left")
    return joined.select(
        "seq",
        F.col("caller").alias("user_id"),
        page_limit(parse_query_int("limit_raw")).alias("page_size"),
        parse_query_int("after_raw").alias("after"),
    )


def page_events(pages: DataFrame, log: DataFrame, cols: list) -> DataFrame:
    """Join page rows (seq, ordinal, id) to the log's ``cols`` by id, which is unique and so evenly spread."""
    return log.select(*cols).join(pages, "id")


def history_pages(calls: DataFrame, log: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Page of each authorized call: the caller's events with id > after, ascending, at most page_size.

    Pairing every call with all of its owner's events would be quadratic for a
    hot owner. Instead events and calls get ordinals in the owner's id order
    from one skew-safe running count: an event's ordinal is its rank, a call's
    is E, the number of the owner's events with id <= after, and the call's page
    is the events ranked E+1 .. E+page_size. One explode turns every event into
    its (owner, ordinal) and every call into the page_size ordinals it wants; a
    window over (owner, ordinal) then hands each call row the event id at that
    ordinal. The ordinal pass runs once and nothing is collected per owner.
    Only calling owners' events take part; Spark chooses how to join them by the
    owners' size. Returns (seq, ordinal, id) rows of the pages.
    """
    authorized = calls.filter(F.col("user_id").isNotNull())
    events = log.select("user_id", "id").join(authorized.select("user_id").distinct(), "user_id", "left_semi")
    marks = events.select(
        "user_id", F.col("id").alias("pos"), F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("page_size"),
    ).unionByName(authorized.select("user_id", F.col("after").alias("pos"), F.lit(1).alias("kind"), "seq", "page_size"))
    counted = running_count(marks, "user_id", "pos", F.col("kind") == 0, tie="kind", block=block)
    wanted = F.when(
        F.col("kind") == 0,
        F.array(F.struct(F.col("ordinal").alias("at"), F.col("pos").alias("event_id"))),
    ).otherwise(
        F.transform(
            F.sequence(F.lit(1).cast("long"), F.col("page_size")),
            lambda j: F.struct((F.col("ordinal") + j).alias("at"), F.lit(None).cast("long").alias("event_id")),
        )
    )
    slots = counted.select("user_id", "kind", "seq", F.explode(wanted).alias("w")).select(
        "user_id", "kind", "seq", F.col("w.at").alias("ordinal"), F.col("w.event_id").alias("event_id")
    )
    at_slot = Window.partitionBy("user_id", "ordinal").orderBy("kind").rowsBetween(Window.unboundedPreceding, 0)
    matched = slots.withColumn("id", F.first("event_id", ignorenulls=True).over(at_slot))
    return matched.filter((F.col("kind") == 1) & F.col("id").isNotNull()).select("seq", "ordinal", "id")


def event_history(log: DataFrame, cursors: DataFrame, limit: int = 50) -> DataFrame:
    """Keyset page per cursor: for each (user_id, after_id) row, that owner's events with
    id > after_id in id order, at most ``limit`` (0 or less, or above 100, means 50),
    without ingested_at, with ``rank`` 1..limit. One cursor per owner."""
    calls = cursors.select(
        F.col("user_id").alias("seq"), "user_id", F.col("after_id").alias("after"),
        F.lit(page_limit_value(limit)).cast("long").alias("page_size"),
    )
    return page_events(history_pages(calls, log), log, HISTORY_FIELDS).select(
        *HISTORY_FIELDS, F.col("ordinal").alias("_o"), F.col("seq").alias("_owner")
    ).withColumn(
        "rank", F.row_number().over(Window.partitionBy("_owner").orderBy("_o"))
    ).drop("_o", "_owner")


def api_history_pages(calls: DataFrame, log: DataFrame) -> DataFrame:
    """One row per call: status, caller, the page's event ids and next_after."""
    pages = history_pages(calls, log)
    ids = pages.groupBy("seq").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "id"))), lambda e: e["id"]).alias("event_ids")
    )
    joined = calls.join(ids, "seq", "left")
    ok = F.col("user_id").isNotNull()
    event_ids = F.coalesce("event_ids", F.array().cast("array<bigint>"))
    return joined.select(
        "seq",
        F.when(ok, F.lit("ok")).otherwise(F.lit("unauthorized")).alias("status"),
        "user_id",
        F.when(ok, event_ids).alias("event_ids"),
        F.when(ok, F.coalesce(F.try_element_at(event_ids, F.lit(-1)), F.lit(0).cast("long"))).alias("next_after"),
    )


def rfc3339_utc(ts: Column) -> Column:
    """RFC 3339 in UTC with 'Z'; fractional seconds without trailing zeros, none when whole."""
    micros = F.unix_micros(ts) - F.unix_seconds(ts) * 1_000_000
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        F.lit("Z"),
    )


# Field names of a history event in the API's JSON documents.
JSON_FIELDS = [
    ("ID", "id"), ("IdempotencyKey", "idempotency_key"), ("UserID", "user_id"), ("LinkID", "link_id"),
    ("Referrer", "referrer"), ("UserAgent", "user_agent"), ("IPAddress", "ip_address"),
    ("CountryCode", "country_code"), ("DeviceType", "device_type"), ("BrowserName", "browser_name"),
]


def history_json(calls: DataFrame, log: DataFrame) -> DataFrame:
    """The API document of every authorized call: {"events": [...] or null, "next_after": n}."""
    authorized = calls.filter(F.col("user_id").isNotNull())
    payload = log.select(
        "id", F.struct(*[F.col(c).alias(k) for k, c in JSON_FIELDS], rfc3339_utc(F.col("event_time")).alias("EventTime")).alias("doc")
    )
    docs = page_events(history_pages(calls, log), payload, ["id", "doc"]).groupBy("seq").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "doc"))), lambda e: e["doc"]).alias("events"),
        F.max_by("id", "ordinal").alias("last_id"),
    )
    joined = authorized.select("seq").join(docs, "seq", "left")
    body = F.to_json(
        F.struct(F.col("events").alias("events"), F.coalesce("last_id", F.lit(0).cast("long")).alias("next_after")),
        {"ignoreNullFields": "false"},
    )
    return joined.select("seq", body.alias("body"))
