"""Click ingestion: admit requests, enrich them, deduplicate by key, count outcomes.

Request flow: raw requests -> admit (public link) -> enrich -> first arrival
per idempotency key -> drop keys already in the log -> new events.

Scale notes:
* The links side of the admission join is a dimension; Catalyst broadcasts it
  when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
  sort-merge joins otherwise, with AQE splitting a hot link's partition.
* The first arrival per key is ``row_number() == 1``, which Spark turns into a
  WindowGroupLimit applied in every input partition before the shuffle; the
  per-key report with ``copies`` is an aggregation (``min`` of a struct led by
  ``request_id``). Either way a key carrying a third of all requests is reduced
  map-side instead of landing whole in one task.
* Repeated deliveries of a request id are identical rows; aggregations count
  ``distinct request_id`` instead of de-duplicating the raw table first, which
  would shuffle every full request row once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.request_fields import (
    browser_name,
    client_ip,
    country_code,
    derived_key,
    device_type,
    idempotency_key,
    parse_int64,
    text,
)
from clicktide.schemas import CLICK_LOG_LIMITS

EVENT_COLUMNS = [
    "idempotency_key", "user_id", "link_id", "referrer", "user_agent", "ip_address",
    "country_code", "device_type", "browser_name", "event_time",
]
# Optional column of a link table: the time from which a link takes clicks.
LIVE_FROM = "live_from"
LOG_COLUMNS = ["id"] + EVENT_COLUMNS + ["ingested_at"]


def public_links(links: DataFrame) -> DataFrame:
    """Public links as (link_id, owner user_id), with ``live_from`` if the link table has it."""
    times = [c for c in links.columns if c == LIVE_FROM]
    return links.filter(F.col("public")).select(F.col("id").alias("link_id"), "user_id", *times)


def admit_requests(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Requests whose path id parses as int64 and names a public link, with ``link_id``
    and the owner ``user_id`` attached. Repeated deliveries stay repeated.

    A link table with a ``live_from`` time admits only requests made at or after it, so
    the outcome is the same whether a link is known before its first request or not."""
    parsed = requests.withColumn("link_id", parse_int64("link_id_raw"))
    admitted = parsed.join(public_links(links), "link_id", "inner")
    if LIVE_FROM in links.columns:
        admitted = admitted.filter(F.col("request_time") >= F.col(LIVE_FROM)).drop(LIVE_FROM)
    return admitted


def enrich_requests(admitted: DataFrame) -> DataFrame:
    """Stored click fields of each admitted request (one output row per input row)."""
    with_ip = admitted.select(
        "request_id",
        "user_id",
        "link_id",
        "idempotency_header",
        text("referrer").alias("referrer"),
        text("user_agent").alias("user_agent"),
        client_ip("forwarded_for", "remote_addr").alias("ip_address"),
        country_code("country_header").alias("country_code"),
        device_type("user_agent").alias("device_type"),
        browser_name("user_agent").alias("browser_name"),
        F.col("request_time").alias("event_time"),
    )
    key = idempotency_key(
        "idempotency_header",
        derived_key("link_id", F.col("ip_address"), F.col("user_agent"), F.col("referrer"), "event_time"),
    )
    return with_ip.select("request_id", key.alias("idempotency_key"), *EVENT_COLUMNS[1:])


def enriched_requests(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Admitted requests with their stored click fields."""
    return enrich_requests(admit_requests(requests, links))


def first_arrival_per_key(enriched: DataFrame) -> DataFrame:
    """One row per idempotency key: the smallest request id with its whole payload, and
    ``copies``, the number of distinct request ids that share the key."""
    payload = ["request_id"] + EVENT_COLUMNS[1:]
    return (
        enriched.groupBy("idempotency_key")
        .agg(
            F.min(F.struct(*payload)).alias("first"),
            F.count_distinct("request_id").alias("copies"),
        )
        .select("idempotency_key", "first.*", "copies")
    )


def first_arrivals(enriched: DataFrame) -> DataFrame:
    """The earliest request (smallest id) of every idempotency key, with its payload.

    ``row_number() == 1`` per key becomes a WindowGroupLimit that keeps one row
    per key in every input partition before the shuffle, so a key repeated by a
    third of all requests sends one row per partition, not its whole group, and
    sorting beats aggregating struct payloads.
    """
    first = Window.partitionBy("idempotency_key").orderBy("request_id")
    return enriched.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1).drop("_rank")


def logged_keys(log: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Keys of the batch that the log already holds.

    The semi-join keeps the log side a pure key scan; when the batch is small
    (a stream's micro-batch) AQE broadcasts it and the log is not shuffled.
    """
    return log.select("idempotency_key").join(batch_keys, "idempotency_key", "left_semi")


def new_events(enriched: DataFrame, log: DataFrame, probe_with_batch_keys: bool = False) -> DataFrame:
    """Events to append: first arrival per key, for keys found in no log row.

    ``id`` is the request id; ``ingested_at`` is the time of writing.
    A whole table of requests is anti-joined with the log's keys directly (AQE
    broadcasts the log side when it is small, else both sides shuffle once; a
    bucketed ``KeyIndex`` as ``log`` removes the log side's shuffle). A small
    micro-batch may instead probe the log with its own keys
    (``probe_with_batch_keys``): the batch is computed twice, but the large log
    is only scanned, never shuffled.
    """
    firsts = first_arrivals(enriched)
    if probe_with_batch_keys:
        seen = logged_keys(log, firsts.select("idempotency_key"))
    else:
        seen = log.select("idempotency_key")
    fresh = firsts.join(seen, "idempotency_key", "left_anti")
    return fresh.select(
        F.col("request_id").alias("id"), *EVENT_COLUMNS, F.current_timestamp().alias("ingested_at")
    )


def outcomes_by(enriched: DataFrame, log: DataFrame, by) -> DataFrame:
    """Admitted and ingested request counts per value of ``by`` in one pass over the requests.

    Requests are grouped by (key, ``by``): each group knows its distinct requests
    and its smallest request id. A window over each key's groups (one row per
    hour or link, not per request) finds the key's first request; that request
    is ingested when the key is in no log row. Nothing re-reads the requests.
    """
    per = enriched.groupBy("idempotency_key", by.alias("by")).agg(
        F.count_distinct("request_id").alias("n"), F.min("request_id").alias("first_here")
    )
    first = F.min("first_here").over(Window.partitionBy("idempotency_key"))
    logged = log.select("idempotency_key").withColumn("_logged", F.lit(True))
    marked = per.withColumn("_first", first).join(logged, "idempotency_key", "left")
    took = (F.col("first_here") == F.col("_first")) & F.col("_logged").isNull()
    return marked.groupBy("by").agg(F.sum("n").alias("admitted"), F.count_if(took).alias("ingested"))


def ingest_outcome_counts(enriched: DataFrame, log: DataFrame) -> DataFrame:
    """Per UTC hour of request time: admitted requests split into ingested and deduplicated."""
    per = outcomes_by(enriched, log, F.date_trunc("hour", "event_time"))
    return per.select(
        F.col("by").alias("hour"), "ingested", (F.col("admitted") - F.col("ingested")).alias("deduplicated")
    )


def link_duplicate_rates(enriched: DataFrame, log: DataFrame) -> DataFrame:
    """Per link: admitted requests, those deduplicated and their share."""
    per = outcomes_by(enriched, log, F.col("link_id"))
    dup = F.col("admitted") - F.col("ingested")
    return per.select(F.col("by").alias("link_id"), "admitted", dup.alias("deduplicated"), (dup / F.col("admitted")).alias("rate"))


def counters_after_batch(links: DataFrame, enriched: DataFrame, log: DataFrame) -> DataFrame:
    """Every link with its lifetime counter plus the batch's new events (one pass over requests)."""
    added = outcomes_by(enriched, log, F.col("link_id")).select(F.col("by").alias("link_id"), F.col("ingested").alias("added"))
    return add_to_counters(links, added)


def add_to_counters(links: DataFrame, added: DataFrame) -> DataFrame:
    """Links with ``added`` (link_id, added) counts on top of their stored counters."""
    joined = links.join(added, links["id"] == added["link_id"], "left")
    return joined.select(
        *[
            (F.col("click_count") + F.coalesce("added", F.lit(0))).alias("click_count")
            if c == "click_count"
            else links[c]
            for c in links.columns
        ]
    )


def ingest_outcomes(enriched: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per UTC hour of request time: admitted requests split into ingested and deduplicated."""
    admitted = enriched.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count_distinct("request_id").alias("admitted")
    )
    ingested = fresh.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count("*").alias("ingested")
    )
    return admitted.join(ingested, "hour", "left").select(
        "hour",
        F.coalesce("ingested", F.lit(0)).alias("ingested"),
        (F.col("admitted") - F.coalesce("ingested", F.lit(0))).alias("deduplicated"),
    )


def advance_link_counters(links: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every link with its lifetime counter plus its new events; other columns unchanged."""
    return add_to_counters(links, fresh.groupBy("link_id").agg(F.count("*").alias("added")))


def rejection_reasons(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Each request with ``reason``: malformed, unknown, private, or NULL when admitted."""
    parsed = requests.withColumn("link_id", parse_int64("link_id_raw"))
    flags = links.select(F.col("id").alias("link_id"), F.col("public").alias("link_public"))
    joined = parsed.join(flags, "link_id", "left")
    reason = (
        F.when(F.col("link_id").isNull(), F.lit("malformed"))
        .when(F.col("link_public").isNull(), F.lit("unknown"))
        .when(~F.col("link_public"), F.lit("private"))
    )
    return joined.withColumn("reason", reason)


def rejected_requests_daily(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Turned-away requests per UTC day and reason, each request id once."""
    rejected = rejection_reasons(requests, links).filter(F.col("reason").isNotNull())
    return rejected.groupBy(F.to_date("request_time").alias("day"), "reason").agg(
        F.count_distinct("request_id").alias("requests")
    )


def client_key_reuse(admitted: DataFrame) -> DataFrame:
    """Client keys sent for two or more links (global dedup keeps only the first)."""
    keyed = admitted.filter(text("idempotency_header") != "")
    return (
        keyed.groupBy(F.col("idempotency_header").alias("idempotency_key"))
        .agg(
            F.count_distinct("link_id").alias("links"),
            F.count_distinct("request_id").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
        .filter(F.col("links") >= 2)
    )


# Checks on raw requests, in the order they are reported.
REQUEST_CHECKS = [
    ("bad_link_id", lambda: parse_int64("link_id_raw").isNull()),
    ("key_too_long", lambda: F.length(text("idempotency_header")) > CLICK_LOG_LIMITS["idempotency_key"]),
    ("user_agent_too_long", lambda: F.length(text("user_agent")) > CLICK_LOG_LIMITS["user_agent"]),
    ("referrer_too_long", lambda: F.length(text("referrer")) > CLICK_LOG_LIMITS["referrer"]),
    ("country_too_long", lambda: F.length(text("country_header")) > CLICK_LOG_LIMITS["country_code"]),
]


def reject_reason() -> Column:
    """The first check a request fails, or NULL when it fits the stored log."""
    reason = F.lit(None).cast("string")
    for name, check in reversed(REQUEST_CHECKS):
        reason = F.when(check(), F.lit(name)).otherwise(reason)
    return reason.alias("reject_reason")


def conform_requests(requests: DataFrame) -> DataFrame:
    """Requests (one per request id) with NULL strings as '' and their ``reject_reason``."""
    cleaned = [
        text(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in requests.schema.fields
    ]
    return requests.dropDuplicates(["request_id"]).select(*cleaned, reject_reason())


def split_conformed(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of ``conform_requests``."""
    return (
        conformed.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
        conformed.filter(F.col("reject_reason").isNotNull()),
    )


def log_violations(log: DataFrame) -> DataFrame:
    """One row per (id, column, rule) a stored click-log row breaks: null, too_long, empty."""
    checks = []
    broken = F.lit(False)
    for c in log.columns:
        if c in ("event_date",):
            continue
        bad = F.col(c).isNull()
        rule = F.when(F.col(c).isNull(), F.lit("null"))
        if c in CLICK_LOG_LIMITS:
            bad = bad | (F.length(c) > CLICK_LOG_LIMITS[c])
            rule = rule.when(F.length(c) > CLICK_LOG_LIMITS[c], F.lit("too_long"))
        if c == "idempotency_key":
            bad = bad | (F.col(c) == "")
            rule = rule.when(F.col(c) == "", F.lit("empty"))
        broken = broken | bad
        checks.append(F.struct(F.lit(c).alias("column_name"), rule.alias("rule")))
    found = F.filter(F.array(*checks), lambda s: s["rule"].isNotNull())
    # Clean rows (nearly all) stop at one predicate; only broken rows build the check list.
    return (
        log.filter(broken)
        .select("id", F.explode(found).alias("v"))
        .select("id", "v.column_name", "v.rule")
    )
