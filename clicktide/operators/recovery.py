"""Repair and upkeep of the rollup tables and the log: upserts, rebuilds,
retention, snapshot backlog, counter reconciliation, drift and run audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAILY_KEYS = ["user_id", "date"]
DAILY_MEASURES = ["total_clicks", "unique_visitors", "top_link_id", "top_link_clicks"]
RETENTION_DAYS = 90


def upsert(stored: DataFrame, fresh: DataFrame, keys: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Merge: fresh rows replace stored rows of the same key; other stored rows stay as
    they are. Columns in ``keep`` keep their stored value on keys that already exist."""
    cols = stored.columns
    untouched = stored.join(fresh.select(*keys), keys, "left_anti")
    incoming = fresh.select(*cols)
    if keep:
        prior = stored.select(*keys, *[F.col(c).alias(f"_prior_{c}") for c in keep])
        incoming = incoming.join(prior, keys, "left").select(
            *[F.coalesce(f"_prior_{c}", c).alias(c) if c in keep else F.col(c) for c in cols]
        )
    return untouched.unionByName(incoming)


def in_dates(col: str, start: str, end: str):
    """Dates from start to end inclusive."""
    return F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def log_for_dates(log: DataFrame, start: str, end: str) -> DataFrame:
    """Events whose UTC date lies in [start, end], as a range on event_time so the scan can skip files."""
    lo = F.lit(f"{start} 00:00:00+00:00").cast("timestamp")
    hi = F.lit(f"{(dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()} 00:00:00+00:00").cast("timestamp")
    cond = (F.col("event_time") >= lo) & (F.col("event_time") < hi)
    if "event_date" in log.columns:
        cond = cond & in_dates("event_date", start, end)
    return log.filter(cond)


def rebuild_range(stored: DataFrame, fresh: DataFrame, date_col: str, start: str, end: str) -> DataFrame:
    """Inside [start, end] exactly the fresh rows; outside it the stored rows unchanged."""
    outside = stored.filter(~in_dates(date_col, start, end) | F.col(date_col).isNull())
    return outside.unionByName(fresh.filter(in_dates(date_col, start, end)).select(*stored.columns))


def retention_cutoff(as_of: str, days: int = RETENTION_DAYS) -> str:
    """``as_of`` minus ``days``, as a UTC timestamp text."""
    t = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)
    return t.isoformat(sep=" ")


def retained(log: DataFrame, as_of: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Events at or after as_of minus ``days`` (UTC); an event exactly at the cutoff stays."""
    return log.filter(F.col("event_time") >= F.lit(retention_cutoff(as_of, days) + "+00:00").cast("timestamp"))


def expired(log: DataFrame, as_of: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Events strictly older than the retention cutoff."""
    return log.filter(F.col("event_time") < F.lit(retention_cutoff(as_of, days) + "+00:00").cast("timestamp"))


def run_audit(
    stored: DataFrame, fresh: DataFrame, start: str, end: str, worker: str = "daily_aggregator",
    date_col: str = "date", keys: list[str] = DAILY_KEYS,
) -> DataFrame:
    """One audit row per daily run in [start, end]: fresh rows inserted (key not stored)
    or updated (key stored), each counted once; a day without events gives zeros."""
    spark = fresh.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("run_date")
    )
    stored_keys = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
    flagged = fresh.filter(in_dates(date_col, start, end)).select(*keys).join(stored_keys, keys, "left")
    per_day = flagged.groupBy(F.col(date_col).alias("run_date")).agg(
        F.count_if(F.col("_stored").isNull()).alias("rows_inserted"),
        F.count_if(F.col("_stored")).alias("rows_updated"),
    )
    joined = days.join(per_day, "run_date", "left")
    ins = F.coalesce("rows_inserted", F.lit(0)).cast("long")
    upd = F.coalesce("rows_updated", F.lit(0)).cast("long")
    return joined.select(
        F.lit(worker).alias("worker_name"),
        "run_date",
        F.lit("succeeded").alias("status"),
        ins.alias("rows_inserted"),
        upd.alias("rows_updated"),
        (ins + upd).alias("rows_processed"),
        F.current_timestamp().alias("started_at"),
        F.current_timestamp().alias("finished_at"),
        F.lit("").alias("error"),
    )


def snapshot_backlog(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Events no snapshot covers: no snapshot for the owner-day, or id above its watermark."""
    marks = snapshots.select(
        "user_id", "snapshot_date", F.col("source_event_max_id").alias("_mark"), F.lit(True).alias("_has")
    )
    events = log.select("id", "user_id", F.to_date("event_time").alias("snapshot_date"))
    joined = events.join(marks, ["user_id", "snapshot_date"], "left")
    return joined.filter(F.col("_has").isNull() | (F.col("id") > F.col("_mark"))).select(
        "id", "user_id", "snapshot_date", F.coalesce("_has", F.lit(False)).alias("has_snapshot")
    )


def reconcile_counters(links: DataFrame, log: DataFrame) -> DataFrame:
    """Stored lifetime counter against logged clicks for every link in either table."""
    logged = log.groupBy("link_id").agg(F.count("*").alias("logged_clicks"))
    stored = links.select(F.col("id").alias("link_id"), "click_count")
    joined = stored.join(logged, "link_id", "full")
    n = F.coalesce("logged_clicks", F.lit(0)).cast("long")
    return joined.select("link_id", "click_count", n.alias("logged_clicks"), (F.col("click_count") - n).alias("drift"))


def reconcile_batches(links: DataFrame, log: DataFrame, fresh: DataFrame, first_id: Column, batch_ids: int) -> DataFrame:
    """Each link's counter against its logged clicks, before and after every ingestion batch.

    ``fresh`` holds the new events of all batches; batch n takes the ``batch_ids``
    request ids from ``first_id`` + (n - 1) * ``batch_ids`` on. Batch 0 is the stored
    state of every link; later batches list the links that got new events. Both
    totals advance by the same events, so a link's drift must stay what it was.
    """
    logged = log.groupBy("link_id").agg(F.count("*").alias("logged"))
    before = links.select(F.col("id").alias("link_id"), "click_count").join(logged, "link_id", "left").select(
        "link_id", F.lit(0).cast("long").alias("batch"), F.lit(0).cast("long").alias("new_events"),
        F.col("click_count").alias("counted"), F.coalesce("logged", F.lit(0).cast("long")).alias("logged"),
    )
    offset = F.col("id") - first_id
    number = ((offset - F.pmod(offset, F.lit(batch_ids))) / batch_ids).cast("long") + 1
    added = fresh.groupBy("link_id", number.alias("batch")).agg(F.count("*").alias("new_events"))
    steps = before.unionByName(added.withColumn("counted", F.col("new_events")).withColumn("logged", F.col("new_events")))
    so_far = Window.partitionBy("link_id").orderBy("batch")
    return steps.select(
        "batch", "link_id", "new_events", F.sum("counted").over(so_far).alias("counter"), F.sum("logged").over(so_far).alias("logged")
    ).withColumn("drift", F.col("counter") - F.col("logged"))


def daily_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Owner-days where the stored daily rollup and a fresh one disagree or one side is missing."""
    s = stored.select(*DAILY_KEYS, *[F.col(c).alias(f"s_{c}") for c in DAILY_MEASURES], F.lit(True).alias("_s"))
    f = fresh.select(*DAILY_KEYS, *[F.col(c).alias(f"f_{c}") for c in DAILY_MEASURES], F.lit(True).alias("_f"))
    joined = s.join(f, DAILY_KEYS, "full")
    same = F.lit(True)
    for c in DAILY_MEASURES:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
    status = (
        F.when(F.col("_s").isNull(), F.lit("missing_stored"))
        .when(F.col("_f").isNull(), F.lit("missing_fresh"))
        .when(~same, F.lit("different"))
    )
    return joined.select(
        *DAILY_KEYS,
        status.alias("status"),
        F.col("s_total_clicks").alias("stored_total_clicks"),
        F.col("f_total_clicks").alias("fresh_total_clicks"),
        F.col("s_top_link_id").alias("stored_top_link_id"),
        F.col("f_top_link_id").alias("fresh_top_link_id"),
    ).filter(F.col("status").isNotNull())
