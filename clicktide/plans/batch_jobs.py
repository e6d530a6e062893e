"""Jobs that persist their results: the service's write paths as batch Spark jobs.

* ``ingest_requests``: append new click events and per-link counter deltas;
  keyed by a batch id, so a replayed batch replaces its own output.
* ``run_daily_rollup`` / ``run_hourly_rollup``: recompute a day or hour from
  the log, upsert it into the rollup tables, append an audit row (a failed run
  appends a ``failed`` row with its error), and for the daily run apply retention.
* ``upsert_daily``, ``rebuild_daily_range``, ``sweep_retention``: partition-scoped
  rewrites of the daily table and the log.
* account, session, link, metrics and history-document writers.

Stored rollup tables are date-partitioned folders (``date``, ``snapshot_date``,
``hour_date``); the log is partitioned by ``event_date`` and ``batch_id``. Jobs
that maintain those tables replace only the date or batch partitions they
recompute. Jobs that produce a whole new table or report write it to a new
folder named by the caller and fail if that folder exists, so no earlier
output is ever removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators import accounts as account_ops
from clicktide.operators import ingest as ingest_ops
from clicktide.operators import links as link_ops
from clicktide.operators import metrics as metric_ops
from clicktide.operators import recovery, rollups
from clicktide.operators import reports as report_ops
from clicktide.plans.common import Tables
from clicktide.schemas import (
    ACCOUNTS,
    CLICK_LOG,
    DAY_SNAPSHOTS,
    LINK_CATALOG,
    LOGIN_SESSIONS,
    OWNER_DAILY_STATS,
    WORKER_RUNS,
)
from clicktide.sources import sinks
from clicktide.sources.key_index import KeyIndex
from clicktide.streaming.ingest import EVENT_SCHEMA, ClickIngestStream
from clicktide.streaming.rollups import HOURLY_STORED
from clicktide.streaming.sinks import with_batch

DAILY_KEYS = ["user_id", "date"]
SNAPSHOT_KEYS = ["user_id", "snapshot_date"]
HOURLY_KEYS = ["link_id", "hour"]


# ---------------------------------------------------------------- ingestion


def ingest_requests(
    spark: SparkSession, root: str, log_dir: str, batch_id: int, requests: DataFrame | None = None,
    key_index: KeyIndex | None = None,
) -> dict:
    """Ingest a request batch into the appended log at ``log_dir``.

    New events are those whose key is in neither the stored log under ``root``
    nor any other batch already appended; they go to ``log_dir/events``
    (partitioned by event date and batch id) and each link's new-event count to
    ``log_dir/counter_deltas``. Running the same ``batch_id`` again rewrites the
    same partitions with the same rows, so a replay or a retry after a failure
    neither loses nor double-counts events. Deduplication reads a bucketed index
    of logged keys (``key_index``, or one kept under ``log_dir``), so the log's
    keys are not shuffled for every batch.
    """
    t = Tables(spark, root)
    job = ClickIngestStream(spark, t.link_catalog, t.click_log, log_dir, key_index=key_index)
    job.process(t.track_requests if requests is None else requests, batch_id)
    written = job.events.of(batch_id)
    return {"batch_id": batch_id, "new_events": written.count()}


def write_link_counters(spark: SparkSession, root: str, log_dir: str, out_path: str) -> None:
    """Write the link table with each counter advanced by all appended batches."""
    t = Tables(spark, root)
    job = ClickIngestStream(spark, t.link_catalog, t.click_log, log_dir, index_keys=False)
    job.link_counters(t.link_catalog).write.parquet(out_path)


def quarantine_requests(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> None:
    """Split raw requests into rows that fit the stored log and flagged rows."""
    conformed = ingest_ops.conform_requests(Tables(spark, root).track_requests)
    clean, flagged = ingest_ops.split_conformed(conformed)
    clean.write.parquet(clean_path)
    flagged.write.parquet(quarantine_path)


# ---------------------------------------------------------------- rollups


def _audit(spark: SparkSession, runs_path: str, worker: str, run_date: str, status: str,
           inserted: int, updated: int, started: dt.datetime, error: str = "") -> None:
    row = [(worker, dt.date.fromisoformat(run_date), status, inserted, updated, inserted + updated,
            started, dt.datetime.now(dt.timezone.utc), error[:1024])]
    sinks.append(spark.createDataFrame(row, WORKER_RUNS), runs_path)


def _upsert_dates(stored: DataFrame, fresh: DataFrame, keys: list[str], date_col: str,
                  keep: tuple[str, ...] = (), dates: list | None = None) -> DataFrame:
    """New content of the dates ``fresh`` touches: stored rows of those dates with
    fresh keys replaced (``keep`` columns retain their stored values)."""
    # The touched dates (at most one per day of the fresh range) prune the stored partitions.
    if dates is None:
        dates = [r[0] for r in fresh.select(date_col).distinct().collect()]
    touched = stored.filter(F.col(date_col).isin(*dates)) if dates else stored.limit(0)
    return recovery.upsert(touched, fresh.select(*stored.columns), keys, keep)


def _counts(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> tuple[int, int]:
    flagged = fresh.select(*keys).join(stored.select(*keys).withColumn("_s", F.lit(1)), keys, "left")
    row = flagged.agg(F.count_if(F.col("_s").isNull()).alias("i"), F.count_if(F.col("_s").isNotNull()).alias("u")).first()
    return int(row["i"]), int(row["u"])


def run_daily_rollup(spark: SparkSession, log: DataFrame, tables_dir: str, day: str,
                     retention_as_of: str | None = None, retention_days: int = recovery.RETENTION_DAYS,
                     log_dir: str | None = None) -> dict:
    """Recompute one UTC day from the log, upsert it into ``daily`` and ``snapshots``
    under ``tables_dir``, append an audit row to ``worker_runs``, then apply
    retention to the appended log at ``log_dir`` (when given)."""
    started = dt.datetime.now(dt.timezone.utc)
    daily_path, snap_path, runs_path = (f"{tables_dir}/{n}" for n in ("daily", "snapshots", "worker_runs"))
    per_day = None
    try:
        day_log = recovery.log_for_dates(log, day, day)
        # One owner-day aggregate feeds the counts and both tables; it is one row per
        # owner of that day, so it is cached for the run instead of recomputed.
        per_day = rollups.owner_day_aggregates(day_log).persist()
        fresh = rollups.as_daily_rows(per_day)
        snaps = rollups.as_snapshot_rows(per_day)
        # The run touches one date: read only that partition of the stored tables.
        the_day = F.lit(day).cast("date")
        stored = sinks.stored_or_empty(spark, daily_path, OWNER_DAILY_STATS).filter(F.col("date") == the_day)
        stored_snaps = sinks.stored_or_empty(spark, snap_path, DAY_SNAPSHOTS).filter(F.col("snapshot_date") == the_day)
        inserted, updated = _counts(stored, fresh, DAILY_KEYS)
        the_date = [dt.date.fromisoformat(day)]
        merged = _upsert_dates(stored, fresh, DAILY_KEYS, "date", dates=the_date)
        sinks.replace_partitions(merged, daily_path, ("date",))
        merged_snaps = _upsert_dates(
            stored_snaps, snaps, SNAPSHOT_KEYS, "snapshot_date", keep=("created_at",), dates=the_date
        )
        sinks.replace_partitions(merged_snaps, snap_path, ("snapshot_date",))
        _audit(spark, runs_path, "daily_aggregator", day, "succeeded", inserted, updated, started)
    except Exception as err:
        _audit(spark, runs_path, "daily_aggregator", day, "failed", 0, 0, started, str(err))
        raise
    finally:
        if per_day is not None:
            per_day.unpersist()
    result = {"date": day, "rows_inserted": inserted, "rows_updated": updated}
    if retention_as_of and log_dir:
        result["expired"] = sweep_retention(spark, log_dir, retention_as_of, retention_days)
    return result


def run_hourly_rollup(spark: SparkSession, log: DataFrame, tables_dir: str, hour: str) -> dict:
    """Recompute one UTC hour (``'YYYY-MM-DD HH:00:00'``) and upsert it into ``hourly``."""
    started = dt.datetime.now(dt.timezone.utc)
    path, runs_path = f"{tables_dir}/hourly", f"{tables_dir}/worker_runs"
    start = dt.datetime.fromisoformat(hour)
    fresh = None
    try:
        window = rollups.clicks_in_window(log, f"{start}+00:00", f"{start + dt.timedelta(hours=1)}+00:00")
        fresh = rollups.hourly_link_rollup(window).withColumn("hour_date", F.to_date("hour")).persist()
        the_day = F.lit(start.date().isoformat()).cast("date")
        stored = sinks.stored_or_empty(spark, path, HOURLY_STORED).filter(F.col("hour_date") == the_day)
        inserted, updated = _counts(stored, fresh, HOURLY_KEYS)
        merged = _upsert_dates(stored, fresh, HOURLY_KEYS, "hour_date", dates=[start.date()])
        sinks.replace_partitions(merged, path, ("hour_date",))
        _audit(spark, runs_path, "hourly_aggregator", start.date().isoformat(), "succeeded", inserted, updated, started)
    except Exception as err:
        _audit(spark, runs_path, "hourly_aggregator", start.date().isoformat(), "failed", 0, 0, started, str(err))
        raise
    finally:
        if fresh is not None:
            fresh.unpersist()
    return {"hour": hour, "rows_inserted": inserted, "rows_updated": updated}


def upsert_daily(spark: SparkSession, daily_path: str, fresh: DataFrame) -> None:
    """Merge fresh daily rows into the stored table, rewriting only their dates.
    Running it twice leaves the same table as once."""
    stored = sinks.stored_or_empty(spark, daily_path, OWNER_DAILY_STATS)
    sinks.replace_partitions(_upsert_dates(stored, fresh, DAILY_KEYS, "date"), daily_path, ("date",))


def rebuild_daily_range(
    spark: SparkSession, log: DataFrame, tables_dir: str, start: str, end: str, retained_from: str | None = None
) -> None:
    """Recompute the daily, snapshot and hourly tables for dates [start, end] from the log.

    The range's partitions are replaced; dates in the range that now have no
    events are emptied; dates outside the range are not touched. Days that begin
    before ``retained_from`` (the retention cutoff) have lost events, so their
    stored rows are left as they are.
    """
    if retained_from:
        cutoff = dt.datetime.fromisoformat(retained_from)
        first_whole = cutoff.date() + dt.timedelta(days=cutoff.time() > dt.time())
        start = max(start, first_whole.isoformat())
        if start > end:
            return
    span = recovery.log_for_dates(log, start, end)
    day = dt.date.fromisoformat(start)
    dates = []
    while day <= dt.date.fromisoformat(end):
        dates.append(day.isoformat())
        day += dt.timedelta(days=1)
    # Aggregates of the range (one row per owner-day and per link-hour) are cached:
    # each feeds a write and the check for emptied dates.
    per_day = rollups.owner_day_aggregates(span).persist()
    hourly = rollups.hourly_link_rollup(span).withColumn("hour_date", F.to_date("hour")).persist()
    # Rebuilt snapshots keep the created_at of an existing snapshot of the same owner-day.
    snap_path = f"{tables_dir}/snapshots"
    prior = sinks.stored_or_empty(spark, snap_path, DAY_SNAPSHOTS).filter(
        recovery.in_dates("snapshot_date", start, end)
    ).select(*SNAPSHOT_KEYS, F.col("created_at").alias("_prior_created_at"))
    snaps = rollups.as_snapshot_rows(per_day).join(prior, SNAPSHOT_KEYS, "left").withColumn(
        "created_at", F.coalesce("_prior_created_at", "created_at")
    )
    targets = [
        (f"{tables_dir}/daily", "date", OWNER_DAILY_STATS, rollups.as_daily_rows(per_day)),
        (snap_path, "snapshot_date", DAY_SNAPSHOTS, snaps),
        (f"{tables_dir}/hourly", "hour_date", HOURLY_STORED, hourly),
    ]
    try:
        for path, col, schema, fresh in targets:
            fresh = fresh.select(*schema.fieldNames())
            sinks.replace_partitions(fresh, path, (col,))
            # At most one value per day of the range reaches the driver.
            filled = {r[0].isoformat() for r in fresh.select(col).distinct().collect()}
            for d in dates:
                if d not in filled:
                    sinks.empty_partition(spark, path, col, d, schema)
    finally:
        per_day.unpersist()
        hourly.unpersist()


def sweep_retention(
    spark: SparkSession, log_dir: str, as_of: str, days: int = recovery.RETENTION_DAYS,
    stored_log: DataFrame | None = None, key_index: KeyIndex | None = None,
) -> int:
    """Remove appended-log events older than ``as_of - days``; return how many were removed.

    Their idempotency keys leave the key index first (``key_index``, or the one under
    ``log_dir``), so that a click with such a key counts as new again; with
    ``stored_log``, so do the keys of its expired events. Whole expired days are emptied
    with one job each. Of the cutoff's own day, batches keep their remaining events.
    """
    path = f"{log_dir}/events"
    cutoff_day = dt.datetime.fromisoformat(recovery.retention_cutoff(as_of, days)).date()
    # Only dates up to the cutoff's can hold expired events; the rest of the log is not read.
    log = sinks.read_stored(spark, path, with_batch(EVENT_SCHEMA)).filter(F.col("event_date") <= F.lit(cutoff_day))
    expired = recovery.expired(log, as_of, days)

    if key_index is None:
        key_index = KeyIndex.stored(spark, f"{log_dir}/keys")
    if key_index is not None:
        keys = expired.select("idempotency_key")
        if stored_log is not None:
            # The stored log keeps its expired rows, so an event accepted since an earlier sweep may hold such a key.
            freed = recovery.expired(stored_log, as_of, days).select("idempotency_key")
            held = recovery.retained(sinks.read_stored(spark, path, with_batch(EVENT_SCHEMA)), as_of, days)
            keys = keys.unionByName(freed.join(held, "idempotency_key", "left_anti"))
        key_index.remove(keys)

    # At most one row per expired day reaches the driver.
    whole_days = expired.filter(F.col("event_date") < F.lit(cutoff_day)).groupBy("event_date").count().collect()
    for row in whole_days:
        sinks.empty_batches(spark, f"{path}/event_date={row['event_date'].isoformat()}", with_batch(CLICK_LOG))

    cutoff = F.lit(recovery.retention_cutoff(as_of, days) + "+00:00").cast("timestamp")
    last_day = log.filter(F.col("event_date") == F.lit(cutoff_day))
    counts = last_day.groupBy("batch_id").agg(
        F.count_if(F.col("event_time") < cutoff).alias("old"), F.count_if(F.col("event_time") >= cutoff).alias("kept")
    )
    # One row per batch of a single day.
    parts = counts.filter("old > 0").collect()
    partial = [r["batch_id"] for r in parts if r["kept"]]
    if partial:
        keep = recovery.retained(last_day.filter(F.col("batch_id").isin(partial)), as_of, days)
        sinks.replace_partitions(keep, path, ("event_date", "batch_id"))
    for r in parts:
        if not r["kept"]:
            sinks.empty_partition(
                spark, f"{path}/event_date={cutoff_day.isoformat()}", "batch_id", str(r["batch_id"]), with_batch(CLICK_LOG)
            )
    return sum(r["count"] for r in whole_days) + sum(r["old"] for r in parts)


# ---------------------------------------------------------------- accounts, sessions, links


def register_accounts(spark: SparkSession, root: str, accounts_path: str, rejections_path: str) -> int:
    """Append accepted sign-ups to the account table folder; write the rejections report."""
    t = Tables(spark, root)
    accepted = account_ops.accept_signups(t.account_forms, t.accounts)
    sinks.append(account_ops.registered_accounts(accepted).select(*ACCOUNTS.fieldNames()), accounts_path)
    account_ops.signup_rejections(t.account_forms, t.accounts, accepted).write.parquet(rejections_path)
    return accepted.count()


def apply_profile_edits(spark: SparkSession, root: str, accounts_out: str) -> None:
    """Write the account table after profile edits to ``accounts_out``."""
    t = Tables(spark, root)
    account_ops.apply_profile_edits(t.accounts, t.account_forms).write.parquet(accounts_out)


def open_sessions(spark: SparkSession, root: str, sessions_path: str) -> None:
    """Append a 30-day session for every matched login to the session table folder."""
    t = Tables(spark, root)
    sinks.append(account_ops.open_sessions(t.auth_requests, t.accounts).select(*LOGIN_SESSIONS.fieldNames()), sessions_path)


def revoke_sessions(spark: SparkSession, root: str, sessions_out: str) -> None:
    """Write the session table without logged-out sessions to a new folder."""
    t = Tables(spark, root)
    account_ops.revoke_sessions(t.login_sessions, t.auth_requests).write.parquet(sessions_out)


def create_links(spark: SparkSession, root: str, links_path: str) -> None:
    """Append links created from submission forms to the link table folder."""
    t = Tables(spark, root)
    sinks.append(link_ops.create_links(t.link_submissions, t.link_catalog).select(*LINK_CATALOG.fieldNames()), links_path)


# ---------------------------------------------------------------- documents


def write_metrics_report(spark: SparkSession, root: str, out_path: str) -> None:
    """The metrics exposition as one text document, names sorted.

    The report has one row per metric name, so a single output file is bounded
    by the number of names, not by the number of updates.
    """
    report = metric_ops.metrics_report(Tables(spark, root).metric_samples)
    sinks.write_text(metric_ops.exposition_text(report).coalesce(1), out_path)


def write_history_documents(spark: SparkSession, root: str, out_path: str) -> None:
    """The API document of every authorized history call as JSON lines:
    ``{"seq": <call>, "document": <the API's JSON body>}``."""
    t = Tables(spark, root)
    calls = report_ops.authorize_calls(t.history_calls, t.login_sessions, t.accounts)
    docs = report_ops.history_json(calls, t.click_log)
    line = F.concat(F.lit('{"seq":'), F.col("seq").cast("string"), F.lit(',"document":'), F.col("body"), F.lit("}"))
    sinks.write_text(docs.select(line.alias("value")), out_path)


__all__ = [
    "apply_profile_edits",
    "create_links",
    "ingest_requests",
    "open_sessions",
    "quarantine_requests",
    "rebuild_daily_range",
    "register_accounts",
    "revoke_sessions",
    "run_daily_rollup",
    "run_hourly_rollup",
    "sweep_retention",
    "upsert_daily",
    "write_history_documents",
    "write_link_counters",
    "write_metrics_report",
]
