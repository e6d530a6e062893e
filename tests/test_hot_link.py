"""A load-test burst where every request hits one link: ingestion and rollups stay
exact when one key holds all rows."""

import datetime as dt

from pyspark.sql import functions as F

from clicktide.operators import ingest, rollups
from clicktide.schemas import CLICK_LOG, LINK_CATALOG

USERS = 100
REQUESTS = 28_835


def _burst(spark):
    # Made-up traffic in the shape of a load test: user v's iteration i sends client key "v-i".
    v = F.col("id") % USERS
    i = (F.col("id") / USERS).cast("long")
    start = dt.datetime(2026, 6, 1, 12, 0, 0)
    return spark.range(REQUESTS).select(
        (F.col("id") + 1).alias("request_id"),
        (F.lit(start) + F.make_dt_interval(secs=F.col("id") * 30.0 / REQUESTS)).alias("request_time"),
        F.lit("1").alias("link_id_raw"),
        F.concat_ws("-", v.cast("string"), i.cast("string")).alias("idempotency_header"),
        F.lit("").alias("forwarded_for"),
        F.concat(F.lit("10.0."), (v % 255).cast("string"), F.lit("."), (i % 255).cast("string"), F.lit(":443")).alias("remote_addr"),
        F.lit("k6/0.50 (https://k6.io/)").alias("user_agent"),
        F.lit("").alias("referrer"),
        F.lit("").alias("country_header"),
    )


def test_hot_link_burst(spark):
    now = dt.datetime(2026, 1, 1)
    links = spark.createDataFrame([(1, 1, "hot", "https://x", 0, True, "#fff", 0, now, now)], LINK_CATALOG)
    empty_log = spark.createDataFrame([], CLICK_LOG)
    enriched = ingest.enriched_requests(_burst(spark), links)
    fresh = ingest.new_events(enriched, empty_log)
    assert fresh.count() == REQUESTS
    daily = rollups.daily_owner_rollup(fresh).collect()
    ips = {(u % 255, (u_i // USERS) % 255) for u_i in range(REQUESTS) for u in [u_i % USERS]}
    assert len(daily) == 1
    assert daily[0].total_clicks == REQUESTS and daily[0].top_link_clicks == REQUESTS
    assert daily[0].unique_visitors == len(ips)
    hourly = rollups.hourly_link_rollup(fresh).collect()
    assert sum(r.click_count for r in hourly) == REQUESTS
    outcomes = ingest.ingest_outcomes(enriched, fresh).collect()
    assert sum(r.ingested for r in outcomes) == REQUESTS and sum(r.deduplicated for r in outcomes) == 0
