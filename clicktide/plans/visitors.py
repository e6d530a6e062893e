"""Jobs on visitors over time, whole click histories and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import forecast, history_export
from clicktide.operators import visitors as ops
from clicktide.plans.common import Tables
from clicktide.session import fresh_dir
from clicktide.sources import sinks

VISITOR_VISITS_SQL = """WITH marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS begins
  FROM click_log WINDOW w AS (PARTITION BY user_id, ip_address ORDER BY event_time, id)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id, ip_address ORDER BY event_time, id ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked)
SELECT user_id, ip_address, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS clicks,
       count(DISTINCT link_id) AS links, first(link_id ORDER BY event_time, id) AS first_link_id,
       last(link_id ORDER BY event_time, id) AS last_link_id
FROM numbered GROUP BY user_id, ip_address, visit"""

TRAILING_VISITORS_SQL = """WITH days AS (SELECT DISTINCT user_id, ip_address, CAST(event_time AS DATE) AS date FROM click_log),
active AS (SELECT DISTINCT user_id, date FROM days)
SELECT a.user_id, a.date, count(DISTINCT ip_address) FILTER (WHERE d.date = a.date) AS visitors,
       count(DISTINCT ip_address) FILTER (WHERE d.date > a.date - 7) AS visitors_7d,
       count(DISTINCT ip_address) FILTER (WHERE d.date > a.date - 30) AS visitors_30d,
       count(DISTINCT ip_address) AS visitors_all
FROM active a JOIN days d ON d.user_id = a.user_id AND d.date <= a.date GROUP BY a.user_id, a.date"""

LINKS_CLICKED_TOGETHER_SQL = """WITH seen AS (SELECT DISTINCT user_id, link_id, ip_address FROM click_log),
single AS (SELECT user_id, link_id, count(*) AS visitors FROM seen GROUP BY ALL),
pairs AS (
  SELECT a.user_id, a.link_id AS link_a, b.link_id AS link_b, count(*) AS visitors_both
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.ip_address = b.ip_address AND a.link_id < b.link_id GROUP BY ALL)
SELECT p.*, a.visitors AS visitors_a, b.visitors AS visitors_b
FROM pairs p JOIN single a ON a.user_id = p.user_id AND a.link_id = link_a JOIN single b ON b.user_id = p.user_id AND b.link_id = link_b"""

EXPORT_CLICK_HISTORY_SQL = """WITH placed AS (
  SELECT user_id, id, (row_number() OVER (PARTITION BY user_id ORDER BY id) - 1) // 100 + 1 AS page FROM click_log WHERE id > 0),
pages AS (SELECT user_id, page, count(*) AS events, max(id) AS next_after FROM placed GROUP BY ALL)
SELECT user_id, page, coalesce(lag(next_after) OVER (PARTITION BY user_id ORDER BY page), 0) AS after_id, events, next_after FROM pages"""


def visitor_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits: how each visitor's clicks on an owner's links hang together in time."""
    return ops.visits(Tables(spark, root).click_log)


def trailing_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per owner over a day, 7 days, 30 days and all time, from stored daily sets."""
    days = ops.VisitorDays(spark, fresh_dir(spark, "visitor-days"))
    days.add(Tables(spark, root).click_log)
    return ops.trailing_visitors(days.read())


def links_clicked_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of an owner's links that the same visitors click."""
    return ops.links_clicked_together(Tables(spark, root).click_log)


def click_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's expected clicks of the coming week, with a held-out week beside the real ones."""
    return forecast.click_forecast(Tables(spark, root).click_log)


def write_click_history(log: DataFrame, folder: str) -> DataFrame:
    """Write all pages as JSON ``documents`` and their ``index`` under a new folder; returns the stored index."""
    spark = log.sparkSession
    history_export.paged_events(log).write.parquet(f"{folder}/events")
    paged = spark.read.parquet(f"{folder}/events")
    documents = history_export.page_documents(paged, log)
    documents.repartitionByRange("user_id", "page").sortWithinPartitions("user_id", "page").write.parquet(f"{folder}/documents")
    index = history_export.page_index(paged)
    sinks.append(index.repartitionByRange("user_id", "page").sortWithinPartitions("user_id", "page"), f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def export_click_history(spark: SparkSession, root: str) -> DataFrame:
    """The page index of every owner's exported click history."""
    return write_click_history(Tables(spark, root).click_log, fresh_dir(spark, "click-history"))
