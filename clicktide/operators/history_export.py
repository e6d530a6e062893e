"""Every owner's click history as numbered pages, with an index that opens any of them.

A page's number follows from counts of events for each owner and range of ids
(``operators.ordinals``), so no task sorts a whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.ordinals import DEFAULT_BLOCK, ordinal_within
from clicktide.operators.reports import JSON_FIELDS, rfc3339_utc

PAGE_EVENTS = 100


def paged_events(log: DataFrame, size: int = PAGE_EVENTS, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``user_id``, ``id``, ``place`` in the owner's history and ``page`` of every event with an id above 0."""
    events = ordinal_within(log.select("user_id", "id").filter("id > 0"), "user_id", "id", block=block, out="place")
    return events.withColumn("page", F.expr(f"(place - 1) div {size} + 1"))


def page_index(paged: DataFrame, size: int = PAGE_EVENTS) -> DataFrame:
    """One row per page: ``after_id`` asks for it, ``next_after`` for the page behind it.

    The last event of a full page also tells the next page where it starts.
    """
    own = F.struct("page", F.col("id").alias("last"), F.lit(None).cast("long").alias("after"))
    start = F.struct((F.col("page") + 1).alias("page"), F.lit(None).cast("long").alias("last"), F.col("id").alias("after"))
    marks = F.when(F.col("place") % size == 0, F.array(own, start)).otherwise(F.array(own))
    pages = paged.select("user_id", F.explode(marks).alias("mark")).groupBy("user_id", "mark.page").agg(
        F.coalesce(F.max("mark.after"), F.lit(0).cast("long")).alias("after_id"),
        F.count("mark.last").alias("events"), F.max("mark.last").alias("next_after"),
    )
    return pages.filter("events > 0")


def page_documents(paged: DataFrame, log: DataFrame) -> DataFrame:
    """``user_id``, ``page`` and the page's JSON ``body``, as the history API returns it."""
    event = F.struct(*[F.col(column).alias(name) for name, column in JSON_FIELDS], rfc3339_utc(F.col("event_time")).alias("EventTime"))
    events = log.select("id", event.alias("event")).join(paged.select("id", "page", F.col("user_id").alias("owner")), "id")
    pages = events.groupBy(F.col("owner").alias("user_id"), "page").agg(F.sort_array(F.collect_list(F.struct("id", "event"))).alias("events"))
    body = F.to_json(F.struct(F.col("events.event").alias("events"), F.array_max("events.id").alias("next_after")), {"ignoreNullFields": "false"})
    return pages.select("user_id", "page", body.alias("body"))


def open_page(index: DataFrame, log: DataFrame, user_id: int, page: int) -> DataFrame:
    """The events of one page. The index gives its range of ids, so a log sorted by owner and id is read only there."""
    found = index.filter((F.col("user_id") == user_id) & (F.col("page") == page)).first()
    if found is None:
        return log.limit(0)
    return log.filter((F.col("user_id") == user_id) & (F.col("id") > found["after_id"]) & (F.col("id") <= found["next_after"]))
