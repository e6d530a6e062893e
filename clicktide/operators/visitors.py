"""What visitors do over time: visits, distinct visitors of trailing periods, links clicked together.

A visitor is an address, taken for each owner. One address may hold a large
share of all clicks (a shared proxy, a crawler), so no step brings all clicks
of a visitor together: clicks are first reduced within an hour or a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from clicktide.sources import sinks

VISITOR = ["user_id", "ip_address"]
VISIT_GAP_MINUTES = 30
# A visitor's links are paired in parts of this many links.
LINKS_PER_PART = 512
VISITOR_DAYS = StructType([StructField("user_id", LongType()), StructField("ip_address", StringType()), StructField("date", DateType())])


def visits(log: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Each visitor's clicks on an owner's links, grouped into visits.

    A click more than ``gap_minutes`` after the one before starts a new visit. Visits are
    found within each hour first. What is left to join over the hours is at
    most a few rows for each hour and visitor, however often the visitor clicked.
    """
    gap = gap_minutes * 60_000_000
    apart = lambda later, earlier: F.coalesce(F.unix_micros(later) - F.unix_micros(earlier) > gap, F.lit(True))
    hour = Window.partitionBy(*VISITOR, "hour").orderBy("event_time", "id")
    clicks = log.select(*VISITOR, "link_id", "event_time", "id", F.date_trunc("hour", "event_time").alias("hour"))
    clicks = clicks.withColumn("begins", apart(F.col("event_time"), F.lag("event_time").over(hour)))
    clicks = clicks.withColumn("part", F.max(F.when(F.col("begins"), F.col("event_time"))).over(hour.rowsBetween(Window.unboundedPreceding, 0)))
    click = F.struct("event_time", "id", "link_id")
    by_link = clicks.groupBy(*VISITOR, "hour", "part", "link_id").agg(
        F.count("*").alias("clicks"), F.min(click).alias("first"), F.max(click).alias("last")
    )
    # ``hour`` tells parts of neighbouring hours apart.
    parts = by_link.groupBy(*VISITOR, "hour", "part").agg(F.max("last.event_time").alias("end"))
    history = Window.partitionBy(*VISITOR).orderBy("part")
    parts = parts.withColumn("begins", apart(F.col("part"), F.lag("end").over(history)))
    start = F.max(F.when(F.col("begins"), F.col("part"))).over(history.rowsBetween(Window.unboundedPreceding, 0))
    parts = parts.select(*VISITOR, "hour", "part", start.alias("visit_start"))
    links = by_link.join(parts, [*VISITOR, "hour", "part"]).groupBy(*VISITOR, "visit_start", "link_id").agg(
        F.sum("clicks").alias("clicks"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return links.groupBy(*VISITOR, "visit_start").agg(
        F.max("last.event_time").alias("visit_end"), F.sum("clicks").alias("clicks"), F.count("*").alias("links"),
        F.min("first")["link_id"].alias("first_link_id"), F.max("last")["link_id"].alias("last_link_id"),
    )


class VisitorDays:
    """Stored sets of the visitors each owner had on each day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, log: DataFrame, day: dt.date | None = None) -> None:
        """Store the visitors of ``day``, or of all days of ``log``; other stored days stay as they are."""
        date = F.to_date("event_time")
        events = log if day is None else log.filter(date == F.lit(day))
        sinks.replace_partitions(events.select(*VISITOR, date.alias("date")).distinct(), self.path, ("date",))

    def read(self) -> DataFrame:
        return sinks.stored_or_empty(self.spark, self.path, VISITOR_DAYS)


def trailing_visitors(days: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Exact distinct visitors per owner and active date: that day, over trailing ``spans`` of days, and ever.

    ``days`` has one row per owner, visitor and day. A visitor seen on a day counts
    from then on until the span ends or the next day it is seen, so every
    row adds one at one date and takes one away at another. Sums of these
    changes are the distinct counts, and no set is ever merged.
    """
    following = F.lead("date").over(Window.partitionBy(*VISITOR).orderBy("date"))
    first = F.lag("date").over(Window.partitionBy(*VISITOR).orderBy("date")).isNull()
    seen = days.select(*VISITOR, "date", following.alias("next"), first.cast("int").alias("first"))
    names = [f"visitors_{span}d" for span in spans]
    none = F.lit(0)

    def changes(date, visitors, ever, spans_now) -> F.Column:
        return F.struct(date.alias("date"), visitors.alias("visitors"), ever.alias("visitors_all"), *[c.alias(n) for c, n in zip(spans_now, names, strict=True)])

    ends = [F.least(F.date_add("date", span), F.coalesce("next", F.date_add("date", span))) for span in spans]
    rows = [changes(F.col("date"), F.lit(1), F.col("first"), [F.lit(1)] * len(spans))]
    for k, end in enumerate(ends):
        rows.append(changes(end, none, none, [F.lit(-1) if j == k else none for j in range(len(spans))]))
    daily = seen.select("user_id", F.explode(F.array(*rows)).alias("change")).groupBy("user_id", "change.date").agg(
        *[F.sum(f"change.{name}").alias(name) for name in ("visitors", *names, "visitors_all")]
    )
    so_far = Window.partitionBy("user_id").orderBy("date")
    sums = [F.sum(name).over(so_far).alias(name) for name in (*names, "visitors_all")]
    return daily.select("user_id", "date", "visitors", *sums).filter("visitors > 0")


def links_clicked_together(log: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Pairs of an owner's links with the visitors who clicked both, and those who clicked each.

    A visitor with very many links is divided into parts, each of which pairs
    some of the links with all, so one such visitor keeps many tasks busy.
    """
    seen = log.select("user_id", "link_id", "ip_address").distinct()
    parts = F.ceil(F.count("*").over(Window.partitionBy(*VISITOR)) / links_per_part).cast("int")
    seen = seen.withColumn("parts", parts)
    left = seen.select(*VISITOR, F.col("link_id").alias("link_a"), F.pmod(F.hash("link_id"), "parts").alias("part"))
    right = seen.select(*VISITOR, F.col("link_id").alias("link_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    both = left.join(right, [*VISITOR, "part"]).filter("link_a < link_b")
    pairs = both.groupBy("user_id", "link_a", "link_b").agg(F.count("*").alias("visitors_both"))
    single = seen.groupBy("user_id", "link_id").agg(F.count("*").alias("visitors"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select("user_id", F.col("link_id").alias(f"link_{side}"), F.col("visitors").alias(f"visitors_{side}")), ["user_id", f"link_{side}"])
    return pairs.select("user_id", "link_a", "link_b", "visitors_both", "visitors_a", "visitors_b")
