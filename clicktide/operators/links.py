"""Link table upkeep: new links from submission forms and display-order checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.request_fields import text
from clicktide.functions.text import normalize_url
from clicktide.operators.ordinals import ordinal_within

DEFAULT_ICON_COLOR = "#3b82f6"


def create_links(submissions: DataFrame, links: DataFrame) -> DataFrame:
    """Every submission becomes a link at the end of its owner's list.

    position = the owner's highest stored position (-1 if none) plus the
    submission's 1-based rank among the owner's submissions by seq; gaps stay.
    The rank uses the block-wise running count, so an owner with a flood of
    submissions does not pin one task.
    """
    last = links.groupBy("user_id").agg(F.max("position").alias("last_position"))
    ranked = ordinal_within(submissions, "user_id", "seq", out="nth")
    joined = ranked.join(last, "user_id", "left")
    return joined.select(
        "seq",
        "id",
        "user_id",
        text("title").alias("title"),
        normalize_url("url").alias("url"),
        (F.coalesce("last_position", F.lit(-1)) + F.col("nth")).cast("int").alias("position"),
        F.coalesce(F.col("public_raw") == "on", F.lit(False)).alias("public"),
        F.lit(DEFAULT_ICON_COLOR).alias("icon_color"),
        F.lit(0).cast("long").alias("click_count"),
        F.col("at").alias("created_at"),
        F.col("at").alias("updated_at"),
    )


def position_conflicts(links: DataFrame) -> DataFrame:
    """(owner, position) pairs held by two or more links, with the link ids ascending."""
    return (
        links.groupBy("user_id", "position")
        .agg(F.sort_array(F.collect_list("id")).alias("link_ids"), F.count("*").alias("n"))
        .filter(F.col("n") >= 2)
    )
