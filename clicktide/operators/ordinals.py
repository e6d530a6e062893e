"""Per-group running counts that stay balanced when one group is huge.

A ``row_number()`` over ``partitionBy(group)`` sorts each whole group in one
task; a group holding a third of the data would make that task the job.
Here the order column is cut into fixed-width blocks: counts per
(group, block) are small and their prefix sums give each block's offset,
and the running count inside a block only ever sees one block's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def running_count(
    rows: DataFrame,
    group: str,
    order: str,
    counted: Column,
    tie: str | None = None,
    block: int = DEFAULT_BLOCK,
    out: str = "ordinal",
) -> DataFrame:
    """Add ``out``: how many rows of the same ``group`` with ``counted`` true come at or
    before this row in (``order``, ``tie``) order. ``order`` must be a long column."""
    blk = F.expr(f"`{order}` div {int(block)}")
    marked = rows.withColumn("_blk", blk).withColumn("_cnt", F.when(counted, F.lit(1)).otherwise(F.lit(0)))
    per_block = marked.groupBy(group, "_blk").agg(F.sum("_cnt").alias("_n"))
    before = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(group, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    sort_cols = [order] + ([tie] if tie else [])
    inside = Window.partitionBy(group, "_blk").orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    within = marked.withColumn("_in", F.sum("_cnt").over(inside))
    return (
        within.join(offsets, [group, "_blk"])
        .withColumn(out, (F.col("_offset") + F.col("_in")).cast("long"))
        .drop("_blk", "_cnt", "_offset", "_in")
    )


def ordinal_within(df: DataFrame, group: str, order: str, block: int = DEFAULT_BLOCK, out: str = "ordinal") -> DataFrame:
    """1-based position of each row in its group by ``order`` (unique within the group)."""
    return running_count(df, group, order, F.lit(True), block=block, out=out)
