"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links``.

    ``links`` has the long columns ``a`` and ``b``; null ends and links of a
    node to itself are ignored. In each turn every node moves to the first of
    itself and its neighbours, and links are rewritten to the new nodes. Turns
    alternate between two orders: by id, which gathers a star around its
    smallest node at once, and by a new random order, which about halves a
    chain of rising ids (by id alone it would lose one node a turn). The moves
    are then followed backwards.
    """
    links = links.filter("a <> b").select("a", "b")
    edges = staged(links.union(links.select("b", "a")).distinct(), "edges")
    moves = []
    while not edges.isEmpty():
        by_id = len(moves) % 2 == 0
        place_a, place_b = (F.col(c) if by_id else F.xxhash64(c, F.lit(len(moves))) for c in ("a", "b"))
        near = F.min(F.struct(place_b.alias("place"), "b"))
        own = F.struct(place_a.alias("place"), F.col("a").alias("b"))
        move = edges.groupBy("a").agg(near.alias("near")).select(F.col("a").alias("node"), F.least("near", own)["b"].alias("target"))
        move = staged(move, "moves")
        moves.append(move)
        ends = edges.join(move.select(F.col("node").alias("a"), F.col("target").alias("ta")), "a")
        ends = ends.join(move.select(F.col("node").alias("b"), F.col("target").alias("tb")), "b")
        edges = staged(ends.filter("ta <> tb").select(F.col("ta").alias("a"), F.col("tb").alias("b")).distinct(), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[-1].withColumnRenamed("target", "component")
    for move in reversed(moves[:-1]):
        later = found.withColumnRenamed("node", "target")
        found = move.join(later, "target", "left").select("node", F.coalesce("component", "target").alias("component"))
    found = staged(found, "gathered")
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"))
    return staged(found.join(smallest, "component").select("node", F.col("smallest").alias("component")), "components")
