"""Nearest neighbours by inner product, with cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) is
applied per table, and the nearest signed axis is the bucket. Queries probe
their nearest axes in every table, and what they find is ranked by the exact
inner product of the vectors.

Buckets depend on directions only. A vector much longer than the others can be
among the nearest at a wide angle, where buckets miss it; so if lengths differ,
the longest vectors are also compared with every query.

Equal vectors count once: a class keeps its smallest ids, which is all that a
list of the k nearest can show. Buckets are cut into blocks of bounded size, and
a block of queries meets a block of vectors in one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.common import map_rows, read_table, staged

TABLES = 8
# Probes per table for vectors of 64 components. Nearest vectors lie at wider angles
# when vectors are wider, so the number grows somewhat faster than the width.
PROBES = 16
PROBES_GROWTH = 1.25
BLOCK_VECTORS = 4096
QUERY_BLOCK = 1024
# Vectors that every query is compared with if lengths differ.
LONGEST_VECTORS = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform along the last axis, whose size is a power of two."""
    size, step = x.shape[-1], 1
    while step < size:
        pairs = x.reshape(*x.shape[:-1], size // (2 * step), 2, step)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(x.shape)
        step *= 2
    return x / np.sqrt(size)


def nearest_axes(vectors: np.ndarray, size: int, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of every row after the table's rotation, nearest first."""
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng(100 + table).choice([-1.0, 1.0], (3, size)):
        turned = hadamard(turned * signs)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :count]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled with zeros."""
    return np.array([np.frombuffer(v.ljust(8 * width, b"\0"), "<f8") for v in column.to_pylist()]).reshape(-1, width)


def packed_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (bytes of doubles) of the rows that take part."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            values = row["embedding"]
            if row["vec_id"] is None or not values or None in values:
                continue
            vector = np.array(values, "<f8") + 0.0
            if np.isfinite(vector).all() and vector.any():
                yield {"vec_id": row["vec_id"], "vector": vector.tobytes(), "square": float(vector @ vector)}

    source = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return map_rows(source, make, "vec_id long, vector binary, square double").distinct()


def bucket_blocks(vectors: DataFrame, width: int, tables: int, probes: int, block: int) -> DataFrame:
    """Vectors under their buckets, in blocks of about ``block``: ``bucket``, ``ids`` and ``vectors``."""
    size = 1 << (width - 1).bit_length()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                x = matrix(part["vector"], width)
                for table in range(tables):
                    axes = nearest_axes(x, size, table, probes)
                    for column in axes.T:
                        yield pa.RecordBatch.from_arrays([pa.array(column + (table << 32)), part["id"], part["vector"]], ["bucket", "id", "vector"])

    placed = staged(vectors.mapInArrow(place, "bucket long, id long, vector binary"), "placed")
    # One row per signed axis and table, whatever the input's size.
    parts = F.broadcast(placed.groupBy("bucket").agg(F.ceil(F.count("*") / block).alias("parts")))
    dealt = placed.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    packed = dealt.groupBy("bucket", "part").agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    return packed.select("bucket", "rows.id", "rows.vector").toDF("bucket", "ids", "vectors")


def best_pairs(questions: pa.Array, asked: np.ndarray, ids: np.ndarray, known: np.ndarray, keep: int) -> pa.RecordBatch:
    """For every question its ``keep`` best known vectors, by exact inner product."""
    scores = asked @ known.T
    best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep] if scores.shape[1] > keep else np.tile(np.arange(scores.shape[1]), (len(asked), 1))
    values = np.take_along_axis(scores, best, 1).ravel()
    repeated = np.repeat(np.asarray(questions), best.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(repeated), pa.array(ids[best.ravel()]), pa.array(values)], ["question", "class_id", "score"])


def best_in_blocks(pairs: DataFrame, width: int, keep: int) -> DataFrame:
    """For every question of a block its ``keep`` best vectors of the other block."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                asked, known = (matrix(row[c].flatten(), width) for c in ("asked", "vectors"))
                yield best_pairs(row["questions"].flatten(), asked, np.asarray(row["ids"].flatten()), known, keep)

    return pairs.select("questions", "asked", "ids", "vectors").mapInArrow(rank, "question long, class_id long, score double")


def best_of_longest(questions: DataFrame, classes: DataFrame, width: int, keep: int) -> DataFrame:
    """For every question its ``keep`` best among the longest vectors, whatever their direction."""
    longest = classes.orderBy(F.desc("square"), "id").limit(LONGEST_VECTORS).select("id", "vector").toArrow()
    ids, known = longest["id"].to_numpy(), matrix(longest["vector"], width)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(start, QUERY_BLOCK)
                yield best_pairs(part["id"], matrix(part["vector"], width), ids, known, keep)

    return questions.select("id", "vector").mapInArrow(rank, "question long, class_id long, score double")


def probes_for(width: int) -> int:
    """How many axes a query probes per table, so that recall does not depend on the vectors' width."""
    return max(PROBES, round(PROBES * (width / 64) ** PROBES_GROWTH))


def find_neighbours(vectors: DataFrame, query_every: int = 20, k: int = 20, tables: int = TABLES, probes: int | None = None) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest vectors found.

    Queries are the rows whose ``vec_id`` is divisible by ``query_every``; each
    is compared with every other row that its probes reach (by default as many
    as the vectors' width needs). Ties go to the
    smaller ``vec_id``. Vectors that are null, empty, zero or hold null or
    non-finite values take no part; rows repeated in full count once.
    """
    keep = k + 1
    known = staged(packed_vectors(vectors), "vectors")
    facts = known.agg(F.max(F.length("vector")), F.min("square"), F.max("square")).first()
    width = (facts[0] or 8) // 8
    lengths_differ = bool(facts[0]) and facts[1] < 0.999 * facts[2]

    order = Window.partitionBy("vector").orderBy("vec_id")
    first = known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep)
    classes = first.groupBy("vector").agg(F.min("vec_id").alias("id"), F.max("square").alias("square"), F.collect_list("vec_id").alias("own_ids"))
    classes = staged(classes, "classes")
    queries = known.filter(F.col("vec_id") % query_every == 0)
    questions = staged(queries.groupBy("vector").agg(F.min("vec_id").alias("id")), "questions")

    index = bucket_blocks(classes.select("id", "vector"), width, tables, 1, BLOCK_VECTORS)
    asked = bucket_blocks(questions, width, tables, probes or probes_for(width), QUERY_BLOCK)
    pairs = staged(asked.withColumnsRenamed({"ids": "questions", "vectors": "asked"}), "asked").join(staged(index, "index"), "bucket")
    found = best_in_blocks(pairs, width, keep)
    if lengths_differ:
        found = found.unionByName(best_of_longest(questions, classes, width, keep))
    found = found.groupBy("question", "class_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("question").orderBy(F.desc("score"), "class_id")
    found = found.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= keep)
    rows = found.join(classes.select(F.col("id").alias("class_id"), "own_ids"), "class_id").select("question", "score", F.explode("own_ids").alias("vec_id"))
    exact = Window.partitionBy("question").orderBy(F.desc("score"), "vec_id")
    rows = rows.withColumn("place", F.row_number().over(exact)).filter(F.col("place") <= keep)
    listed = rows.groupBy("question").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))

    answers = queries.join(questions.withColumnRenamed("id", "question"), "vector").select(F.col("vec_id").alias("query_id"), "question")
    answers = staged(answers, "answers").join(staged(listed, "near"), "question")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    ranked = answers.select("query_id", F.posexplode(others).alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return find_neighbours(read_table(spark, tables_dir, "embeddings"))
