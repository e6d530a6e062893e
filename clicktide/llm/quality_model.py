"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into bins, and the model is one lookup table per feature
plus one per chosen pair of features. Tables are learned by cyclic boosting:
each round visits the features in turn and adds a small tree on that feature
alone to its table. A score is a sum of table entries, so scoring whole
batches is a few array additions and every score can be explained by its terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.common import map_rows, read_table, staged
from clicktide.llm.text_stats import WordHashes, repeated_lines, repeated_words, word_codes

FEATURES = (
    "log_words", "word_length", "capitals", "digits", "symbols", "commas", "stops", "exclamations", "pipes", "non_ascii",
    "line_words", "repeated_words", "repeated_lines", "distinct_words", "top_word", "adjacent_repeats",
)
# Labelled rows used for fitting, chosen by a hash of doc_id.
TRAINING_ROWS = 20_000
HELD_OUT_PARTS = 5
ACCEPT_SCORE = 0.3
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
LEARNING_RATE = 0.15
LEAST_WEIGHT = 0.2


def features_of(text: str, hashes: WordHashes) -> list[float]:
    """Numbers that describe a whole text; an empty text gives zeros."""
    codes = word_codes(text, hashes)
    if not len(codes):
        return [0.0] * len(FEATURES)
    n, points = len(codes), np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    # All characters beyond Latin-1 count as one of its letters.
    data = np.minimum(points, 255).astype(np.uint8)
    counts = np.bincount(data, minlength=256)
    letters = max(1, len(data) - int(counts[[9, 10, 11, 12, 13, 32]].sum()))
    ordered = np.sort(codes)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
    lines = counts[10] + 1
    return [
        float(np.log1p(n)), letters / n, counts[65:91].sum() / letters, counts[48:58].sum() / letters,
        counts[[35, 36, 37, 38, 42, 60, 62, 124]].sum() / letters, counts[44] / n, counts[46] / n, counts[33] / n, counts[124] / n,
        counts[128:].sum() / letters, n / lines, repeated_words(codes) / n, repeated_lines(text) / lines,
        (len(starts) - 1) / n, np.diff(starts).max() / n, (codes[1:] == codes[:-1]).sum() / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` gives probabilities of label 1."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(self.edges)], axis=1)

    def cells(self, bins: np.ndarray, i: int, j: int) -> np.ndarray:
        """Cell of a pair table: both features in coarser bins.

        The lowest bin stays alone, as it often stands for zero; the others in use share the rest.
        """
        first, second = (-(-bins[:, k] * (PAIR_BINS - 1) // max(1, len(self.edges[k]))) for k in (i, j))
        return first * PAIR_BINS + second

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[self.cells(b, i, j)]
        return 1 / (1 + np.exp(-total))


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Upper ends of all bins but the last.

    Half of them are quantiles of all values, half of the distinct ones, so a
    feature that is zero in nearly all texts still tells its other values apart.
    """
    if not len(values):
        return np.empty(0)
    distinct = np.unique(values)
    shares = np.arange(1, BINS) / BINS
    ends = np.concatenate([np.quantile(values, shares[1::2], method="lower"), np.quantile(distinct, shares[::2], method="lower")])
    return np.unique(ends[ends < distinct[-1]])


def small_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Newton step per bin from a tree of ``depth`` splits along ordered bins."""
    total, mass = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (w + 1) + (total - g) ** 2 / (mass - w + 1) - total**2 / (mass + 1)
        gain[(w < LEAST_WEIGHT) | (mass - w < LEAST_WEIGHT)] = 0
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > 1e-9:
            return np.concatenate([small_tree(gradient[:cut], weight[:cut], depth - 1), small_tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total / (mass + 1))


def cell_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two features: the better first split, then one split of the other feature on each side."""
    g, w = gradient.reshape(PAIR_BINS, PAIR_BINS), weight.reshape(PAIR_BINS, PAIR_BINS)
    best, out = -1.0, np.zeros((PAIR_BINS, PAIR_BINS))
    for flipped, (a, b) in enumerate(((g, w), (g.T, w.T))):
        for cut in range(1, PAIR_BINS):
            rows = [small_tree(a[s].sum(0), b[s].sum(0), 1) for s in (slice(0, cut), slice(cut, None))]
            gain = sum(float((a[s].sum(0) * r).sum()) for s, r in zip((slice(0, cut), slice(cut, None)), rows, strict=True))
            if gain > best:
                table = np.concatenate([np.tile(rows[0], (cut, 1)), np.tile(rows[1], (PAIR_BINS - cut, 1))])
                best, out = gain, table.T if flipped else table
    return out.ravel()


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from features and 0/1 labels; without rows every score is 0.5."""
    width = x.shape[1]
    edges = [bin_edges(x[:, j]) for j in range(width)]
    rate = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))), np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS**2)))
    if len(np.unique(y)) < 2:
        return model
    bins, total = model.bins(x), np.full(len(x), model.base)

    def step(cells: np.ndarray, size: int, tree) -> np.ndarray:
        p = 1 / (1 + np.exp(-total))
        change = LEARNING_RATE * tree(np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size))
        total.__iadd__(change[cells])
        return change

    for _ in range(ROUNDS):
        for j in range(width):
            model.tables[j] += step(bins[:, j], BINS, lambda g, w: small_tree(g, w, 2))
    p = 1 / (1 + np.exp(-total))
    strength = {}
    for i in range(width):
        for j in range(i + 1, width):
            cells = model.cells(bins, i, j)
            g, w = np.bincount(cells, y - p, PAIR_BINS**2), np.bincount(cells, p * (1 - p), PAIR_BINS**2)
            strength[i, j] = float((g**2 / (w + 1)).sum())
    model.pairs = sorted(strength, key=lambda k: -strength[k])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS**2))
    for _ in range(ROUNDS // 5):
        for k, (i, j) in enumerate(model.pairs):
            model.pair_tables[k] += step(model.cells(bins, i, j), PAIR_BINS**2, cell_tree)
    return model


def held_out() -> Column:
    """Documents never learned from: a fifth, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == 0


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every document."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        hashes = WordHashes()
        for row in rows:
            yield {"doc_id": row["doc_id"], "features": [float(v) for v in features_of(row["text"] or "", hashes)]}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, features array<double>")


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, examples: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of quality label 1) and ``predicted``.

    Only the text decides a score. At most ``training_rows`` labelled documents
    are used for fitting; every document is scored over its whole text. They
    come from ``examples``, or from ``docs`` itself: if ``docs`` was filtered
    before, it holds too few bad documents to learn from. Null and empty texts
    are scored as texts without words. Labels that are null or whose document
    is missing are ignored.
    """
    described = staged(describe(docs), "features")
    known = labels.filter("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))

    def first(rows: DataFrame) -> DataFrame:
        return rows.filter(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)

    source = described
    if examples is not None:
        # Only the texts of the chosen documents are described.
        texts = examples.select(F.col("doc_id").cast("long"), "text")
        source = describe(texts.join(first(texts.select("doc_id").join(known, "doc_id", "left_semi").distinct()), "doc_id", "left_semi"))
    sample = first(source.join(known, "doc_id")).select("features", "quality").toArrow()
    x = np.array(sample["features"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    model = fit(x, sample["quality"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch["features"].flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(values))], ["doc_id", "score"])

    scored = described.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
