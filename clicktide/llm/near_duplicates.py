"""Near-duplicate documents by HyperMinHash sketches.

A document's set of word shingles is hashed once. The top bits of a hash choose
one of 256 registers, and a register keeps the smallest hash it has seen as a
leading-zero count with a few mantissa bits, in 16 bits. Two sets agree in a
register with the probability of their Jaccard similarity. Bands of registers
are keys; documents that share a key are candidates. For a band of 5 registers,
the 51 bands miss a pair with similarity 0.8 with probability 2e-9.

Groups of copies can be large, so candidates are never listed pair by pair:

1. documents with equal sets become one class;
2. each class is compared with its most frequent bucket leader, and links are
   contracted to components;
3. components that still meet in buckets are compared with each other in blocks
   of sets that share buckets: registers first (with the similarity estimate
   corrected for chance agreement), then the whole sets of those that may be linked.

Pairs inside one component need no comparison, as no link could change it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.common import map_rows, read_table, staged
from clicktide.llm.components import connected_components
from clicktide.llm.text_stats import WordHashes, mixed

REGISTERS = 256
MANTISSA_BITS = 10
BAND_REGISTERS = 5
BLOCK_DOCUMENTS = 512
BLOCK_HASHES = 250_000
HASH_COLUMNS = 8192
# Registers agree by chance if the leading-zero counts do (1/3) and the mantissas too.
CHANCE = 2.0**-MANTISSA_BITS / 3
# For an empty register, the order in which the others may stand in for it.
STAND_INS = np.random.default_rng(11).random((REGISTERS, REGISTERS)).astype(np.float32)
BAND_FACTORS = np.random.default_rng(12).integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(text: str | None, words_each: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all shingles; A-Z count as a-z, words end at ASCII white space.

    A text with fewer words than a shingle is one shingle; without words there is none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(words_each, len(words))
    sums = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        sums = mixed(sums * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(sums)])
    return np.unique(sums)


def registers_of(sorted_hashes: np.ndarray) -> np.ndarray:
    """The 256 compressed registers of a non-empty set of hashes."""
    lowest = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)
    first = np.searchsorted(sorted_hashes, lowest)
    full = np.append(first[1:], len(sorted_hashes)) > first
    rest = (sorted_hashes[first[full]] & np.uint64((1 << 56) - 1)).astype(np.float64) + 1.0
    mantissa, exponent = np.frexp(rest)
    out = np.zeros(REGISTERS, np.uint16)
    out[full] = ((57 - exponent) << MANTISSA_BITS | ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)
    if not full.all():
        sources = np.flatnonzero(full)
        out[~full] = out[sources[STAND_INS[np.ix_(~full, full)].argmin(1)]]
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal registers of the same band."""
    bands = REGISTERS // BAND_REGISTERS
    used = registers[: bands * BAND_REGISTERS].astype(np.uint64) + np.uint64(1)
    sums = (used * BAND_FACTORS[: len(used)]).reshape(bands, BAND_REGISTERS)
    return mixed(mixed(sums).sum(1) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def sketch_documents(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a digest of the whole set) and ``bands``."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        hashes = WordHashes()
        for row in rows:
            found = shingle_hashes(row["text"], words_each, hashes)
            sketch = {"doc_id": row["doc_id"], "n_shingles": len(found)}
            if len(found):
                sketch["set_id"] = xxhash.xxh3_128_digest(found.tobytes())
                sketch["bands"] = band_keys(registers_of(found)).tolist()
            yield {"set_id": None, "bands": None} | sketch

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, n_shingles long, set_id binary, bands array<long>", 1024)


def shingle_sets(docs: DataFrame, words_each: int) -> DataFrame:
    """``node`` (the document), its registers and its whole set of hashes."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        hashes = WordHashes()
        for row in rows:
            found = shingle_hashes(row["text"], words_each, hashes)
            yield {"node": row["doc_id"], "registers": registers_of(found).tobytes(), "hashes": found.tobytes()}

    return map_rows(docs.select("doc_id", "text"), make, "node long, registers binary, hashes binary", 256)


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    out = np.zeros((len(left), len(right)))
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (left, right)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    for start in range(0, len(shared), HASH_COLUMNS):
        columns = shared[start : start + HASH_COLUMNS]
        marks = []
        for (hashes, owners), sets in zip(sides, (left, right), strict=True):
            place = np.minimum(np.searchsorted(columns, hashes), len(columns) - 1)
            found = columns[place] == hashes
            mark = np.zeros((len(sets), len(columns)), np.float32)
            mark[owners[found], place[found]] = 1
            marks.append(mark)
        out += marks[0] @ marks[1].T
    return out


def links_between(left: list[dict], right: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Labels joined by links between sets of two blocks; enough of them to connect what is connected.

    Only sets that the register estimate puts within six standard deviations of
    the threshold, with some set of another label, are compared in full.
    """
    a, b = (np.array([np.frombuffer(x["registers"], np.uint16) for x in side]) for side in (left, right))
    sizes_a, sizes_b = (np.array([len(x["hashes"]) // 8 for x in side]) for side in (left, right))
    labels_a, labels_b = (np.array([x["label"] for x in side]) for side in (left, right))
    estimate = (np.array([(row == b).mean(1) for row in a]) - CHANCE) / (1 - CHANCE)
    goal = percent / 100
    margin = 6 * np.sqrt(goal * (1 - goal) / np.minimum(np.minimum.outer(sizes_a, sizes_b), REGISTERS))
    likely = (estimate >= goal - margin) & (labels_a[:, None] != labels_b)
    rows, columns = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
    if not len(rows):
        return
    common = common_counts([np.frombuffer(left[i]["hashes"], np.uint64) for i in rows], [np.frombuffer(right[j]["hashes"], np.uint64) for j in columns])
    union = np.add.outer(sizes_a[rows], sizes_b[columns]) - common
    linked = (100 * common >= percent * union) & likely[np.ix_(rows, columns)]
    joined: dict[int, int] = {}

    def root(label: int) -> int:
        while joined.get(label, label) != label:
            label = joined[label]
        return label

    for i, j in np.argwhere(linked).tolist():
        here, there = int(labels_a[rows[i]]), int(labels_b[columns[j]])
        if root(here) != root(there):
            joined[root(here)] = root(there)
            yield here, there


def compared(sides: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the labels of the blocks ``left`` and ``right`` of each row."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            for a, b in links_between(row["left"], row["right"], percent):
                yield {"a": a, "b": b}

    return staged(map_rows(sides.select("left", "right"), make, "a long, b long").distinct(), "links")


def leader_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each node with the smallest node of a bucket, of those the one it meets in most buckets."""
    leaders = staged(members.groupBy("bucket").agg(F.min("node").alias("leader")), "leaders")
    met = members.join(leaders, "bucket").filter("node <> leader").groupBy("node", "leader").count()
    best = staged(met.groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader")), "best")
    single = F.array(F.struct(F.col("node").alias("label"), "registers", "hashes"))
    left = sets.select("node", single.alias("left")).join(best, "node").select("leader", "left")
    return compared(left.join(sets.select(F.col("node").alias("leader"), single.alias("right")), "leader"), percent)


def placed_in_blocks(own: DataFrame) -> DataFrame:
    """``node``, ``cluster``, ``block`` and ``parts`` (about the cluster's number of blocks) for the sets of clusters.

    Sets with the same largest bucket (``home``) share a block, or some blocks
    of their own if they are many, so that few blocks have buckets in common.
    """
    share = F.greatest(F.sum(F.length("hashes")) / (8 * BLOCK_HASHES), F.count("*") / BLOCK_DOCUMENTS)
    homes = staged(own.groupBy("cluster", "home").agg(share.alias("share")), "homes")
    parts = homes.groupBy("cluster").agg(F.ceil(F.sum("share")).alias("parts"))
    slot = F.when(F.col("share") > 1, F.col("home")).otherwise(F.pmod(F.xxhash64("home"), "parts"))
    block = F.xxhash64("cluster", F.col("share") > 1, slot, F.pmod(F.xxhash64("node"), F.ceil("share")))
    found = own.select("node", "cluster", "home").join(homes, ["cluster", "home"]).join(parts, "cluster")
    return staged(found.select("node", "cluster", block.alias("block"), "parts"), "blocks")


def cluster_links(members: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Compare all components that meet in buckets.

    Those that meet directly or through others form a cluster. Its sets are cut
    into blocks, and blocks with a bucket in common are compared, so few rows
    carry many comparisons. The blocks of a large cluster are spread over tasks.
    """
    named = staged(labelled(members, labels, "node").withColumnRenamed("node_label", "label"), "named")
    mixed = named.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.count("*").alias("n")).filter("a < b")
    met = staged(named.join(mixed.drop("b"), "bucket"), "mixed")
    clusters = connected_components(met.select("a", F.col("label").alias("b")))
    homes = met.groupBy("node", "label").agg(F.max_by("bucket", F.struct("n", "bucket")).alias("home"))
    homes = homes.join(clusters.select(F.col("node").alias("label"), F.col("component").alias("cluster")), "label")
    own = staged(sets.join(homes, "node"), "clustered")
    blocks = placed_in_blocks(own)

    held = staged(met.join(blocks.filter("parts > 1"), "node").select("bucket", "block").distinct(), "held")
    pairs = held.join(held.withColumnRenamed("block", "other"), "bucket").filter("block < other")
    partners = pairs.select("block", "other").distinct().groupBy("block").agg(F.collect_list("other").alias("partners"))

    one_set = F.struct("label", "registers", "hashes")
    packed = own.drop("cluster").join(blocks, "node").groupBy("cluster", "block", "parts").agg(F.collect_list(one_set).alias("sets"))
    # Not stored as a table: its reader would load thousands of these large rows at once.
    slices = F.ceil(F.sqrt("parts"))
    left = packed.join(partners, "block", "left").withColumn("slice", F.pmod("block", slices)).withColumnRenamed("sets", "left")
    right = packed.select("cluster", F.col("block").alias("other"), F.col("sets").alias("right"), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
    return compared(left.join(right, ["cluster", "slice"]).filter("block = other or array_contains(partners, other)"), percent)


def labelled(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Add the component of the node in ``column`` as ``<column>_label``; a node without links is its own."""
    found = labels.select(F.col("node").alias(column), F.col("component").alias("found_label"))
    return df.join(found, column, "left").withColumn(f"{column}_label", F.coalesce("found_label", column)).drop("found_label")


def near_duplicates(docs: DataFrame, percent: int = 80, words_each: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``percent`` per cent; a component is named by its smallest doc_id,
    which is the one kept. Null, empty and blank texts are linked with nothing.
    Rows repeated in full are copies of one document, so all carry the same result.
    """
    sketches = staged(sketch_documents(docs, words_each), "sketches")
    classes = sketches.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    classes = staged(classes, "classes")
    keys = classes.select("node", F.explode("bands").alias("bucket"))
    shared = staged(keys.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "buckets")
    members = staged(keys.join(shared, "bucket").select("bucket", "node"), "members")
    crowd = members.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(crowd, "doc_id", "left_semi")
    sets = staged(shingle_sets(texts, words_each), "sets")

    labels = connected_components(leader_links(members, sets, percent))
    known = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.unionByName(cluster_links(members, sets, labels, percent)))

    of_set = labelled(classes.select("set_id", "node"), components, "node").select("set_id", F.col("node_label").alias("component_id"))
    result = sketches.select("doc_id", "n_shingles", "set_id").join(staged(of_set, "of_set"), "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def dedupe_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by two-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=80, words_each=2)
