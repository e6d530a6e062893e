"""Merkle manifest of a dataset: proves which documents are unchanged.

Every document is a leaf, a SHA-256 digest of its columns. The leaves of one
language form a tree, and the roots of these trees form one more. Nodes know
their position in their level, so a node's siblings are found by calculation:
they share a run of ``arity`` positions and differ by a shift inside it. Each
level is one round of equi-joins of the nodes with themselves, one per shift; the
first node of each run then emits the parent.

A document's path lists its siblings on every level. From the path and the
document alone anybody can compute the root again, without the other documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.common import read_table, staged

ARITY = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_STEPS = "CAST(ARRAY() AS ARRAY<STRUCT<left: STRING, right: STRING>>)"


def digest(*texts: Column) -> Column:
    """Hexadecimal SHA-256 of texts in a row."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(columns: dict[str, Column]) -> Column:
    """Digest of a document; lengths before the values keep neighbouring columns apart, and null differs from empty."""
    texts = [columns[name].cast("string") for name in LEAF_COLUMNS]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``position`` in their tree and ``n``, the tree's number of leaves.

    Rows are sorted by range over all tasks, so a tree with most of the rows is
    spread too. Only a count for each pair of task and tree is added up.
    """
    order = ["tree", "sort_id", "digest", "tie"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = staged(rows.drop("tie").withColumn("place", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("place", 33)
    runs = rows.groupBy("tree", task.alias("task")).agg(F.count("*").alias("size"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("task")) - F.col("size")
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    joined = rows.withColumn("task", task).join(runs, ["tree", "task"])
    return joined.withColumn("position", F.col("place") + F.col("shift")).drop("task", "place", "shift", "sort_id")


def parents(nodes: DataFrame, arity: int) -> DataFrame:
    """One row per run of siblings: ``tree``, ``parent`` (its position), ``n``, ``members`` and the parent's ``digest``.

    The first node of a run is joined with the nodes whose position, less their
    shift in the run, is its own. All joins have its keys, so its rows move once.
    """
    shifts = range(1, arity)
    joins = [
        f"LEFT JOIN {{nodes}} m{k} ON m{k}.tree = m0.tree AND m{k}.position - {k} = m0.position AND m{k}.position % {arity} = {k}"
        for k in shifts
    ]
    members = ", ".join(f"m{k}.digest" for k in range(arity))
    query = f"""SELECT m0.tree, m0.position div {arity} AS parent, m0.n, array_compact(array({members})) AS members
        FROM {{nodes}} m0 {" ".join(joins)} WHERE m0.position % {arity} = 0"""
    runs = nodes.sparkSession.sql(query, nodes=nodes)
    return runs.withColumn("digest", F.sha2(F.concat_ws("", "members"), 256))


def grow(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, from the leaves up, and each tree's root as ``tree`` and ``digest``."""
    most = nodes.agg(F.max("n")).first()[0] or 0
    levels, roots = [], [nodes.filter("n = 1").select("tree", "digest")]
    while most > 1:
        runs = staged(parents(nodes.filter("n > 1"), arity), "siblings")
        levels.append(runs)
        nodes = runs.select("tree", F.col("parent").alias("position"), F.expr(f"(n + {arity - 1}) div {arity}").alias("n"), "digest")
        roots.append(nodes.filter("n = 1").select("tree", "digest"))
        most = -(-most // arity)
    return levels, reduce(DataFrame.unionByName, roots)


def with_paths(nodes: DataFrame, levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """Nodes with the ``path`` to their tree's root, continued by the root's own ``path``.

    All other columns of ``roots`` are handed down. Paths grow from the root
    to the leaves, so what siblings share is computed and moved once for a run.
    """
    handed = [c for c in roots.columns if c not in ("tree", "path")]

    def below(rows: DataFrame, runs: DataFrame, position: str) -> DataFrame:
        """Rows at ``position`` under the runs they belong to, with one more step in the path."""
        runs = runs.select("tree", F.col("parent").alias("run"), F.col("members").alias("siblings"), "path", *handed)
        found = rows.withColumn("run", F.expr(f"{position} div {arity}")).join(runs, ["tree", "run"])
        slot = (F.col(position) % arity).cast("int")
        step = F.struct(
            F.concat_ws("", F.slice("siblings", F.lit(1), slot)).alias("left"),
            F.concat_ws("", F.slice("siblings", slot + 2, F.lit(arity))).alias("right"),
        )
        return found.withColumn("path", F.concat(F.array(step), "path")).drop("run", "siblings")

    runs = None
    for level in reversed(levels):
        level = level.select("tree", "parent", "n", "members")
        top = level.filter(F.col("n") <= arity).join(roots, "tree")
        runs = top if runs is None else top.unionByName(below(level.filter(F.col("n") > arity), runs, "parent"))
    alone = nodes.filter("n = 1").join(roots, "tree")
    return alone if runs is None else alone.unionByName(below(nodes.filter("n > 1"), runs, "position"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda so_far, step: digest(step["left"], so_far, step["right"]))


def merkle_manifest(leaves: DataFrame, arity: int = ARITY) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with ``doc_id``, ``lang`` and ``leaf``.

    The leaves of a language ascend by ``doc_id`` (null first), equal ids by
    digest; rows repeated in full are leaves of their own. Languages ascend
    bytewise, null first. A run of ``arity`` nodes, or what is left at the end,
    becomes one node of the next level until one node remains; a single leaf is
    its tree's root. Further columns of ``leaves`` stay, except for names used
    here (``tree``, ``position``, ``n``, ``digest`` and the like). No rows give no rows.
    """
    # Marks before the language keep the bytewise order and tell null from any text.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    rows = leaves.select("*", tree.alias("tree"), F.col("leaf").alias("digest"), F.col("doc_id").alias("sort_id"), F.monotonically_increasing_id().alias("tie"))
    nodes = staged(placed(staged(rows, "digests")), "placed")
    levels, subroots = grow(nodes, arity)

    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("sort_id"), "digest", F.lit(0).alias("tie"), F.col("tree").alias("language"))
    tops = staged(placed(tops), "subroots")
    top_levels, root = grow(tops, arity)
    root = root.select("tree", F.expr(NO_STEPS).alias("path"), F.col("digest").alias("root"))
    tops = with_paths(tops, top_levels, root, arity).select(F.col("language").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return with_paths(nodes, levels, staged(tops, "subroot-paths"), arity).select(*leaves.columns, "subroot", "root", "path")


def audit_documents(docs: DataFrame, changed_text: Column, arity: int = ARITY) -> DataFrame:
    """Build the manifest of ``docs`` and check against it what the documents would be with ``changed_text``.

    ``changed_text`` is null where a document is unchanged. Returns per document
    ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of its siblings on
    all levels), ``folded_root`` (root computed from the checked text and the path) and ``verified``.
    """
    columns = {name: docs[name] for name in LEAF_COLUMNS}
    changed = F.when(changed_text.isNotNull(), leaf_digest(columns | {"text": changed_text}))
    leaves = docs.select(F.col("doc_id").cast("long"), "lang", leaf_digest(columns).alias("leaf"), changed.alias("changed_leaf"))
    siblings = F.transform("path", lambda step: F.concat(step["left"], step["right"]))
    found = merkle_manifest(leaves, arity).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
        folded(F.coalesce("changed_leaf", "leaf"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, tried on a third of them with their capitals A-Z lower-cased."""
    docs = read_table(spark, tables_dir, "documents")
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    return audit_documents(docs, F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered))
