"""The Merkle manifest against a plain in-memory tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clicktide.llm import merkle

# Columns beyond those of documents have names that the operator uses itself.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, position int, n int, digest string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves, arity):
    """Root of a list of digests, and for each the siblings before and after it, level by level."""
    paths, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        parents, below = [], []
        for start in range(0, len(leaves), arity):
            run = leaves[start : start + arity]
            for k in range(len(run)):
                for i in under[start + k]:
                    paths[i].append((run[:k], run[k + 1 :]))
            parents.append(digest(*run))
            below.append([i for group in under[start : start + arity] for i in group])
        leaves, under = parents, below
    return leaves[0], paths


def plain_audit(rows, changed, arity):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row, row[1]), row))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = []
    for lang in order:
        leaves = sorted(trees[lang], key=lambda leaf: leaf[:3])
        built.append((leaves, *plain_tree([leaf[2] for leaf in leaves], arity)))
    root, upper = plain_tree([subroot for _, subroot, _ in built], arity)
    out = []
    for (leaves, subroot, paths), rest in zip(built, upper, strict=True):
        for (_, _, leaf, row), path in zip(leaves, paths, strict=True):
            text = changed(row)
            so_far, path = leaf if text is None else leaf_of(row, text), path + rest
            for left, right in path:
                so_far = digest(*left, so_far, *right)
            proof = digest(*[sibling for left, right in path for sibling in left + right])
            out.append((row[0], leaf, subroot, root, proof, so_far, so_far == root))
    return sorted(out, key=str)


@pytest.mark.parametrize(("arity", "count"), [(2, 23), (8, 150), (8, 1)])
def test_every_digest_equals_a_plain_tree(spark, arity, count):
    chance = random.Random(count)
    texts = ["", None, "Ünter Den", "same", "Long Words " * 5000]
    rows = [(i, chance.choice(texts), chance.choice(["en", "en", "en", "é", "EN", None]), None if i % 5 else "s", i, "x", 0, 0, "x") for i in range(count)]
    rows += [rows[0]] * 3 + [(None, "No Id", "en", "s", 1, "x", 0, 0, "x"), (9000, "Alone", "zz", "s", 1, "x", 0, 0, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text"))
    found = merkle.audit_documents(docs, changed, arity).collect()
    want = plain_audit(rows, lambda row: row[1].lower() if row[1] is not None and row[0] is not None and row[0] % 2 == 0 else None, arity)
    assert sorted(map(tuple, found), key=str) == want
    assert {row[-1] for row in want} == {True, False}


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(5, "Text", "en", "s", 4, "x", 0, 0, "x")], DOCS)
    row = merkle.audit_documents(docs, F.lit(None).cast("string")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest("")
    assert merkle.audit_documents(docs.limit(0), F.lit(None).cast("string")).count() == 0
