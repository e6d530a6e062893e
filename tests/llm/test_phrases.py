"""Collocations against counting every phrase in memory."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from clicktide.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, f int, n int, score int"


def plain_phrases(rows, least, top):
    counts, words, out = {}, Counter(), []
    for text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            count.update(tuple(found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            longer = [b for other, b in frequent.items() if len(other) > len(phrase) and phrase in (other[:2], other[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def texts(seed, count=300):
    chance = random.Random(seed)
    made = []
    for _ in range(count):
        words = [chance.choice(["of", "The", "in", "new york", "é", "New York City", "x\xa0y", "\x1c", "a\tb"]) + chance.choice(["", "", "", ",", "\n", ". "]) for _ in range(20)]
        made.append((" ".join(words), chance.choice(["en", "en", "en", "de", None])))
    return [*made, *made[:1] * 40, (None, "en"), ("", "fr"), (" ,.\n", "fr"), ("One long text " * 20_000, "de")]


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_equal_plain_counts(spark, top):
    rows = texts(top)
    docs = spark.createDataFrame([(i, text, lang, "x", 0, 0, 0) for i, (text, lang) in enumerate(rows)], DOCS)
    assert sorted(map(tuple, phrases.mine_phrases(docs, least=10, top=top).collect())) == plain_phrases(rows, 10, top)


def test_small_tries_burst_and_spill_without_loss(spark, monkeypatch):
    rows = texts(5)
    want = Counter()
    for text, _ in rows:
        for piece in b" ".join(phrases.words_of((text or "").encode())).split(b"\xff"):
            words = piece.split()
            want.update(b" ".join(words[i : i + 3]) for i in range(len(words) - 2))
    monkeypatch.setattr(phrases, "BURST_PHRASES", 3)
    counter, found = phrases.LanguageCounter("en", 3, None), Counter()
    for start in range(0, len(rows), 10):
        counter.add([(text or "").encode() for text, _ in rows[start : start + 10]])
        for run in counter.spill(50):
            assert run == sorted(run)
            found.update(dict(run))
        assert counter.trie.size <= 50
    for run in counter.spill(0):
        found.update(dict(run))
    assert found == want and counter.trie.size == 0 and len(counter.ids) == 1


def test_rare_phrases_are_not_stored(spark):
    rows = [(i, "new york city" if i < 10 else "new york", "en", "x", 0, 0, 0) for i in range(15)]
    stored = phrases.count_phrases(spark.createDataFrame(rows, DOCS), 2, least=11)
    assert [tuple(r) for r in stored.collect()] == [("en", "new york", 15)]
    assert spark.read.parquet(*stored.inputFiles()).count() == 1


def test_phrases_with_the_same_first_word_share_rows_until_they_are_merged(spark):
    rows = [(i, ", ".join(f"the {k}, a {k} b" for k in range(500)), "en", "x", 0, 0, 0) for i in range(3)]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    for length, tail in ((2, ""), (3, " b")):
        found = phrases.count_phrases(docs, length, common=frozenset([("en", b"a")]))
        want = {f"a {k}{tail}": 3 for k in range(500)}
        if length == 2:
            want |= {f"the {k}": 3 for k in range(500)} | {f"{k} b": 3 for k in range(500)}
        assert {r.phrase: r.f for r in found.collect()} == want
    run = [(b"the %d" % k, 1 + k % 2) for k in range(500)]
    assert len(phrases.packed(run, 2, False)) == 2
    spread = phrases.packed(run, 2, True)
    assert len(spread) <= 2 * phrases.SLOTS and len({slot for _, slot, _, _ in spread}) == phrases.SLOTS
    assert sorted((head + b" " + tail, f) for head, _, f, tails in spread for tail in tails.split(b"\n")) == sorted(run)


def test_common_words_are_few(spark):
    table = spark.createDataFrame([("en", "the", 5000), ("de", "é", 2000), *[("en", f"w{i}", 1) for i in range(2000)]], "lang string, phrase string, f long")
    assert phrases.common_words(table) == {("en", b"the"), ("de", "é".encode())}
    assert phrases.common_words(table.limit(0)) == frozenset()


def test_products_beyond_64_bits(spark):
    counts = [("en", "a", 9 * 10**14), ("en", "b", 7 * 10**14), ("en", "a b", 6 * 10**14 + 1)]
    table = spark.createDataFrame(counts, "lang string, phrase string, f long")
    row = phrases.scored({1: table.filter("phrase != 'a b'"), 2: table.filter("phrase = 'a b'")}, 2).first()
    assert row.score == 10**6 * (6 * 10**14 + 1) ** 2 // (9 * 10**14 * 7 * 10**14)


def test_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_table_holds_all_phrases_given(spark):
    table = spark.createDataFrame([("en", f"w{i} é", 10) for i in range(3000)], "lang string, phrase string, f long")
    bits = phrases.bit_table(table)
    assert 2990 <= int(np.unpackbits(bits).sum()) <= 3000
