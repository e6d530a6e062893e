"""Quality, near-duplicate and personal-data operators on small rows made here."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from clicktide.llm import components, near_duplicates, personal_data, quality_model, quality_rules
from clicktide.llm.common import staged
from clicktide.llm.tagger import Tagger

DOCS = "doc_id long, text string, lang string, source string, label string, n_words int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", "x", 0) for i, t in enumerate(texts)], DOCS)


def sentence(chance, n=60):
    return " ".join("".join(chance.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def brute_components(texts, percent, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_long_chains_and_stars_are_joined_in_few_turns(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "staged", lambda df, label: stored.append(label) or staged(df, label))
    chain = [(i, i + 1) for i in range(300)]
    star = [(1500, 1000 + i) for i in range(300)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (4, None)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == dict.fromkeys(range(301), 0) | dict.fromkeys([*range(1000, 1300), 1500], 1000)
    assert stored.count("moves") <= 30


def test_components_equal_brute_force(spark):
    chance = random.Random(4)
    texts = ["", None, " \n", "one", "ONE", "one two", "Ünter"]
    for _ in range(12):
        words = sentence(chance).split()
        texts.append(" ".join(words))
        for _ in range(chance.randint(0, 8)):
            copy = list(words)
            for _ in range(chance.randint(0, 9)):
                copy[chance.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts), 80, 2).collect()}
    want = brute_components(texts, 80, 2)
    assert [rows[i].component_id for i in range(len(texts))] == want
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())
    assert near_duplicates.near_duplicates(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("block", [512, 5])
def test_pages_with_a_common_template_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    chance = random.Random(3)
    template, texts = sentence(chance).split(), []
    for i in range(120):
        words = list(template)
        for _ in range(chance.choice([0, 1, 6, 12, 20])):
            words[chance.randrange(60)] = sentence(chance, 1)
        texts.append(" ".join(words))
    rows = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame(spark, texts), 80, 2).collect()}
    assert [rows[i] for i in range(120)] == brute_components(texts, 80, 2)


def test_rules_count_exactly_and_use_group_fences(spark):
    chance = random.Random(5)
    clean = [sentence(chance) for _ in range(60)]
    noisy = " ".join(w + "###" for w in sentence(chance).split())
    again = "a b c d e f g\na b c d e f g\nother words here too"
    rows = sorted(quality_rules.judge_quality(frame(spark, [*clean, noisy, again, None, "few words"])).collect())
    assert all(r.kept for r in rows[:60])
    assert not rows[60].kept and not rows[60].base_failed and rows[60].n_symbols == 180
    assert (rows[61].n_words, rows[61].n_dup_lines, rows[61].n_repeat_words, rows[61].base_failed) == (18, 1, 14, True)
    assert rows[62].base_failed and rows[62].n_words == 0 and rows[63].base_failed


def test_source_that_is_half_junk_keeps_its_limits(spark):
    chance = random.Random(10)
    rows = []
    for lang, source, n in (("en", "clean", 300), ("en", "mixed", 120), ("de", "alone", 120)):
        for i in range(n):
            junk = source != "clean" and i % 2
            text = " ".join(w + "###" * (junk and k % 4 == 0) for k, w in enumerate(sentence(chance).split()))
            rows.append((len(rows), text, lang, source, "junk" if junk else "good", 0))
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in quality_rules.judge_quality(docs).filter("kept").collect()}
    assert kept == {r[0] for r in rows if r[4] == "good"}


def test_small_and_large_sources_are_judged_by_the_same_limits(spark):
    chance = random.Random(12)
    rows, kept = [], {}
    for source, n in (("few", 99), ("enough", 100), ("other", 400)):
        for i in range(n):
            # Two documents in each small source have signs that only other sources are used to.
            marked = (source != "other" and i < 2) or (source == "other" and i % 2)
            text = " ".join(w + "#" * (marked and k % 2 == 0) for k, w in enumerate(sentence(chance).split()))
            rows.append((len(rows), text, "en", source, "marked" if marked and source != "other" else "plain", 0))
    for row in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect():
        _, _, _, source, label, _ = rows[row.doc_id]
        kept.setdefault((source, label), set()).add(row.kept)
    assert kept["few", "marked"] == kept["enough", "marked"] == {False}
    assert kept["few", "plain"] == kept["enough", "plain"] == {True}


def test_classifier_separates_held_out_rows(spark):
    chance = random.Random(6)
    texts = [sentence(chance) if i % 2 else " | ".join(sentence(chance).upper().split()) for i in range(300)] + [None]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5000, 1), (7, None)], "doc_id long, quality int")
    rows = quality_model.score_quality(frame(spark, texts), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert len(rows) == 301 and len(held) > 30 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.97
    unlabelled = quality_model.score_quality(frame(spark, texts[:3]), labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_classifier_learns_rare_features_and_pairs():
    values = np.random.default_rng(0)
    x = np.zeros((4000, 4))
    x[:, 0] = values.random(4000)
    bad = values.random(4000) < 0.02
    x[bad, 1] = values.random(bad.sum())
    scores = quality_model.fit(x, (~bad).astype(float)).score(x)
    assert scores[bad].max() < 0.3 < 0.9 < scores[~bad].min()
    marks = values.random((4000, 2)) < 0.2
    x[:, 2:] = marks * (values.random((4000, 2)) + 0.1)
    same = marks[:, 0] == marks[:, 1]
    scores = quality_model.fit(x, same.astype(float)).score(x)
    assert np.mean((scores > 0.5) == same) > 0.99


def test_letters_of_all_scripts_are_described():
    found = dict(zip(quality_model.FEATURES, quality_model.features_of("これは 日本語 a", quality_model.WordHashes()), strict=True))
    assert found["non_ascii"] == 6 / 7 and found["symbols"] == 0 and found["word_length"] == 7 / 3


def test_empty_tables_and_null_ids(spark):
    docs, labels = frame(spark, ["one"]), spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    empty = docs.limit(0)
    assert quality_model.score_quality(empty, labels).count() == quality_rules.judge_quality(empty).count() == 0
    assert personal_data.find_personal_data(empty, None).count() == 0
    nameless = docs.selectExpr("cast(null as long) as doc_id", f"'{PRIVATE}' as text")
    assert personal_data.train_tagger(nameless) is not None
    assert [r.n_email for r in personal_data.find_personal_data(nameless, None).collect()] == [1]


def test_pipeline_stages_judge_rows_without_or_with_repeated_ids(spark, scratch):
    chance = random.Random(15)
    good = [sentence(chance, 80) for _ in range(60)]
    rows = [(i, text, "en", "s", "x", 80) for i, text in enumerate(good)]
    rows += [(None, sentence(chance, 80), "en", "s", "alone", 80), (3, "too short", "en", "s", "x", 2), (None, "too short", "en", "s", "x", 2)]
    rows += [rows[5]] * 3 + [(70, good[6] + " more", "en", "s", "x", 81), (None, good[7], None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = staged(stage(spark, docs, scratch), name.replace(" ", "-"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "label", "n_words"]
    kept = docs.collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == list(range(60))
    assert {r.text for r in kept if r.doc_id is not None} == set(good)
    assert [r.label for r in kept if r.doc_id is None] == ["alone"]
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert len(packed) == 61 and all(r.length <= 4096 for r in packed)


def test_pipeline_numbers_stored_documents_without_a_second_copy(spark, scratch, monkeypatch):
    copies = []
    monkeypatch.setattr(corpus_pipeline, "staged", lambda rows, label: copies.append(label) or staged(rows, label))
    frame(spark, ["one", "two", "two", None]).repartition(2).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    first, again = ({r[corpus_pipeline.ROW] for r in corpus_pipeline._numbered(docs).collect()} for _ in range(2))
    assert len(first) == 4 and first == again and copies == []
    # Rows repeated after reading share a place in the files, but not a number.
    twice = corpus_pipeline._numbered(docs.selectExpr("*", "explode(array(1, 2)) AS copy"))
    assert twice.select(corpus_pipeline.ROW).distinct().count() == 8 and copies == ["numbered"]


def test_pipeline_classifier_learns_from_documents_dropped_before(spark, scratch):
    chance = random.Random(9)
    docs = frame(spark, [sentence(chance) if i % 2 else " | ".join(sentence(chance).upper().split()) for i in range(300)])
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(280)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    # Of the bad documents, only some without a label have passed the stage before.
    passed = docs.filter("doc_id % 2 = 1 or doc_id >= 280")
    kept = {r.doc_id for r in corpus_pipeline.drop_by_score(spark, passed, scratch).collect()}
    assert kept == set(range(1, 300, 2))


# Addresses and numbers below are made up for the tests.
PRIVATE = "Mail a.b+c@mail.example.com, call +1 (407) 555-1234 or pay 4111 1111 1111 1111 from 10.0.0.255."


def test_base_spans():
    spans = [(PRIVATE[s:e], kind) for s, e, kind in personal_data.base_spans(PRIVATE)]
    assert spans == [("a.b+c@mail.example.com", "email"), ("+1 (407) 555-1234", "phone"), ("4111 1111 1111 1111", "card"), ("10.0.0.255", "ip")]
    assert personal_data.base_spans("x@y z@ @a.b 1.2.3.999 4111111111111112 +12 345") == []
    assert [s[:2] for s in personal_data.base_spans("a@b.c@d.e")] == [(0, 5)]
    assert personal_data.base_spans("9" * 200_000 + "a" * 200_000) == []


def test_tagger_gradients_match_differences():
    random_codes = np.random.default_rng(0)
    tagger, codes, gold = Tagger(3), random_codes.integers(0, 129, (6, 3)), random_codes.integers(0, 3, (6, 3))
    for name, slopes in tagger.gradients(codes, gold)[1].items():
        place = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        weight = tagger.weights[name][place]
        costs = []
        for change in (1e-5, -1e-5):
            tagger.weights[name][place] = weight + change
            costs.append(tagger.gradients(codes, gold)[0])
        tagger.weights[name][place] = weight
        assert abs((costs[0] - costs[1]) / 2e-5 - slopes[place]) < 1e-6


def test_tagger_adds_spans_and_masks(spark):
    chance = random.Random(8)
    number = lambda: f"{chance.randint(200, 999)}) {chance.randint(200, 999)}-{chance.randint(1000, 9999)}"
    texts = [f"{sentence(chance, 8)} +1 ({number()} {sentence(chance, 8)}" for _ in range(400)]
    hidden = [f"{sentence(chance, 8)} ({number()} {sentence(chance, 8)}" for _ in range(40)]
    tagger = personal_data.train_tagger(frame(spark, texts))
    docs = frame(spark, [*hidden, sentence(chance), None])
    rows = sorted(personal_data.find_personal_data(docs, tagger).collect())
    assert sum("phone" in r.spans for r in rows[:40]) >= 32
    assert all(r.n_phone == 0 for r in rows) and rows[40].spans == "" and rows[41].spans == ""
    masked = sorted(personal_data.mask_personal_data(frame(spark, [PRIVATE, None]), None).collect())
    assert masked[0].text == "Mail <email>, call <phone> or pay <card> from <ip>." and masked[1].text is None
    assert personal_data.train_tagger(docs.limit(0)) is None
