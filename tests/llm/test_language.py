"""Language identification by accuracy on rows it has not learned from."""

import random

import numpy as np

from clicktide.llm import language

DOCS = "doc_id long, text string, lang string, lang_pred string, score int, held_out int"
# Made-up syllables; related languages share most of theirs.
SYLLABLES = {
    "de": "sch ein und ver ung ich zen ber", "nl": "sch een und ver ing ijk zen ber",
    "es": "cion que los ar es do la mente", "pt": "cao que los ar es do la mente", "xx": "жы ща ло ки ру на",
}


def text_in(chance, lang, words=40):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(chance.choice(parts) for _ in range(3)) for _ in range(words))


def corpus(spark, count=600):
    chance = random.Random(2)
    langs = [chance.choice([*SYLLABLES, "de", "de"]) for _ in range(count)]
    rows = [(i, text_in(chance, lang), lang, "x", 0, 0) for i, lang in enumerate(langs)]
    odd = [(5000, None), (5001, ""), (5002, "12 345 !?"), (5003, "Schein " * 100_000), (5004, "A"), (None, text_in(chance, "es"))]
    return spark.createDataFrame(rows + [(i, text, None, "x", 0, 0) for i, text in odd] + rows[:1] * 2, DOCS)


def test_held_out_documents_are_told_apart(spark):
    docs = corpus(spark)
    model = language.train_languages(docs, rows=60)
    assert model.families == {"germanic": ["de", "nl"], "romance": ["es", "pt"], "xx": ["xx"]}
    found = language.identify_languages(docs, model).collect()
    true = {row.doc_id: row.lang for row in docs.collect()}
    held = [row.lang_pred == true[row.doc_id] for row in found if row.held_out and true[row.doc_id]]
    assert len(found) == 608 and len(held) > 60 and np.mean(held) > 0.97
    odd = {row.doc_id: row for row in found if true[row.doc_id] is None}
    assert {(odd[i].lang_pred, odd[i].score) for i in (5000, 5001, 5002)} == {("und", 0.0)}
    assert odd[5003].lang_pred == "de" and odd[5004].lang_pred in SYLLABLES and odd[None].lang_pred == "es"
    assert all(0 <= row.score <= 1 for row in found) and len({row for row in found if row.doc_id == 0}) == 1


def test_labels_of_held_out_rows_are_never_learned(spark):
    docs = corpus(spark)
    sample = language.training_rows(docs, 1000).collect()
    held = {row.text for row in docs.filter(language.held_out()).collect()}
    assert sample and not held & {row.text for row in sample}


def test_one_language_and_none(spark):
    docs = corpus(spark).filter("lang = 'es' or doc_id = 5000")
    alone = language.identify_languages(docs, language.train_languages(docs)).collect()
    assert {(row.lang_pred, row.score) for row in alone if row.doc_id != 5000} == {("es", 1.0)}
    nothing = language.train_languages(docs.limit(0))
    assert {row.lang_pred for row in language.identify_languages(docs, nothing).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), nothing).count() == 0


def test_counts_do_not_depend_on_chunks(monkeypatch):
    text = text_in(random.Random(1), "xx", 300)
    whole = language.describe(text)
    monkeypatch.setattr(language, "CHUNK_CHARS", 100)
    assert whole @ language.describe(text) > 0.99
