"""Archives, page text and neighbour search on small rows made here."""

import time

import numpy as np
import pytest

from clicktide.llm import html_text, neighbours, warc
from clicktide.session import fresh_dir

PAGES = "page_id long, url string, html string, payload string, path string"


def test_archives_round_trip_in_small_ranges(spark):
    texts = [None, "", "é" * 5000, "same", "same", "\x1f\x8b\x08WARC/1.1" * 50, *[f"<p>{i}</p>" * i for i in range(60)]]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\n" if i else None, t, "x", "y") for i, t in enumerate(texts)], PAGES)
    archives = warc.write_archives(pages, fresh_dir(spark, "warc"))
    rows = sorted(warc.read_archives(archives, range_bytes=97).collect(), key=lambda r: r.page_id)
    assert [r.page_id for r in rows] == list(range(len(texts)))
    for r, text in zip(rows, texts, strict=True):
        payload = (text or "").encode()
        last = max(i for i, t in enumerate(texts) if (t or "") == (text or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if last == r.page_id else ("revisit", last))
        assert r.payload is None or bytes(r.payload) == payload
    assert warc.read_archives(warc.write_archives(pages.limit(0), fresh_dir(spark, "warc"))).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies and like to talk about them at great length, again and again.</div>
<div id=story-{n}><h2>Head &amp; tail</h2><p><b>First<br>line <!-- no -->here<p>Second&nbsp; one<ul><li>a<li>b</ul>
<form><p>Write to us</form><div class="comments"><p>I disagree strongly, and so does everybody else I know.</div></div><footer>end</footer>"""


def test_host_agrees_on_the_article(spark):
    odd = PAGE.replace("story-{n}", "story-9").replace("Second", "Third")
    rows = [(i, f"http://h.example/{i}", PAGE.replace("{n}", str(i)), "x", "y") for i in range(4)]
    rows += [(7, "http://H.example/7", odd, "x", "y"), (8, None, None, "x", "y"), (9, "no address", "just text < more", "x", "y")]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[0].text == "Head & tail\n\nFirst line here\n\nSecond one\n\na\n\nb"
    assert found[7].text == found[0].text.replace("Second", "Third")
    assert found[8].text == "" and found[9].text == "just text < more" and found[0].n_chars == len(found[0].text)


LONG = "The river rose for three days before the bridge was closed to all traffic. " * 4


@pytest.mark.parametrize("page", [
    '<div class="site has-sidebar"><div class="sidebar">Old posts</div><div class="text"><p>{}</p></div></div>',
    '<article class="post comments-open"><p>{}</p><div class="comments"><p>I disagree.</p></div></article><div>About us</div>',
    '<div class="has-sidebar"><div class="header-fixed"><p>{}</p></div><ol class="comments">' + f'<li class="comment">{LONG}</li>' * 5 + "</ol></div>",
    f'<div class="text"><p>{{}}</p></div><div class="cookie-notice">{LONG * 3}</div>',
    '<article class="overflow-hidden rounded"><p>{}</p><p hidden>Draft</p><p class=a hidden="">Draft</p></article>',
    '<div class="overflow-hidden relative"><p>{}</p></div><div hidden class="text"><p>Hidden text</p></div>',
])
def test_classes_do_not_hide_the_article(page):
    assert html_text.main_text(page.format(LONG), None) == LONG.strip()


@pytest.mark.parametrize("inner", [
    '<h1>Flood</h1><p>A short lead.</p><div class="body"><p>{}</p></div>',
    '<section class="a"><p>Flood</p></section><section class="b"><p>A short lead.</p></section><section class="c"><p>{}</p></section>',
])
@pytest.mark.parametrize("outer", ["article", "div"])
def test_heading_lead_and_short_sections_belong_to_the_article(inner, outer):
    links = "<div>" + "<p><a href=x>Another story</a></p>" * 5 + "</div>"
    page = f"<body>{links}<{outer}>{inner.format(LONG)}</{outer}></body>"
    assert html_text.main_text(page, None) == f"Flood\n\nA short lead.\n\n{LONG.strip()}"


@pytest.mark.parametrize("part", ["<a b='x\"><i c=\"y>", "<a", "<a b=\">'<c ", "<!x", "<div class=x>text ", "<b>x<hr></i>", "<li>x<ul>"])
def test_long_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)), None)
    assert time.process_time() - start < 20


def test_tags_without_an_end_are_text():
    assert html_text.main_text("<p>one <b two 'three", None) == "one <b two 'three"
    assert html_text.main_text("<p title='a>b'>one</p>", None) == "one"


def test_pages_without_an_id_and_empty_tables(spark):
    pages = spark.createDataFrame([(None, "http://a.example/", "<p>one", "x", "y"), (None, None, "<p>one", "x", "y"), (3, None, "<p>one", "x", "y")], PAGES)
    rows = warc.read_archives(warc.write_archives(pages, fresh_dir(spark, "warc"))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in rows) == [(0, "response", None), (0, "response", None), (3, "response", None)]
    assert [r.text for r in html_text.extract_text(pages).collect()] == ["one"] * 3
    assert html_text.extract_text(pages.limit(0)).count() == 0
    assert neighbours.find_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_recall_does_not_depend_on_the_width(spark):
    values = np.random.default_rng(5).normal(size=(3000, 256))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.find_neighbours(rows, query_every=60).collect()}
    scores = values[::60] @ values.T
    scores[np.arange(50), np.arange(0, 3000, 60)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([(60 * i, j) in found for i, near in enumerate(best.tolist()) for j in near]) >= 0.9


def test_neighbours_have_high_recall_and_exact_scores(spark):
    random_values = np.random.default_rng(2)
    values = random_values.normal(size=(800, 16)) * random_values.uniform(0.5, 2, (800, 1))
    values[100:160] = values[100]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(values)]
    rows += [(800, None, 1.0), (820, [0.0] * 16, 1.0), (840, [None] * 16, 1.0), (860, [float("nan")] * 16, 1.0), (0, values[0].tolist(), 1.0)]
    found = neighbours.find_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")).collect()
    hits = 0
    for query in range(0, 800, 20):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        scores = values @ values[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(800), -np.round(scores, 9)))[:20]
        assert [r.rank for r in mine] == list(range(1, 21)) and query not in {r.vec_id for r in mine}
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
    assert hits / (40 * 20) >= 0.9


@pytest.mark.parametrize("lengths", ["one long", "few long", "spread"])
def test_neighbours_of_vectors_with_different_lengths(spark, lengths):
    random_values = np.random.default_rng(3)
    values = random_values.normal(size=(3000, 64))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    if lengths == "spread":
        values *= np.exp(random_values.normal(size=(3000, 1)))
    else:
        values[7 : 8 if lengths == "one long" else 37] *= 10
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.find_neighbours(rows).collect()}
    scores = values[::20] @ values.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([(20 * i, j) in found for i, near in enumerate(best.tolist()) for j in near]) >= 0.9
