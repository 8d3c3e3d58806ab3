"""Web pages, embeddings and the whole pipeline on small made-up rows."""

import random
import time

import numpy as np

import corpus_pipeline
from eventstate.llm import html_text, toxicity, vector_dedup
from eventstate.llm.suffix_order import suffix_order


def test_article_without_what_stands_beside_it(spark):
    page = (
        '<title>t</title><nav><a href="/">Home</a></nav><div class="sidebar">Most read, today</div>'
        '<div id=main><h1>Tides &amp; moons</h1><p>High water, as a rule,\n comes <b>twice</b> a day.<p>Low water follows.'
        '<script>var a = "</p>";</script></div><div class="comments"><p>Nice, thanks, all!</p></div><footer>(c)</footer>'
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.page_texts(pages).collect()}
    text = "Tides & moons\n\nHigh water, as a rule, comes twice a day.\n\nLow water follows."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_sections_of_uneven_length_stay():
    """A made-up page without an article element: a long section, short ones, a heading, a lead and a list of links."""
    parts = ["Tides", "A short lead.", "Water rises, and falls. " * 250, *(f"Part {i} is short, but counts. " * 20 for i in range(5))]
    parts = [part.strip() for part in parts]
    sections = "".join(f"<section><p>{part}</p></section>" for part in parts[2:])
    links = '<ul><li><a href="/a">Elsewhere</a></li><li><a href="/b">More</a></li></ul>'
    page = f"<body><div><h1>{parts[0]}</h1>{parts[1]}{sections}{links}</div><div class=related><p>Also read this.</p></div></body>"
    assert html_text.main_text(page) == "\n\n".join(parts)


def test_page_layouts_keep_the_article():
    """Made-up pages whose wrappers are named for what stands beside the article."""
    text = "High water, as a rule, comes twice a day.\n\nNobody, so far, has seen it otherwise."
    article = "".join(f"<p>{part}</p>" for part in text.split("\n\n"))
    beside = '<div class="cookie-banner"><p>We use cookies, as all do.</p></div><section class="comment-list"><p>Nice, thanks, all!</p></section>'
    for page in (
        f'<body class="has-sidebar">{article}{beside}</body>',
        f'<html class="header-fixed"><body class="comments-open"><div>{article}</div>{beside}</body></html>',
        f'<body><form action="x">{beside}<div>{article}<input name=a><button>Go</button></div></form></body>',
        f'<div class="page header" id="search"><main>{article}</main>{beside}</div>',
        f'<article>{article.replace("<p>Nobody", "<section id=social-policy><p>Nobody")}</section></article>{beside}',
    ):
        assert html_text.main_text(page) == text
    assert html_text.main_text(beside) == ""


def test_deeply_nested_pages_take_little_time():
    start = time.process_time()
    assert html_text.main_text("<div><p>a, b" * 8000).count("a, b") == 8000
    assert time.process_time() - start < 3


def test_odd_pages(spark):
    """No rows, repeated rows and further columns with the names of results."""
    rows = [(1, "u", "<p>a, b</p>", "x", 5)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    assert [tuple(r) for r in html_text.page_texts(pages).collect()] == [(1, "u", "a, b", 4)] * 2
    assert html_text.page_texts(pages.where("false")).count() == 0


def test_crowded_vectors_get_more_passes(spark, monkeypatch):
    """Vectors around one direction, with one small window, so that the first passes find few links."""
    monkeypatch.setattr(vector_dedup, "WINDOW", 4)
    monkeypatch.setattr(vector_dedup, "passes_needed", lambda vectors, least_cosine: 2)
    rng = np.random.default_rng(6)
    rows = 1.5 + rng.standard_normal((1200, 24))
    rows[600:] = rows[:600] + 0.5 * rng.standard_normal((600, 24))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = np.triu(unit @ unit.T >= 0.9, 1)
    given = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    label = {r.vec_id: r.component_id for r in vector_dedup.near_vectors(given).collect()}
    joined = [label[a] == label[b] for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near)))]
    assert len(joined) > 500 and np.mean(joined) > 0.98


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((400, 16))
    rows[200:300] = rows[:100] + 0.1 * rng.standard_normal((100, 16))
    rows[300:340] = rows[7]
    rows[340:] = rows[9] + 0.05 * rng.standard_normal((60, 16))
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    given = [(i, v) for i, v in enumerate(rows.tolist() + odd)]
    got = vector_dedup.near_vectors(spark.createDataFrame(given, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert [r.n_links for r in got] == near.sum(axis=1).tolist() + [0] * 5
    root = vector_dedup.join_groups(np.arange(400), *np.nonzero(near)).tolist()
    assert [r.component_id for r in got] == root + [400, 401, 402, 403, 404]
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_dedup.near_vectors(none).count() == 0


def test_suffixes_in_order_with_queues_on_disk():
    rng = random.Random(4)
    for _ in range(500):
        text = bytes(rng.randint(0, rng.choice((1, 3, 200))) for _ in range(rng.randint(0, 60)))
        assert list(suffix_order(text, held=5)) == sorted(range(len(text)), key=lambda i: text[i:])


def test_stages_take_odd_rows(spark, small_tables):
    """Each stage alone gets rows with NULLs, repeats and no words."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, "a b c", None, None, None), (1, "a b c", None, None, None), (2, None, "en", "x", 0), (None, "z", "en", "x", 1), (3, "a b c", "en", "x", 5)]
    for given in (rows, []):
        docs = spark.createDataFrame(given, schema)
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, small_tables)
            found = result.collect()
            assert name == "encoding" or result.columns == docs.columns
            if name == "exact dedup" and given:
                assert sorted(r.doc_id for r in found) == [1, 2]


def test_documents_stay_when_labels_tell_nothing(spark, scratch):
    """Made-up labels: none at all, only NULL, only toxic ones, and too few to tell any word."""
    docs = spark.createDataFrame([(i, f"some women met on day {i}") for i in range(12)], "doc_id long, text string")
    for name, toxic in (("none", None), ("null", "int(NULL)"), ("all", "1"), ("few", "int(doc_id % 2)")):
        labels = docs.selectExpr("doc_id", f"{toxic or 1} AS toxic").where("true" if toxic else "false")
        labels.write.parquet(f"{scratch}/labels-{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/labels-{name}").count() == 12
        assert toxicity.toxicity(docs, labels).where("predicted = 1 OR score >= 0.3").count() == 0


def test_whole_pipeline(spark, small_tables):
    tokens = corpus_pipeline.run(spark, small_tables)
    assert tokens.count() > 0 and tokens.where("n_tokens != size(token_ids)").count() == 0
