"""Phrases, source differences and nearest neighbours against plain versions."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventstate.llm import collocations, neighbours, source_audit
from eventstate.llm.text import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n long, phrase string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(docs, least, longest, most):
    count, words_in = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang] += len(words)
            for k in range(1, longest + 1):
                count.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in count.items() if a >= least}
    longer = defaultdict(int)
    for (lang, *words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, *words[i : i + k])
                longer[inner] = max(longer[inner], a)
    found = defaultdict(list)
    for (lang, *words), a in frequent.items():
        if len(words) > 1 and longer[(lang, *words)] < a:
            cuts = []
            for k in range(1, len(words)):
                left, right = count[(lang, *words[:k])], count[(lang, *words[k:])]
                cuts.append((1000 * a * words_in[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, i + 1, p.decode(), -a, left, right, words_in[lang], -score)
        for lang, rows in found.items()
        for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most])
    )


def plain_audit(docs, least_docs, most):
    n, seen, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        n[lang, source].update(terms)
        seen[lang].update(set(terms))
        sources[lang].add(source)
    rows = []
    for lang, own in sources.items():
        kept = [t for t, k in seen[lang].items() if k >= least_docs]
        totals = {s: sum(n[lang, s][t] for t in kept) for s in own}

        def share(count, total):
            return 1 + 10**9 * (count + 5) // (total + 5 * len(kept))

        p = {s: {t: share(n[lang, s][t], totals[s]) for t in kept} for s in own}
        q = {t: share(sum(n[lang, s][t] for s in own), sum(totals.values())) for t in kept}
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own - {s}]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if n[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                rows += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(rows)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: few words in many orders, so phrases repeat, with blanks, marks and letters of all sorts."""
    rng = random.Random(8)
    words = ["the", "The", "sea", "Ähre", "ähre", "x1", "a-b", "\x00z", "of\x1fthe", "日本", "É"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", " ! "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " \n", "sea of words " * 20_000, "w" * 3_000_000] + [texts[0]] * 50
    rows = [(i % 300, t, (None, "en", "", "und")[i % 4], (None, "a", "b", "", "c")[i % 5], 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), rows


def test_phrases_of_odd_texts(odd_docs):
    docs, rows = odd_docs
    got = sorted(tuple(r) for r in collocations.collocations(docs, 7, 4, 60).collect())
    assert got == plain_collocations([(r[1], r[2]) for r in rows], 7, 4, 60)


def test_border_finds_what_the_sample_missed(odd_docs, monkeypatch):
    """The sample proposes nothing, and the filter is so small that it lets most phrases pass."""
    docs, rows = odd_docs
    want = sorted(tuple(r) for r in collocations.frequent_phrases(docs, 30).collect())
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", 1e9)
    assert sorted(tuple(r) for r in collocations.frequent_phrases(docs, 30).collect()) == want
    crowded, make = np.uint64(0x7FFFFFFF0FFFFFFF), collocations._filter_of
    monkeypatch.setattr(collocations, "_filter_of", lambda codes: make(codes) | crowded)
    assert sorted(tuple(r) for r in collocations.frequent_phrases(docs, 30).collect()) == want


def test_differences_of_odd_sources(odd_docs, monkeypatch):
    docs, rows = odd_docs
    monkeypatch.setattr(source_audit, "TERMS_IN_BLOCK", 2)
    got = sorted(tuple(r) for r in source_audit.source_audit(docs, 3, 4).collect())
    assert got == plain_audit([(r[1], r[2], r[3]) for r in rows], 3, 4)


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = [(r.text, r.lang, r.source) for r in read_table(spark, folder, "documents").collect()]
    got = sorted(tuple(r) for r in collocations.collocations_report(spark, folder).collect())
    assert got == plain_collocations([d[:2] for d in docs], 100, 5, 2000)
    got = sorted(tuple(r) for r in source_audit.source_audit_report(spark, folder).collect())
    assert got == plain_audit(docs, 30, 50)


def test_skyband_keeps_what_fewer_outdo():
    rng = np.random.default_rng(1)
    for size, k in ((0, 3), (900, 1), (3000, 7)):
        n, total = rng.integers(0, 40, size), rng.integers(0, 60, size)
        terms = [f"t{i}" for i in rng.permutation(size)]
        name = np.argsort(np.argsort(np.array(terms)))
        ahead = (n >= n[:, None]) & (total <= total[:, None]) & (name < name[:, None])
        assert sorted(source_audit.skyband(n, total, terms, k)) == np.flatnonzero(ahead.sum(axis=1) < k).tolist()


def plain_neighbours(vectors, queries, k):
    rows = np.array(list(vectors.values()))
    ids = np.array(list(vectors))
    found = {}
    for q in queries:
        gaps = np.sqrt(((rows - vectors[q]) ** 2).sum(axis=1))
        found[q] = sorted((g, i) for g, i in zip(gaps.tolist(), ids.tolist()) if i != q)[:k]
    return found


def test_neighbours_of_odd_vectors(spark):
    """Made-up vectors in distant clusters, with many copies, over several shards."""
    rng = np.random.default_rng(4)
    rows = 1000 + 50 * rng.integers(0, 6, (3000, 1)) + rng.standard_normal((3000, 12))
    rows[100:400] = rows[7]
    odd = [None, [], [0.0] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    given = [(i, v, "x") for i, v in enumerate(rows.tolist() + odd)] + [(5, rows[5].tolist(), "x"), (None, rows[5].tolist(), "x")]
    docs = spark.createDataFrame(given, "vec_id long, embedding array<double>, score string")
    got = neighbours.nearest_neighbours(docs, docs.where("vec_id % 20 = 0"), 10, shard_rows=800)
    by_query = defaultdict(list)
    for r in got.orderBy("query_id", "rank").collect():
        by_query[r.query_id].append((r.score, r.vec_id))
    want = plain_neighbours(dict(enumerate(rows)), range(0, 3000, 20), 10)
    assert by_query.keys() == want.keys() and all(len(v) == 10 for v in by_query.values())
    hits = [len({i for _, i in by_query[q]} & {i for _, i in want[q]}) for q in want]
    assert np.mean(hits) > 9.8
    assert by_query[120] == want[120]  # a copy among copies: distance 0, smallest ids first
    none = docs.where("false")
    assert neighbours.nearest_neighbours(none, docs).count() == neighbours.nearest_neighbours(docs, none).count() == 0


def test_neighbours_of_stored_vectors(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    stored = {r.vec_id: np.array(r.embedding, float) for r in read_table(spark, folder, "embeddings").collect()}
    want = plain_neighbours(stored, [i for i in stored if i % 100 == 0], 10)
    got = neighbours.nearest_neighbours_report(spark, folder).collect()
    assert len(got) == 10 * len(want)
    assert np.mean([(r.score, r.vec_id) in want[r.query_id] for r in got]) > 0.97
