"""Text operations on small made-up documents, against brute force."""

import math
import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventstate.llm import bpe, domain_score, exact_dedup, mixing, sentence_spans, simhash, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
PASSAGE = "The ferry left the harbour before dawn with forty crates of oranges. Nobody on the pier had seen the captain that week, nor his dog. "
LONG = "".join(f"word{i} grows, stops. " for i in range(4000))
#: Made-up rows: equal, blank, NULL, very long and nearly equal texts.
TEXTS = [
    None, "", " \t\n", "one", "One", "two words", "two\t \nwords", LONG, LONG, LONG + "end",
    PASSAGE + "First tail of its own.", "Another start altogether. " + PASSAGE, "a" * 450, "é<|endoftext|> ß  x's 12 ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 3 == 0 else f"s{i % 3}", None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_no_rows_give_no_rows(none):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        exact_dedup.exact_copies(none),
        simhash.near_duplicates(none),
        mixing.mix_sources(none),
        bpe.encode_and_decode(none, tokenizer),
        sentence_spans.drop_repeated_passages(none),
        substring_dedup.drop_repeated_strings(none),
        domain_score.cross_entropy_difference(none, none),
        toxicity.toxicity(none, none.selectExpr("doc_id", "1 AS toxic")),
    ):
        assert result.count() == 0


def test_exact_copies(docs):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {
        i: (ids[0], len(ids), i == ids[0], sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_copies(docs).collect()} == want


def test_copies_over_many_partitions(spark):
    """One text holds most rows, so its ids spread over several partitions."""
    many = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 10 = 0, string(id), 'same text') AS text")
    got = exact_dedup.exact_copies(many).where("text_sha256 = sha2('same text', 256)")
    assert got.select("keep_id", "group_size").distinct().collect() == [(1, 2700)]
    assert got.where("kept").count() == 1


def test_near_duplicates_link_within_three_bits(spark, docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[0].fingerprint == "0" * 16 and got[2].component_id == 0
    assert got[3].fingerprint == got[4].fingerprint and got[8].component_id == 7
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 1 << 63, 60).tolist()
    codes += [c ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for c in codes for k in (2, 3, 4)]
    codes = sorted(set(codes))
    links = simhash.near_links(spark.createDataFrame(list(enumerate(codes)), "id long, fingerprint long")).collect()
    root = np.arange(len(codes))
    a, b = zip(*[(i, j) for i, x in enumerate(codes) for j, y in enumerate(codes) if (x ^ y).bit_count() <= 3])
    want = simhash.join_groups(root, np.array(a), np.array(b))
    assert (simhash.join_groups(root, *np.array(links).T) == want).all()


def test_mix_meets_its_targets(docs, spark):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(TEXTS)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 400), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5.0, 2.0, 1.0), 1.5, 2.0).collect()}
    # a and the source without a name (weight 5 again) stop at twice their size; b and c share the rest 2 : 1, until c stops.
    assert got["a"] == 20 and got[None] == 180
    assert got["b"] == pytest.approx(2050 * 2 / 3) and got["c"] == pytest.approx(2050 / 3)


def test_tokens_equal_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    for row in bpe.encode_and_decode(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == known.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_repeated_strings(docs):
    assert_repeated_strings_go(docs, TEXTS)


def assert_repeated_strings_go(docs, texts):
    length = substring_dedup.LENGTH
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for row in substring_dedup.drop_repeated_strings(docs).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), dtype=bool)
        for i in range(len(own) - length + 1):
            if seen[own[i : i + length]] > 1:
                gone[i : i + length] = True
        assert (row.n_bytes, row.n_removed) == (len(own), gone.sum())
        assert bytes(row.kept) == np.frombuffer(own, np.uint8)[~gone].tobytes()


def test_common_line_amid_different_texts(spark, monkeypatch):
    """A made-up line gives one key more pieces than a shard may hold."""
    line, sort = sha256(b"line").hexdigest() + sha256(b"end").hexdigest() + " all rights reserved", substring_dedup.repeated_windows

    def sort_little(texts, length):
        assert sum(len(text) for text, _ in texts) < 9000
        return sort(texts, length)

    monkeypatch.setattr(substring_dedup, "repeated_windows", sort_little)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 3000)
    texts = [sha256(b"a%d" % (i // 2 if i < 20 else i)).hexdigest() + line + sha256(b"b%d" % i).hexdigest() * 3 for i in range(120)]
    assert_repeated_strings_go(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_repeated_passages_stay_once(docs):
    got = {r.doc_id: r for r in sentence_spans.drop_repeated_passages(docs).collect()}
    assert got[10].text == TEXTS[10] and got[11].text == "Another start altogether. "
    assert got[11].first_doc_ids == [10]
    assert got[7].n_removed == 0 and got[8].text == ""


def test_target_texts_score_higher(spark):
    rows = [(i, ("blue sky over the sea " if i % 2 else "9$7 #12 %% 40 ") * 9) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = dict(domain_score.cross_entropy_difference(docs, docs.where("doc_id % 4 = 1")).select("doc_id", "score").collect())
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if not i % 2)


def test_ngrams_do_not_depend_on_where_texts_are_cut(monkeypatch):
    def found():
        return [(first + i, code) for first, owner, codes in domain_score.ngrams(TEXTS) for i, code in zip(owner, codes)]

    whole = found()
    monkeypatch.setattr(domain_score, "PIECE", 997)
    assert found() == whole and len(whole) == sum(len((t or "").encode()) for t in TEXTS)


@pytest.mark.parametrize("common", [0, 50, domain_score.COMMON])
def test_scores_equal_a_plain_loop(spark, docs, monkeypatch, common):
    """However many n-grams tasks hold in memory."""
    monkeypatch.setattr(domain_score, "COMMON", common)
    repeated = docs.union(docs.where("doc_id = 10")).union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None)))
    targets = {5, 10, 12}
    texts = [(r.doc_id, re.sub("[A-Z]", lambda c: c[0].lower(), r.text or "").encode()) for r in repeated.collect()]
    grams = [(i, (b"\0" * 4 + text)[at : at + 5]) for i, text in texts for at in range(len(text))]
    sums = {i: [0, 0.0, 0.0] for i, _ in texts}
    for m, told in enumerate(([g for i, g in grams if i in targets], [g for _, g in grams])):
        counts = [Counter(g[5 - k :] for g in told) for k in range(1, 6)]
        seen = [Counter(g[5 - k : 4] for g in told) for k in range(1, 6)]
        losses = {}
        for gram in {g for _, g in grams}:
            chance = 1 / 256
            for k in range(1, 6):
                chance = (counts[k - 1][gram[5 - k :]] + 4 * chance) / (seen[k - 1][gram[5 - k : 4]] + 4)
            losses[gram] = -math.log(chance)
        for i, gram in grams:
            sums[i][m + 1] += losses[gram]
            sums[i][0] += m
    got = domain_score.cross_entropy_difference(repeated, spark.createDataFrame([(i,) for i in targets], "doc_id long")).collect()
    rows = {r[0]: tuple(r[1:]) for r in got}
    assert len(got) == len(rows) == len(sums)
    for i, (n, target, background) in sums.items():
        want = (n, target / max(n, 1), background / max(n, 1), (background - target) / max(n, 1))
        assert rows[i] == pytest.approx(want, abs=1e-9)


def test_toxicity_learns_abuse_and_not_who_is_named(spark):
    """Made-up sentences in which abuse often stands beside one group and never beside the other."""
    rows = [(i, f"topic{i % 7} the women are awful{i % 2}" if i % 4 == 0 else f"topic{i % 7} the men met") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    model = toxicity.learn(docs, labels)
    tests = spark.createDataFrame([(1, "the women met"), (2, "the men met"), (3, "you awful0"), (4, None)], docs.schema)
    got = {r.doc_id: r.score for r in toxicity.score(tests, model).collect()}
    assert abs(got[1] - got[2]) < 0.1 and got[3] > 0.5 > got[4]


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_report(spark, folder).join(truth, "doc_id").where("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    wrong = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) > 0.85 * len(caught) and sum(wrong) < 0.03 * len(wrong)
