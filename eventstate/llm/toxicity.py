"""Toxicity scores from a classifier that does not react to who is mentioned.

A logistic regression over the words present in a text learns from labelled
documents.  Sentences of these documents that mention a group ("women",
"muslim", ...) are copied with another term of the same kind in its place, and
training penalises the squared change of the score between the two, so a neutral mention of
a group gains no weight however often it stands beside abuse.

Training uses a bounded sample of the labelled rows and runs in the session's
own process; tasks send it hashed words only.  Scoring reads every whole text
in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.llm.text import read_table

#: Terms that name people neutrally, by kind; within a kind each can stand for the others.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("disabled", "blind", "deaf"),
)
#: Labelled documents that training reads at most.
TRAINING_ROWS = 12_000
#: A word gets a weight if one class uses it so many times as often as the other ...
LEAST_LIFT = 4.0
#: ... and the difference is so many standard errors.
LEAST_EVIDENCE = 5.0
#: Score from which a text counts as toxic.
PREDICT_FROM = 0.3

_WORDS = re.compile(r"\w+")
_SENTENCES = re.compile(r"[.!?\n]+")


def word_codes(text: str | None) -> set[int]:
    """Hashes of the different words of a text, in lower case."""
    return {crc32(w.encode()) for w in set(_WORDS.findall((text or "").lower()))}


def term_swaps(text: str | None, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> set[tuple[int, int]]:
    """(term, replacement) hashes for every sentence of the text that names a group.

    Swapping one word for another changes a sentence's words by this pair alone.
    """
    kinds = {term: kind for kind in terms for term in kind}
    found = set()
    for sentence in _SENTENCES.split((text or "").lower()):
        words = set(_WORDS.findall(sentence))
        for term in words & kinds.keys():
            found |= {(crc32(term.encode()), crc32(o.encode())) for o in kinds[term] if o not in words}
    return found


def _telling_words(codes: np.ndarray, toxic: np.ndarray, toxic_rows: float, all_rows: int) -> np.ndarray:
    """Hashes of words that stand in one class's documents far more often than in the other's."""
    seen, place = np.unique(codes, return_inverse=True)
    in_toxic = np.bincount(place, toxic)
    in_clean = np.bincount(place) - in_toxic
    clean_rows = all_rows - toxic_rows
    share = (in_toxic + in_clean) / all_rows
    evidence = np.abs(in_toxic / toxic_rows - in_clean / clean_rows) / np.sqrt(
        np.maximum(share * (1 - share), 1 / all_rows) * (1 / toxic_rows + 1 / clean_rows)
    )
    lift = ((in_toxic + 0.5) / toxic_rows) / ((in_clean + 0.5) / clean_rows)
    return seen[(evidence >= LEAST_EVIDENCE) & (np.maximum(lift, 1 / lift) >= LEAST_LIFT)]


def train(
    rows: Sequence[tuple[np.ndarray, int]],
    swaps: Sequence[tuple[int, int]],
    ridge: float = 1e-4,
    fairness: float = 10.0,
    steps: int = 400,
) -> tuple[dict[int, float], float]:
    """Weights by word hash and the intercept.

    Only words that tell the classes apart get weights (see ``LEAST_LIFT``):
    long texts hold more words of any sort, which must not count.  Minimises log loss + ridge * |w|^2 + fairness * mean of (w[term] -
    w[replacement])^2 over ``swaps`` by gradient steps scaled for each weight.
    Both classes count as often as they occur, so a text without telling words
    scores as low as toxic texts are rare.  With no rows, or
    rows of one class only, the weights are empty and the intercept gives the
    share of that class.
    """
    labels = np.array([label for _, label in rows], dtype=np.float64)
    if len(rows) == 0 or labels.min() == labels.max():
        return {}, float(np.log((labels.sum() + 0.5) / (len(rows) - labels.sum() + 0.5)))
    codes = np.concatenate([c for c, _ in rows])
    docs = np.repeat(np.arange(len(rows)), [len(c) for c, _ in rows])
    named = np.array(sorted({c for pair in swaps for c in pair}), dtype=np.int64)
    vocabulary = np.union1d(_telling_words(codes, labels[docs], labels.sum(), len(labels)), named)
    place = np.minimum(np.searchsorted(vocabulary, codes), max(len(vocabulary) - 1, 0))
    known = vocabulary[place] == codes if len(vocabulary) else np.zeros(len(codes), bool)
    place, docs = place[known], docs[known]
    pairs = np.searchsorted(vocabulary, np.array(swaps, dtype=np.int64).reshape(-1, 2))

    weights, bias = np.zeros(len(vocabulary)), 0.0
    squares, bias_squares = np.full(len(vocabulary), 1e-12), 1e-12
    for _ in range(steps):
        margin = bias + np.bincount(docs, weights[place], minlength=len(labels))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        slope = np.bincount(place, error[docs], minlength=len(vocabulary)) + 2 * ridge * weights / len(vocabulary)
        if len(pairs):
            change = 2 * fairness * (weights[pairs[:, 0]] - weights[pairs[:, 1]]) / len(pairs)
            slope += np.bincount(pairs[:, 0], change, minlength=len(vocabulary))
            slope -= np.bincount(pairs[:, 1], change, minlength=len(vocabulary))
        squares += slope**2
        bias_squares += error.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(squares)
        bias -= 0.3 * error.sum() / np.sqrt(bias_squares)
    return dict(zip(vocabulary.tolist(), weights.tolist(), strict=True)), float(bias)


def held_out(id_col: str = "doc_id") -> F.Column:
    """Rows that training never sees: the CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def learn(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[dict[int, float], float]:
    """Classifier from the labelled rows of ``docs`` that are not held out.

    Of more than ``training_rows`` such rows, those with the least hashed ids
    are used.  Rows without a label are left out.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(training_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([np.array(sorted(word_codes(t)), dtype=np.uint32).tobytes() for t in texts], pa.binary()),
                    pa.array([np.array(sorted(term_swaps(t)), dtype=np.uint32).tobytes() for t in texts], pa.binary()),
                    batch.column(1),
                ],
                names=["words", "swaps", "toxic"],
            )

    # The sample has a fixed bound, so it may be broadcast and its features collected.
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "toxic")
        .mapInArrow(features, "words binary, swaps binary, toxic int")
        .toArrow()
        .to_pydict()
    )
    order = sorted(range(len(found["toxic"])), key=lambda i: (found["words"][i], found["toxic"][i]))
    rows = [(np.frombuffer(found["words"][i], dtype=np.uint32).astype(np.int64), found["toxic"][i]) for i in order]
    pairs = {tuple(p) for s in found["swaps"] for p in np.frombuffer(s, dtype=np.uint32).reshape(-1, 2).tolist()}
    return train(rows, sorted(pairs))


def _judge(
    texts: Sequence[str | None], weights: Mapping[int, float], bias: float, names: frozenset[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Score of each text, and whether it counts as toxic.

    A text is toxic only by its own words: a high intercept alone tells how
    common toxic texts were among the labelled ones, and ``names``, the terms for groups, say nothing.
    So the score of a text without words that speak for toxicity stays below ``PREDICT_FROM``.
    """
    margins, speaking = np.full(len(texts), bias), np.zeros(len(texts))
    for i, text in enumerate(texts):
        for code in sorted(word_codes(text)):
            weight = weights.get(code, 0.0)
            margins[i] += weight
            speaking[i] += 0.0 if code in names else weight
    scores = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
    scores = np.where(speaking > 0, scores, np.minimum(scores, 0.99 * PREDICT_FROM))
    return scores, scores >= PREDICT_FROM


def _judge_of(docs: DataFrame, model: tuple[Mapping[int, float], float]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    sent, bias = docs.sparkSession.sparkContext.broadcast({code: w for code, w in model[0].items() if w}), model[1]
    names = frozenset(crc32(term.encode()) for kind in IDENTITY_TERMS for term in kind)
    return lambda texts: _judge(texts.to_pylist(), sent.value, bias, names)


def score(docs: DataFrame, model: tuple[Mapping[int, float], float], text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, 0 to 1 and higher where toxic is likelier, and ``predicted``, 1 for toxic texts.

    The whole text counts; NULL and empty texts get the intercept's score and are not toxic.
    Columns of these names are replaced.
    """
    judge = _judge_of(docs, model)
    rest = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, toxic = judge(batch.column(text_col))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(toxic.astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"],
            )

    schema = docs.select(*rest).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*rest).mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: tuple[Mapping[int, float], float], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, as they are; all of them if the model knows no toxic words."""
    judge = _judge_of(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~judge(batch.column(text_col))[1]))

    return docs.mapInArrow(run, docs.schema)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``."""
    scored = score(docs.select("doc_id", "text"), learn(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from the labels beside them."""
    return toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
