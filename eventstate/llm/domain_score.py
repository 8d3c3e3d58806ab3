"""Cross-entropy difference: how much a text reads like a target corpus.

Two n-gram models are counted, one over the target documents and one over all documents as
background.  They share one vocabulary, the 256 bytes of UTF-8, and the same smoothing.  A
document's score is its mean loss per byte under the background less that under the
target, so texts like the target score higher.

The counts are a table with a row for every n-gram of the corpus, so the models grow with it and no
two n-grams share a count.  Losses are worked out once for each n-gram.  Tasks hold a fixed number of
the most frequent ones in memory; documents look up all others by a join, which so has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.llm.text import read_table, written
from eventstate.llm.words import chunks

#: Length of the longest n-grams in bytes, at most 5: the number of a text stands beside them in 64 bits.
ORDER = 5
#: Weight of the shorter n-gram's estimate, in observations.
PRIOR = 4.0
#: Most frequent n-grams that tasks hold in memory, at 24 bytes each.
COMMON = 1 << 20
#: Bytes handled at once.
PIECE = 1 << 21

_TEXT_BITS = 23


def ngrams(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of n-grams as ``(number of a first text, text of each from there on, code of each)``.

    One n-gram ends at each byte; its code has that byte lowest, and zeros for places before the text.
    """
    for first, data, offsets in chunks(texts):
        padded = np.concatenate([np.zeros(ORDER - 1, dtype=np.uint8), data])
        for start in range(0, len(data), PIECE):
            place = np.arange(start, min(start + PIECE, len(data)))
            owner = np.searchsorted(offsets, place, side="right") - 1
            behind = place - offsets[owner]
            codes = np.zeros(len(place), dtype=np.int64)
            for k in range(ORDER):
                back = padded[start + ORDER - 1 - k :][: len(place)]
                codes |= np.where(behind >= k, back, 0).astype(np.int64) << (8 * k)
            inside = np.ones(len(place), dtype=bool)
            breaks = offsets[1:] - 1 - start  # between texts
            inside[breaks[(breaks >= 0) & (breaks < len(place))]] = False
            yield first + int(owner[0]), (owner - owner[0])[inside], codes[inside]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(gram, background, target)`` from ``docs (text, is_target)``; all of its texts are background."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, owner, codes in ngrams(text.as_py() for text in batch.column(0)):
                for column, part in enumerate((codes, codes[is_target[first + owner]])):
                    grams, n = np.unique(part, return_counts=True)
                    counts = [np.zeros_like(n), np.zeros_like(n)]
                    counts[column] = n
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (grams, *counts)], names=["gram", "background", "target"])

    counted = docs.select("text", "is_target").mapInArrow(run, "gram long, background long, target long")
    return counted.groupBy("gram").agg(F.sum("background").alias("background"), F.sum("target").alias("target"))


def ngram_losses(counts: DataFrame) -> DataFrame:
    """``(gram, background, target_loss, background_loss)``: the loss in nats of the last byte after those before it.

    The chance of a byte after its context is counted / seen, mixed with the
    estimate of the next shorter n-gram; the shortest falls back to 1/256.
    """
    models = ("target", "background")
    chances = None
    for k in range(1, ORDER + 1):
        sums = [F.sum(m).alias(m) for m in models]
        grams = counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("gram")).agg(*sums)
        # No context has more than 256 bytes after it, so these joins have no hot keys.
        context = F.shiftright("gram", 8).alias("context")
        seen = grams.groupBy(context).agg(*[F.sum(m).alias(f"seen_{m}") for m in models])
        found = grams.withColumn("context", context).join(seen, "context")
        if chances is None:
            found = found.withColumns({f"shorter_{m}": F.lit(1 / 256) for m in models})
        else:
            shorter = chances.select(F.col("gram").alias("ending"), *[F.col(f"chance_{m}").alias(f"shorter_{m}") for m in models])
            found = found.withColumn("ending", F.col("gram").bitwiseAND(F.lit((1 << 8 * (k - 1)) - 1))).join(shorter, "ending")

        def chance(model: str) -> Column:
            return (F.col(model) + PRIOR * F.col(f"shorter_{model}")) / (F.col(f"seen_{model}") + PRIOR)

        chances = found.select("gram", *models, *[chance(m).alias(f"chance_{m}") for m in models])
    return chances.select("gram", "background", *[(-F.log(f"chance_{m}")).alias(f"{m}_loss") for m in models])


def _look_up(docs: DataFrame, losses: DataFrame) -> DataFrame:
    """Sums of losses as ``(doc_id, n, target_loss, background_loss)``, one row or more for a document."""
    common = losses.orderBy(F.desc("background"), "gram").limit(COMMON).toArrow().sort_by("gram")
    held = docs.sparkSession.sparkContext.broadcast(
        [common.column(name).to_numpy() for name in ("gram", "target_loss", "background_loss")]
    )

    def rows(ids: pa.Array, grams: pa.Array | None, n: np.ndarray, target: np.ndarray, background: np.ndarray) -> pa.RecordBatch:
        grams = pa.nulls(len(ids), pa.int64()) if grams is None else grams
        columns = [ids, grams, pa.array(n, pa.int64()), *(pa.array(loss, pa.float64()) for loss in (target, background))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "gram", "n", "target_loss", "background_loss"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *tables = held.value
        for batch in batches:
            ids = batch.column(0)
            nothing = np.zeros(len(ids))
            yield rows(ids, None, nothing.astype(np.int64), nothing, nothing)  # for texts without a byte
            for first, owner, codes in ngrams(text.as_py() for text in batch.column(1)):
                # Sorted together with their texts, equal n-grams need one look-up.
                both = np.sort((codes << _TEXT_BITS) | owner)
                codes, owner = both >> _TEXT_BITS, both & ((1 << _TEXT_BITS) - 1)
                heads = np.flatnonzero(np.diff(codes, prepend=-1))
                at = np.searchsorted(known, codes[heads])
                at[at == len(known)] = 0
                is_common = known[at] == codes[heads] if len(known) else np.zeros(len(heads), dtype=bool)
                times = np.diff(heads, append=len(codes))
                found, where = np.repeat(is_common, times), np.repeat(at[is_common], times[is_common])
                sums = [np.bincount(owner[found], weights=loss[where]) for loss in tables]
                n = np.bincount(owner[found])
                yield rows(ids.slice(first, len(n)), None, n, *sums)
                rare = np.flatnonzero(~found)
                nothing = np.zeros(len(rare))
                yield rows(ids.take(pa.array(first + owner[rare])), pa.array(codes[rare]), nothing.astype(np.int64) + 1, nothing, nothing)

    parts = written(
        docs.select("doc_id", "text").mapInArrow(run, "doc_id long, gram long, n long, target_loss double, background_loss double")
    )
    rare = parts.where(F.col("gram").isNotNull()).select("doc_id", "gram", "n")
    return parts.where(F.col("gram").isNull()).drop("gram").unionByName(rare.join(losses.drop("background"), "gram").drop("gram"))


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, target_loss, background_loss, score)``, one row per doc_id, NULL included.

    The target is the rows of ``docs`` whose doc_id is in ``target_ids``.  Tokens are the
    bytes of the text, with A to Z in lower case.  Losses are means per byte; a NULL or
    empty text has losses and score 0.  Without any target row the target model is
    uniform.  Rows that repeat a doc_id are scored together; other columns are ignored.
    """
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = target_ids.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("target_id")).distinct()
    # The ids grow with the corpus, so they are never sent to every task.
    targets = marked.join(ids.hint("merge"), F.col("doc_id") == F.col("target_id"), "left").withColumn("is_target", F.col("target_id").isNotNull())
    losses = written(ngram_losses(written(count_ngrams(targets))))
    size = F.greatest(F.sum("n"), F.lit(1))
    return (
        _look_up(marked, losses)
        .groupBy("doc_id")
        .agg(
            F.sum("n").alias("n_tokens"),
            (F.sum("target_loss") / size).alias("target_loss"),
            (F.sum("background_loss") / size).alias("background_loss"),
        )
        .withColumn("score", F.col("background_loss") - F.col("target_loss"))
    )


def domain_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored against the documents that are labelled as good."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return cross_entropy_difference(read_table(spark, tables_dir, "documents"), good)
