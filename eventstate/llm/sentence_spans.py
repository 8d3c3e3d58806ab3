"""Repeated passages found as runs of consecutive sentences.

Every sentence starts a run of several sentences and ends another.  All runs
are hashed and joined across the corpus; where a run stands more than once, its first place (by
doc_id, then by position) keeps the text and all others lose it.  A sentence goes
when any such run covers it.

Runs are long enough in words that a few common short sentences in a row do not
count as a passage; one very long sentence is a run of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventstate.llm.text import join_groups_evenly, read_table

#: A run has at least two sentences and so many words ...
LEAST_WORDS = 13
#: ... or one sentence of so many.
LONG_SENTENCE = 25

_ENDS = re.compile(r"[.!?]+[\x20\x09-\x0D]+|[\x20\x09-\x0D]*\n[\x20\x09-\x0D]*")


def sentences(text: str | None) -> list[str]:
    """The text cut after sentence ends and line breaks; joined, the parts give the text again."""
    text = text or ""
    cuts = [0, *(m.end() for m in _ENDS.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]


def sentence_runs(parts: list[str]) -> list[tuple[int, int, int]]:
    """(first sentence, end, signed 64-bit hash) of the runs in a text's sentences.

    From each sentence on, and back from each, the shortest run that is long enough.
    White space does not count.
    """
    words = [part.split() for part in parts]
    counts = [len(w) for w in words]
    joined = " ".join(w for part in words for w in part).encode()
    starts, at = [], 0
    for part in words:
        starts.append(at)
        at += sum(map(len, map(str.encode, part))) + len(part)
    starts.append(at)

    found: set[tuple[int, int]] = set()
    end = have = 0
    for first in range(len(parts)):
        if counts[first] >= LONG_SENTENCE:
            found.add((first, first + 1))
        while end < len(parts) and (have < LEAST_WORDS or end - first < 2):
            have += counts[end]
            end += 1
        if have < LEAST_WORDS or end - first < 2:
            break
        found.add((first, end))
        have -= counts[first]
    first, have = len(parts), 0
    for end in range(len(parts), 0, -1):
        while first > 0 and (have < LEAST_WORDS or end - first < 2):
            first -= 1
            have += counts[first]
        if have < LEAST_WORDS or end - first < 2:
            break
        found.add((first, end))
        have -= counts[end - 1]
    return [
        (a, b, (xxh3_64_intdigest(joined[starts[a] : starts[b] - 1]) + (1 << 63)) % (1 << 64) - (1 << 63))
        for a, b in sorted(found)
    ]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, first, end, first_doc_id)`` of every run that stands somewhere before, too."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                rows = [
                    (i, *run)
                    for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for run in sentence_runs(sentences(text))
                ]
                if rows:
                    columns = zip((pa.int64(), pa.int32(), pa.int32(), pa.int64()), zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, kind) for kind, v in columns], names=["doc_id", "first", "end", "run"]
                    )

    runs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id long, first int, end int, run long"
    )
    origins = (
        runs.groupBy("run")
        .agg(F.min(F.struct("doc_id", "first")).alias("origin"), F.count(F.lit(1)).alias("places"))
        .where("places > 1")
    )
    return (
        join_groups_evenly(runs, origins, ["run"])
        .where(F.struct("doc_id", "first") != F.col("origin"))
        .select("doc_id", "first", "end", F.col("origin.doc_id").alias("first_doc_id"))
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_sentences, n_removed, first_doc_ids)``, one row per row of ``docs``.

    ``text`` is what stays; ``first_doc_ids`` lists the documents that keep the
    removed passages.  A NULL text counts as empty.  Rows without an id are
    left out, rows that repeat an id lose the same sentences, and no rows give
    an empty result.
    """
    given = docs.where(F.col("doc_id").isNotNull())
    cuts = (
        repeated_runs(given)
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("first", "end")).alias("runs"),
            F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids"),
        )
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                parts = sentences(text.as_py())
                gone = {i for run in runs.as_py() or () for i in range(run["first"], run["end"])}
                texts.append("".join(part for i, part in enumerate(parts) if i not in gone))
                totals.append(len(parts))
                removed.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(texts, pa.string()),
                    pa.array(totals, pa.int32()),
                    pa.array(removed, pa.int32()),
                    batch.column("first_doc_ids"),
                ],
                names=["doc_id", "text", "n_sentences", "n_removed", "first_doc_ids"],
            )

    return (
        given.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
        .join(cuts, "doc_id", "left")
        .withColumn("first_doc_ids", F.coalesce("first_doc_ids", F.array().cast("array<bigint>")))
        .mapInArrow(cut, "doc_id long, text string, n_sentences int, n_removed int, first_doc_ids array<bigint>")
    )


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents"))
