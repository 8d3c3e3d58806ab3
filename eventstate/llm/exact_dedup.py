"""Exact duplicates found by sorting the content itself.

Texts are compared after every run of ASCII white space became one space.
Spark samples splitters, range-partitions the rows and sorts each partition
externally, so equal texts lie next to each other; neighbours are then compared
in full.  The sort key is (first characters, hash, text, id) and the splitters
use all of it but the text: they stay small, and a text with very many copies is
split over as many partitions as its ids need.  Only the texts at a partition's
two ends can continue in another partition; those few runs are added up and
handed back to their rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.llm.text import WHITE, by_rows, read_table
from eventstate.operators.lineage import saved

_RUNS = pa.schema(
    [
        ("id", pa.int64()),
        ("digest", pa.binary()),
        ("least_id", pa.int64()),
        ("rows", pa.int64()),
        ("at_edge", pa.bool_()),
    ]
)


def _compare_neighbours(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Runs of equal texts among sorted (head, hash, text, id) rows of one partition.

    ``at_edge`` marks runs whose (head, hash) is the partition's first or last,
    which may go on in another partition.
    """
    first_key = key = text = None
    runs: list[tuple[bytes, list[int]]] = []  # of the current key; more than one only if hashes collide

    def closed(last: bool) -> Iterator[tuple]:
        for digest, ids in runs:
            for i in ids:
                yield i, digest, ids[0], len(ids), last or key == first_key

    for head, code, content, i in rows:
        if (head, code) != key:
            yield from closed(False)
            runs, text, key = [], None, (head, code)
            first_key = first_key or key
        if content != text:
            runs.append((sha256(content).digest(), []))
            text = content
        runs[-1][1].append(i)
    yield from closed(True)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs``.

    Of equal texts the row with the smallest id is kept; rows that repeat that
    very id all count as kept.  A NULL text equals an empty one.  Rows without
    an id are left out, no rows give an empty result, and other columns are
    ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE, " ")
    keyed = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), text.alias("content"))
    keyed = keyed.select(
        F.substring("content", 1, 24).alias("head"), F.xxhash64("content").alias("code"), "content", "id"
    )
    laid = keyed.repartitionByRange("head", "code", "id").sortWithinPartitions("head", "code", "content", "id")
    runs = saved(
        laid.withColumn("content", F.col("content").cast("binary")).mapInArrow(
            by_rows(_RUNS, _compare_neighbours), "id long, digest binary, least_id long, rows long, at_edge boolean"
        )
    )
    # At most two keys for each partition, however many rows there are.
    joined = F.broadcast(
        runs.where("at_edge")
        .groupBy("digest")
        .agg(F.min("id").alias("all_least"), F.count(F.lit(1)).alias("all_rows"))
    )
    keep = F.coalesce("all_least", "least_id")
    return runs.join(joined, "digest", "left").select(
        F.col("id").alias("doc_id"),
        keep.alias("keep_id"),
        F.coalesce("all_rows", "rows").alias("group_size"),
        (F.col("id") == keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
