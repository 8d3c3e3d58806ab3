"""Removing byte strings that stand more than once in a corpus, by suffix sorting.

A string of ``length`` bytes that starts at two places is found where two
suffixes next to each other in sorted order agree in that many bytes.  One sorted
order of the whole corpus would be one huge task, so the corpus is first cut into
shards that keep equal strings together: every window of ``length`` bytes belongs to
the least hash of the shorter strings in it, its key, which depends on its bytes alone.
A stretch of windows with one key is a piece.

Pieces whose key stands only once can't repeat and stop there.  Where all pieces of a
key are equal, each of their windows repeats, which leaves nothing to sort.  Among the
others, one of equal pieces is sorted for all, together with their number.  Each shard sorts its
suffixes with :mod:`eventstate.llm.suffix_order`, whose queues live on disk, and
compares neighbours.  A line common to many different texts can give one key more
pieces than a shard may hold; their windows are dealt out by hashes of their own and
counted instead.  The repeated windows then go back to all documents that hold the piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventstate.llm.suffix_order import suffix_order
from eventstate.llm.text import join_groups_evenly, read_table, written

LENGTH = 200
#: Length of the strings whose hashes make keys; as a power of two.
SEED_BITS = 6
#: Bytes of a text that are looked at together; longer texts are cut with an overlap.
STRETCH = 1 << 22
#: Bytes to sort in one shard; the windows of a key with more are counted.
SHARD_BYTES = 3_000_000
#: Sorted suffixes that are compared with their neighbours at once.
NEIGHBOURS = 1 << 20


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def pieces(data: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int]]:
    """(start, windows, key, content hash) for each stretch of windows with one key."""
    seed = 1 << SEED_BITS
    for offset in range(0, len(data) - length + 1, STRETCH):
        part = np.frombuffer(data[offset : offset + STRETCH + length - 1], dtype=np.uint8)
        codes, factor = part.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
        for step in range(SEED_BITS):
            half = 1 << step
            codes = codes[:-half] * np.uint64(factor) + codes[half:]
            factor = factor * factor % (1 << 64)
        codes ^= codes >> np.uint64(29)
        codes *= np.uint64(0xBF58476D1CE4E5B9)
        # The first place of the least hash: its upper bits, then the position.
        least = (codes >> np.uint64(24) << np.uint64(24)) | np.arange(len(codes), dtype=np.uint64)
        width, reach = length - seed + 1, 1
        while reach * 2 <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if width > reach:
            least = np.minimum(least[: reach - width], least[width - reach :])
        starts = np.r_[0, np.flatnonzero(np.diff(least)) + 1]
        keys = codes[(least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)].view(np.int64)
        windows = np.diff(np.r_[starts, len(least)])
        for start, count, key in zip((starts + offset).tolist(), windows.tolist(), keys.tolist()):
            yield start, count, key, _signed(xxh3_64_intdigest(data[start : start + count + length - 1]))


def repeated_windows(texts: list[tuple[bytes, bool]], length: int = LENGTH) -> list[np.ndarray]:
    """For each text a mask of the starts whose next ``length`` bytes also start elsewhere.

    ``True`` beside a text says that it stands for several equal ones.
    """
    joined = b"\xfe".join(text for text, _ in texts)  # no UTF-8 text holds this byte
    repeated = np.zeros(len(joined) + 1, dtype=bool)
    order = suffix_order(joined)
    # The eight bytes from each place on as one number.
    eights = np.ndarray(max(0, len(joined) - 7), dtype="<u8", buffer=joined, strides=(1,))
    for first in range(0, len(order) - 1, NEIGHBOURS):
        part = np.array(order[first : first + NEIGHBOURS + 1])
        part, following = part[:-1], part[1:]
        whole = np.maximum(part, following) + length <= len(joined)
        part, following = part[whole], following[whole]
        for step in (*range(0, length - 8, 8), length - 8):
            same = eights[part + step] == eights[following + step]
            part, following = part[same], following[same]
        repeated[part] = repeated[following] = True
    masks, at = [], 0
    for text, several in texts:
        starts = max(0, len(text) - length + 1)
        masks.append(np.ones(starts, dtype=bool) if several else repeated[at : at + starts])
        at += len(text) + 1
    return masks


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """[start, end) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _read(docs: DataFrame, distinct: DataFrame, length: int) -> DataFrame:
    """``(key, content, places, bytes)``: the pieces in ``distinct`` with their bytes, read from ``docs``."""
    wanted = distinct.groupBy("of.doc_id").agg(
        F.collect_list(F.struct("key", "content", "of.start", "of.windows", "places")).alias("pieces")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 64):
                batch = whole.slice(first, 64)
                rows = [
                    (p["key"], p["content"], p["places"], data[p["start"] : p["start"] + p["windows"] + length - 1])
                    for text, listed in zip(batch.column("text").to_pylist(), batch.column("pieces").to_pylist())
                    for data in [text.encode()]
                    for p in listed
                ]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, kind) for kind, v in zip(kinds, zip(*rows))], names=["key", "content", "places", "bytes"]
                )

    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        read, "key long, content long, places long, bytes binary"
    )


def _counted_runs(pieces: DataFrame, length: int) -> DataFrame:
    """``(key, content, places, runs)`` of repeated windows in pieces of keys too large for one shard.

    Each window goes by its own hash, so one key spreads over all tasks.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                texts = batch.column("bytes").to_pylist()
                counts = np.array([len(text) - length + 1 for text in texts])
                hashes = [xxh3_64_intdigest(t[i : i + length]) for t, n in zip(texts, counts.tolist()) for i in range(n)]
                of = pa.array(np.repeat(np.arange(len(texts)), counts))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).take(of) for name in ("key", "content", "places")),
                        pa.array(np.concatenate([np.arange(n) for n in counts])),
                        pa.array(np.array(hashes, dtype=np.uint64).view(np.int64)),
                    ],
                    names=["key", "content", "copies", "at", "window"],
                )

    windows = written(pieces.mapInArrow(cut, "key long, content long, copies long, at long, window long"))
    repeated = windows.groupBy("key", "window").agg(F.sum("copies").alias("places")).where("places > 1")
    found = (
        join_groups_evenly(windows, repeated, ["key", "window"])
        .groupBy("key", "content")
        .agg(F.max("copies").alias("places"), F.array_sort(F.collect_list("at")).alias("at"))
    )
    after = F.transform("at", lambda at: at + 1)
    runs = F.arrays_zip(F.array_except("at", after), F.array_except(after, "at"))
    return found.select("key", "content", "places", runs.cast("array<struct<from: bigint, to: bigint>>").alias("runs"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, start, end)`` of stretches covered by strings that also start elsewhere; they may overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 128):
                batch = whole.slice(first, 128)
                rows = [
                    (i, *piece)
                    for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for piece in pieces((text or "").encode(), length)
                ]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, kind) for kind, v in zip(kinds, zip(*rows))],
                        names=["doc_id", "start", "windows", "key", "content"],
                    )

    found = docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, windows long, key long, content long")
    shared_keys = (
        found.groupBy("key")
        .agg(F.count(F.lit(1)).alias("places"), (F.min("content") != F.max("content")).alias("differ"))
        .where("places > 1")
    )
    shared = written(join_groups_evenly(found, shared_keys, ["key"]))
    equal = shared.where(~F.col("differ")).select(
        "doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")
    )
    candidates = shared.where("differ").drop("differ")
    distinct = candidates.groupBy("key", "content").agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("of"), F.count(F.lit(1)).alias("places")
    )
    size, large = (
        distinct.groupBy("key")
        .agg(F.sum(F.col("of.windows") + length).alias("bytes"))
        .agg(F.sum("bytes"), F.collect_list(F.when(F.col("bytes") > SHARD_BYTES, F.col("key"))))
        .first()
    )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = list(batches)
        if not given:
            return
        shard = pa.Table.from_batches(given)
        texts = [(b, n > 1) for b, n in zip(shard.column("bytes").to_pylist(), shard.column("places").to_pylist())]
        runs = [[{"from": a, "to": b} for a, b in _runs(mask)] for mask in repeated_windows(texts, length)]
        yield pa.RecordBatch.from_arrays(
            [
                shard.column("key").combine_chunks(),
                shard.column("content").combine_chunks(),
                shard.column("places").combine_chunks(),
                pa.array(runs, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
            ],
            names=["key", "content", "places", "runs"],
        )

    def sorted_runs(pieces: DataFrame) -> DataFrame:
        return (
            _read(docs, pieces, length)
            .repartition((size or 0) // SHARD_BYTES + 1, "key")
            .mapInArrow(sort, "key long, content long, places long, runs array<struct<from: long, to: long>>")
            .where(F.size("runs") > 0)
        )

    if large:
        # Each such key has over SHARD_BYTES of the corpus to itself, so there are few.
        keys = F.broadcast(docs.sparkSession.createDataFrame([(key,) for key in large], "key long"))
        counted = _counted_runs(_read(docs, distinct.join(keys, "key", "left_semi"), length), length)
        runs = sorted_runs(distinct.join(keys, "key", "left_anti")).unionByName(counted)
    else:
        runs = sorted_runs(distinct)
    compared = (
        join_groups_evenly(candidates, runs, ["key", "content"])
        .select("doc_id", "start", F.explode("runs").alias("run"))
        .select("doc_id", (F.col("start") + F.col("run.from")).alias("start"), (F.col("start") + F.col("run.to") + length - 1).alias("end"))
    )
    return equal.unionByName(compared)


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept binary)``, one row per row of ``docs``.

    Every byte covered by a string of ``length`` bytes that also starts
    anywhere else goes, the first occurrence included; ``kept`` holds the other bytes of
    the text in UTF-8, which a cut may leave in the middle of a character.
    NULL counts as empty, and texts shorter than ``length`` stay whole.  Rows
    without an id are left out; ids must not repeat.  No rows give an empty result.
    """
    given = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    spans = repeated_spans(given, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                rows = []
                for i, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                    gone = np.zeros(len(data), dtype=bool)
                    for span in listed or ():
                        gone[span["start"] : span["end"]] = True
                    kept = data[~gone].tobytes()
                    rows.append((i, len(data), int(gone.sum()), len(_runs(gone)), sha256(kept).hexdigest(), kept))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, kind) for kind, v in zip(kinds, zip(*rows))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    return given.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def repeated_strings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats, and a checksum of the rest."""
    return drop_repeated_strings(read_table(spark, tables_dir, "documents")).drop("kept")
