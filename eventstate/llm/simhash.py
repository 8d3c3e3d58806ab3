"""Near duplicates: SimHash fingerprints joined through a binary trie.

The 64-bit fingerprints of all texts form a binary trie.  Joining the trie with itself
walks pairs of nodes at equal depth, counts the bits in which their paths
differ, and drops a pair as soon as it exceeds the allowed distance; pairs of leaves that
are left are links.

To spread that walk, fingerprints are cut into one block more than bits may
differ.  Two linked fingerprints then agree in a whole block, so each is sent once per
block to the subtree of all fingerprints with the same block value, and the walk starts
below it.  Equal fingerprints are walked once.  A subtree sends back
only links that join parts not joined yet within its task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventstate.llm.text import read_table
from eventstate.operators.components import connected_components
from eventstate.operators.lineage import saved

BITS = 64
SHINGLE_WORDS = 3
MOST_BITS = 3
#: Node pairs walked at once in a task.
FRONTIER = 1 << 20


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; one without words has
    fingerprint 0.  A bit is set if over half the XXH64 hashes (seed 42) set it.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(words, len(parts)) - 1 :]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint long)``; the long holds the 64 bits, sign included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (least member of each element's group) after joining each a[i] with b[i]."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := root[root], root):
            root = up


def trie_self_join(subtree: np.ndarray, codes: np.ndarray, most_bits: int) -> np.ndarray:
    """Groups of linked codes: for each code the index of the least member of its group.

    Codes are distinct within a subtree and sorted by (subtree, code); only
    codes of one subtree are linked.
    """
    n = len(codes)
    root = np.arange(n)
    if n < 2:
        return root
    edges = np.flatnonzero(np.diff(subtree)) + 1
    low, high = np.r_[0, edges], np.r_[edges, n]
    several = high - low > 1
    low, high = low[several], high[several]
    #: (depth of the next bit, first node's rows, second node's rows, bits that may still differ)
    stack = [(BITS - 1, low, high, low, high, np.full(len(low), most_bits))]
    ones_at: dict[int, np.ndarray] = {}
    while stack:
        bit, a0, a1, b0, b1, left = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(bit, *(x[s] for x in (a0, a1, b0, b1, left))) for s in (slice(half), slice(half, None))]
            continue
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaves.any():
            a, b = a0[leaves], b0[leaves]
            near = np.bitwise_count(codes[a] ^ codes[b]) <= most_bits
            root = join_groups(root, a[near], b[near])
            a0, a1, b0, b1, left = (x[~leaves] for x in (a0, a1, b0, b1, left))
        if not len(a0) or bit < 0:
            continue
        if bit not in ones_at:
            ones_at[bit] = np.r_[0, np.cumsum((codes >> np.uint64(bit)) & np.uint64(1))].astype(np.int64)
        ones = ones_at[bit]
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        apart = ~same
        pairs = [
            (a0, a_mid, b0, b_mid, left),
            (a_mid, a1, b_mid, b1, left),
            (a0, a_mid, b_mid, b1, left - 1),
            tuple(x[apart] for x in (a_mid, a1, b0, b_mid, left - 1)),
        ]
        a0, a1, b0, b1, left = (np.concatenate(x) for x in zip(*pairs))
        live = (left >= 0) & (a1 > a0) & (b1 > b0) & ~((a0 == b0) & (a1 - a0 == 1))
        stack.append((bit - 1, *(x[live] for x in (a0, a1, b0, b1, left))))
    return root


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect the same ids as all pairs within ``most_bits`` would.

    ``prints`` holds distinct ``fingerprint`` values, each with an ``id``.
    """
    width = -(-BITS // (most_bits + 1))
    routed = prints.select(
        "id",
        "fingerprint",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("block"),
                        F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << width) - 1).alias("value"),
                    )
                    for k in range(most_bits + 1)
                    if k * width < BITS
                ]
            )
        ).alias("route"),
    ).select("id", "fingerprint", F.xxhash64("route").alias("subtree"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = list(batches)
        if not given:
            return
        table = pa.Table.from_batches(given)
        ids, codes, subtree = (table.column(c).to_numpy() for c in ("id", "fingerprint", "subtree"))
        codes = codes.view(np.uint64)
        order = np.lexsort((codes, subtree))
        ids, codes, subtree = ids[order], codes[order], subtree[order]
        root = trie_self_join(subtree, codes, most_bits)
        joined = root != np.arange(len(root))
        yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])], names=["a", "b"])

    return routed.repartition("subtree").mapInArrow(walk, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    Texts link when their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included.  NULL, empty and blank texts share fingerprint 0 and link like
    any other.  Repeated rows share a component.  Rows without an id are left
    out; no rows give an empty result.
    """
    prints = saved(fingerprints(docs.where(F.col("doc_id").isNotNull()), words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    parts = connected_components(near_links(distinct, most_bits))
    labelled = distinct.join(parts, distinct["id"] == parts["node"], "left").select(
        "fingerprint", F.coalesce("label", "id").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
