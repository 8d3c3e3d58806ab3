"""Near duplicates among embeddings by sorted projection passes.

Each pass hashes every vector with random hyperplanes, one bit for each, sorts
all vectors by these bits and compares every vector with its neighbours in a
bounded window.  Close vectors share a long run of first bits, so in some pass they
stand near each other; pairs whose cosine is high enough are links, and links of
all passes are united into groups.  The number of passes follows from the
number of vectors as if they were evenly spread.  Where many point in similar directions
that is too few, so a sample of vectors is then compared with all others: while
their links lead out of their groups too often, more passes follow.

Equal vectors are sorted once.  Members of a group are then compared with each
other in full, in square blocks spread over tasks, so the counts of links do not depend on
the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.llm.simhash import join_groups
from eventstate.llm.text import read_table
from eventstate.operators.components import connected_components
from eventstate.operators.lineage import saved

LEAST_COSINE = 0.9
#: Rows compared at once; a vector meets at least so many neighbours before it.
WINDOW = 256
#: Chance to find a pair of the least similar links in some pass.
RECALL = 0.995
#: Vectors whose links are checked against all others.
CHECKED = 1024
#: Hyperplanes for each pass.
PLANES = 63
#: Members of a group that one task compares with as many others.
BLOCK = 1024


def passes_needed(vectors: int, least_cosine: float = LEAST_COSINE, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes in which a pair at ``least_cosine`` shares a window at least once with chance ``recall``.

    Two vectors share a hyperplane's bit with chance 1 - angle / pi, and a
    window once they share the bits that tell windows apart.
    """
    bits = max(0.0, log2(max(vectors, 1) / window))
    chance = (1 - acos(least_cosine) / pi) ** bits
    return 1 if chance > recall else ceil(log(1 - recall) / log(1 - chance))


def _unit_rows(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a digest of each vector; NULL for vectors that can't be compared."""
    for batch in batches:
        digests = []
        for vector in batch.column(1).to_pylist():
            row = np.array([np.nan if x is None else x for x in vector or ()], dtype=np.float64) + 0.0
            usable = len(row) and np.isfinite(row).all() and row.any()
            digests.append(blake2b(row.tobytes(), digest_size=16).digest() if usable else None)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], names=["vec_id", "vector", "digest"])


def _window_links(distinct: DataFrame, passes: range, least_cosine: float) -> DataFrame:
    """Edges ``(a, b)`` that join all pairs found within the windows of ``passes``, one sort each."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            sizes = np.array(batch.column("size"))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = _unit_rows(part.column("vector"))
                for k in passes:
                    if (size, k) not in planes:
                        planes[size, k] = np.random.default_rng([7, k]).standard_normal((size, PLANES))
                    bits = rows @ planes[size, k] > 0
                    code = bits.astype(np.int64) @ (1 << np.arange(PLANES - 1, -1, -1, dtype=np.int64))
                    # One pass over vectors of one length is one stretch of the sort.
                    stretch = np.full(len(rows), k * (1 << 32) + size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(stretch), pa.array(code), part.column("id"), part.column("vector")],
                        names=["stretch", "code", "id", "vector"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_stretch, held_ids, held_rows = None, np.empty(0, np.int64), np.empty((0, 0))
        for whole in batches:
            stretches = np.array(whole.column("stretch"))
            cuts = np.r_[0, np.flatnonzero(np.diff(stretches)) + 1, len(stretches)]
            for start in [s for a, b in zip(cuts, cuts[1:]) for s in range(a, b, WINDOW)]:
                end = min(start + WINDOW, cuts[np.searchsorted(cuts, start, side="right")])
                batch = whole.slice(start, end - start)
                ids, rows = np.array(batch.column("id")), _unit_rows(batch.column("vector"))
                if stretches[start] == held_stretch:
                    all_ids, all_rows = np.r_[held_ids, ids], np.r_[held_rows, rows]
                else:
                    all_ids, all_rows = ids, rows
                held_stretch, held_ids, held_rows = stretches[start], all_ids[-WINDOW:], all_rows[-WINDOW:]
                new, other = np.nonzero(rows @ all_rows.T >= least_cosine)
                root = join_groups(np.arange(len(all_ids)), new + len(all_ids) - len(ids), other)
                joined = root != np.arange(len(root))
                if joined.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(all_ids[joined]), pa.array(all_ids[root[joined]])], names=["a", "b"]
                    )

    kind = distinct.schema["vector"].dataType.simpleString()
    return (
        distinct.mapInArrow(project, f"stretch long, code long, id long, vector {kind}")
        .repartitionByRange("stretch", "code", "id")
        .sortWithinPartitions("stretch", "code", "id")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def _missed_links(distinct: DataFrame, groups: DataFrame, least_cosine: float, seed: int) -> tuple[DataFrame, float]:
    """Links ``(a, b)`` of some vectors that lead out of their groups, and their share of all links of these.

    Each ``seed`` checks other vectors, as links once missed are known from then on.
    """
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select("id", "size", F.coalesce("label", "id").alias("label"), "vector")
    sample = named.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(CHECKED).toArrow()  # bounded, so it may go to every task
    by_size = {}
    for size in np.unique(sample.column("size")):
        part = sample.filter(pa.array(np.array(sample.column("size")) == size))
        by_size[int(size)] = (np.array(part.column("id")), np.array(part.column("label")), _unit_rows(part.column("vector").combine_chunks()))
    sent = distinct.sparkSession.sparkContext.broadcast(by_size)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column("size"))
            for size in np.unique(sizes):
                if int(size) not in sent.value:
                    continue
                part = batch.filter(pa.array(sizes == size))
                ids, labels, rows = sent.value[int(size)]
                own = np.array(part.column("id"))
                near = (_unit_rows(part.column("vector")) @ rows.T >= least_cosine) & (own[:, None] != ids)
                a, b = np.nonzero(near & (np.array(part.column("label"))[:, None] != labels))
                links = np.r_[near.sum(), np.zeros(len(a), np.int64)]  # the first row counts, the others are edges
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None, *own[a].tolist()], pa.int64()), pa.array([None, *ids[b].tolist()], pa.int64()), pa.array(links)], names=["a", "b", "links"]
                )

    found = saved(named.mapInArrow(compare, "a long, b long, links long"))
    missed, links = found.agg(F.count("a"), F.sum("links")).first()
    return found.where("a IS NOT NULL").select("a", "b"), missed / (links or 1)


def _groups(distinct: DataFrame, least_cosine: float) -> DataFrame:
    """``(node, label)`` of every vector with links, from as many passes as it takes to find them."""
    step = passes_needed(distinct.count(), least_cosine)
    edges, done = None, 0
    while True:
        found = _window_links(distinct.select("id", "size", "vector"), range(done, done + step), least_cosine)
        done += step
        groups = saved(connected_components(found if edges is None else found.unionByName(edges)))
        missed, share = _missed_links(distinct, groups, least_cosine, done)
        if share <= 1 - RECALL:
            return groups
        edges = groups.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(missed)


def _count_links(members: DataFrame, least_cosine: float) -> DataFrame:
    """``(id, linked)``: copies of other vectors linked to each member ``(label, id, copies, vector)`` of a group."""
    sizes = members.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "label").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meetings = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.col("block") < F.col("other"),
        "id",
        "copies",
        "vector",
    )
    meetings = meetings.toDF("label", "low", "high", "is_low", "id", "copies", "vector")

    def meet(table: pa.Table) -> pa.Table:
        ids, copies, is_low = (table.column(c).to_numpy() for c in ("id", "copies", "is_low"))
        rows = _unit_rows(table.column("vector").combine_chunks())
        near = rows @ rows.T >= least_cosine
        np.fill_diagonal(near, False)
        if table.column("low")[0] != table.column("high")[0]:
            near &= is_low[:, None] != is_low[None, :]  # each block meets itself elsewhere
        return pa.table({"id": ids, "linked": near @ copies})

    return meetings.groupBy("label", "low", "high").applyInArrow(meet, "id long, linked long").groupBy("id").agg(F.sum("linked").alias("linked"))


def near_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``embeddings``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``least_cosine``, copies included; ``component_id`` is the smallest vec_id
    that links lead to.  Vectors that are NULL, empty or zero, or hold NULL or
    non-finite components, link with nothing, and neither do vectors of
    different length.  Rows without an id are left out; no rows give an empty
    result.
    """
    given = embeddings.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    kind = given.schema["vector"].dataType.simpleString()
    digests = given.mapInArrow(_digests, f"vec_id long, vector {kind}, digest binary")
    distinct = saved(
        digests.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(F.struct("vec_id", "vector")).alias("least"), F.count(F.lit(1)).alias("copies"))
        .select("digest", F.col("least.vec_id").alias("id"), "copies", F.size("least.vector").cast("long").alias("size"), "least.vector")
    )
    groups = _groups(distinct, least_cosine)
    members = distinct.join(groups, distinct["id"] == groups["node"]).select("label", "id", "copies", "vector")
    counts = _count_links(members, least_cosine).withColumnRenamed("id", "counted")
    labels = (
        distinct.join(groups, distinct["id"] == groups["node"], "left")
        .join(counts, F.col("id") == F.col("counted"), "left")
        .select(
            F.col("digest").alias("of"),
            (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
            F.coalesce("label", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return digests.drop("vector").join(labels, F.col("digest") == F.col("of"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored embedding with its number of links and its group."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
