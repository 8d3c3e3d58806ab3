"""Approximate nearest neighbours from pruned graphs of vectors.

The vectors are dealt into shards of bounded size.  In each shard a directed graph grows by
inserting them in batches: a greedy search through the graph so far proposes neighbours for each
new vector, and relaxed pruning keeps the diverse ones, dropping those that a
nearer neighbour already leads to.  A query walks the graph of every shard with a beam, from
entries that lie far apart, so that separate clusters are all within reach.  Distances of
what it finds are computed anew from the vectors as given.

Equal vectors are one node of a graph, with as many of their ids as a result can hold.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventstate.llm.text import read_table, written

#: Vectors in a shard, about.
SHARD_ROWS = 16_384
#: Neighbours that a node keeps.
DEGREE = 28
#: Nodes that a search holds on to while the graph grows, and when it answers queries.
BUILD_BEAM = 48
QUERY_BEAM = 224
#: A neighbour stays unless a nearer one is this many times closer to it than the node.
RELAXED = 1.2
#: Nodes where searches begin.
ENTRIES = 48
#: Nodes that a search looks at in one step.
STEP = 4
#: Queries that one task answers in one shard.
QUERIES_IN_BLOCK = 16_384


class Graph:
    """A shard's vectors with up to ``DEGREE`` neighbours each, -1 where there are fewer."""

    def __init__(self, rows: np.ndarray) -> None:
        # Distances keep their order when all vectors are moved and scaled alike, and small numbers are exact enough.
        self.centre = rows.mean(axis=0)
        self.scale = float(np.abs(rows - self.centre).max()) or 1.0
        self.rows = self.near(rows)
        self.squares = (self.rows**2).sum(axis=1)
        self.links = np.full((len(rows), DEGREE), -1, dtype=np.int32)
        self.entries = self._far_apart()

    def near(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) / self.scale).astype(np.float32)

    def _far_apart(self) -> np.ndarray:
        """Nodes each of which is the farthest from those before it."""
        chosen, gap = [0], np.full(len(self.rows), np.inf, dtype=np.float32)
        while len(chosen) < min(ENTRIES, len(self.rows)):
            gap = np.minimum(gap, ((self.rows - self.rows[chosen[-1]]) ** 2).sum(axis=1))
            chosen.append(int(gap.argmax()))
        return np.unique(chosen)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes that a walk from the entries meets, and their squared distances; -1 where there are fewer."""
        count, own = len(queries), (queries**2).sum(axis=1)
        ids = np.full((count, beam), -1, dtype=np.int32)
        gaps = np.full((count, beam), np.inf, dtype=np.float32)
        fresh = np.zeros((count, beam), dtype=bool)
        seen = np.zeros((count, len(self.rows)), dtype=bool)
        seen[:, self.entries] = True
        first = np.maximum(self.squares[self.entries] + own[:, None] - 2 * queries @ self.rows[self.entries].T, 0)
        order = first.argsort(axis=1, kind="stable")[:, :beam]
        ids[:, : order.shape[1]] = self.entries[order]
        gaps[:, : order.shape[1]] = np.take_along_axis(first, order, axis=1)
        fresh[:, : order.shape[1]] = True
        active = np.arange(count)
        while True:
            waiting = np.where(fresh[active], gaps[active], np.inf)
            pick = waiting.argpartition(STEP, axis=1)[:, :STEP]
            going = np.isfinite(np.take_along_axis(waiting, pick, axis=1))
            open_ = going.any(axis=1)
            active, pick, going = active[open_], pick[open_], going[open_]
            if not len(active):
                break
            fresh[active[:, None], pick] = False
            found = np.where(going[:, :, None], self.links[ids[active[:, None], pick]], -1).reshape(len(active), -1)
            found.sort(axis=1)
            new = found >= 0
            new[:, 1:] &= found[:, 1:] != found[:, :-1]
            new &= ~seen[active[:, None], found]
            row, column = np.nonzero(new)
            to, query = found[row, column], active[row]
            seen[query, to] = True
            reached = np.full(found.shape, np.inf, dtype=np.float32)
            products = np.einsum("ij,ij->i", self.rows[to], queries[query])
            reached[row, column] = np.maximum(self.squares[to] + own[query] - 2 * products, 0)
            all_gaps = np.concatenate([gaps[active], reached], axis=1)
            best = all_gaps.argpartition(beam - 1, axis=1)[:, :beam]
            gaps[active] = np.take_along_axis(all_gaps, best, axis=1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], found], axis=1), best, axis=1)
            fresh[active] = np.take_along_axis(np.concatenate([fresh[active], new], axis=1), best, axis=1)
        order = gaps.argsort(axis=1, kind="stable")
        gaps = np.take_along_axis(gaps, order, axis=1)
        return np.where(np.isfinite(gaps), np.take_along_axis(ids, order, axis=1), -1), gaps

    def prune(self, near: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Of each row's nodes ``near``, at squared distances ``gaps``, up to ``DEGREE`` diverse ones, nearest first."""
        order = gaps.argsort(axis=1, kind="stable")
        near, gaps = np.take_along_axis(near, order, axis=1), np.take_along_axis(gaps, order, axis=1)
        rows, squares = self.rows[near], self.squares[near]
        between = squares[:, :, None] + squares[:, None, :] - 2 * rows @ rows.transpose(0, 2, 1)
        between *= RELAXED**2
        open_ = np.isfinite(gaps) & (near >= 0)
        kept, count = np.full((len(near), DEGREE), -1, dtype=np.int32), np.zeros(len(near), dtype=int)
        for k in range(near.shape[1]):
            takes = np.flatnonzero(open_[:, k] & (count < DEGREE))
            kept[takes, count[takes]] = near[takes, k]
            count[takes] += 1
            open_[takes] &= between[takes, k] > gaps[takes]
        return kept

    def insert(self, nodes: np.ndarray) -> None:
        """Links ``nodes`` with the graph in both directions."""
        near, gaps = self.search(self.rows[nodes], BUILD_BEAM)
        gaps[near == nodes[:, None]] = np.inf
        self.links[nodes] = self.prune(near, gaps)
        place, column = np.nonzero(self.links[nodes] >= 0)
        source, target = nodes[place], self.links[nodes][place, column]
        gap = ((self.rows[source] - self.rows[target]) ** 2).sum(axis=1)
        order = np.lexsort((gap, target))
        source, target, gap = source[order], target[order], gap[order]
        changed, start, size = np.unique(target, return_index=True, return_counts=True)
        nth = np.arange(len(target)) - np.repeat(start, size)
        group = np.repeat(np.arange(len(changed)), size)
        some = nth < DEGREE  # the nearest of those that want to link back
        near = np.full((len(changed), 2 * DEGREE), -1, dtype=np.int32)
        near[:, :DEGREE] = self.links[changed]
        near[group[some], DEGREE + nth[some]] = source[some]
        for part in range(0, len(changed), 512):
            own, some_near = changed[part : part + 512], near[part : part + 512]
            products = np.einsum("ikj,ij->ik", self.rows[some_near], self.rows[own])
            gaps = np.maximum(self.squares[some_near] + self.squares[own][:, None] - 2 * products, 0)
            gaps[(some_near < 0) | (some_near == own[:, None])] = np.inf
            self.links[own] = self.prune(some_near, gaps)

    def grow(self) -> Graph:
        order = np.setdiff1d(np.random.default_rng(3).permutation(len(self.rows)), self.entries, assume_unique=True)
        self.insert(self.entries)
        at = 0
        while at < len(order):  # batches grow with the graph, so that most of it is there for each
            size = min(512, max(16, at // 4))
            self.insert(order[at : at + size])
            at += size
        return self


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Different ``(id, vector, size)`` with numbers that can be compared and are not all zero."""
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return usable.distinct().withColumn("size", F.size("vector"))


def build_index(vectors: DataFrame, ids_kept: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(size, shard, shards, place, ids, vector, links)``: the graph of every shard, one row per different vector.

    ``vectors`` holds ``(id, vector, size)``.  Equal vectors keep their ``ids_kept`` smallest ids.
    """
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = written(
        vectors.withColumn("nth", nth)
        .where(F.col("nth") <= ids_kept)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("size").alias("size"))
    )
    shards = nodes.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    dealt = nodes.join(shards, "size").withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))

    def grow(table: pa.Table) -> pa.Table:
        order = np.argsort([ids[0] for ids in table.column("ids").to_pylist()], kind="stable")
        table = table.take(order)
        links = Graph(_matrix(table.column("vector"))).grow().links
        held = pa.ListArray.from_arrays(np.arange(0, links.size + 1, DEGREE, dtype=np.int32), pa.array(links.reshape(-1)))
        return table.append_column("place", pa.array(np.arange(len(links)))).append_column("links", held)

    kind = "size int, shard int, shards int, ids array<long>, vector array<double>"
    named = dealt.select("size", "shard", "shards", "ids", "vector")
    return named.groupBy("size", "shard").applyInArrow(grow, f"{kind}, place long, links array<int>")


def _search_shard(k: int, nodes: pa.Table, queries: pa.Table) -> pa.Table:
    """The ``k`` nearest other rows in one shard for each query."""
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if nodes.num_rows and queries.num_rows:
        nodes = nodes.sort_by("place")
        rows, ids = _matrix(nodes.column("vector")), nodes.column("ids").to_pylist()
        graph = Graph(rows)
        graph.links = nodes.column("links").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        asked, names = _matrix(queries.column("vector")), queries.column("id").to_pylist()
        for start in range(0, len(asked), 256):
            part = asked[start : start + 256]
            for i, near in enumerate(graph.search(graph.near(part), QUERY_BEAM)[0]):
                near = near[near >= 0][: 2 * k + 2]
                gaps = np.sqrt(((rows[near] - part[i]) ** 2).sum(axis=1)).tolist()
                name = names[start + i]
                found = sorted((gap, own) for gap, node in zip(gaps, near.tolist(), strict=True) for own in ids[node] if own != name)
                out["query_id"] += [name] * len(found[:k])
                out["vec_id"] += [own for _, own in found[:k]]
                out["score"] += [gap for gap, _ in found[:k]]
    return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, *, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries``, the ``k`` nearest rows of ``vectors`` found.

    ``score`` is the Euclidean distance; ties go to the smaller id, and a row is no neighbour of its own id.  Vectors that are NULL,
    empty or zero, or hold NULL or non-finite components, take no part, nor do rows without an id; vectors of different length never meet.
    Repeated rows count once.  No rows give an empty result.
    """
    index = written(build_index(_usable(vectors, id_col, vector_col), k + 1, shard_rows))
    asked = _usable(queries, id_col, vector_col)
    blocks = max(1, -(-asked.count() // QUERIES_IN_BLOCK))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    shards = index.select("size", "shards").distinct()
    sent = (
        asked.join(shards, "size")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select("size", "shard", "block", "id", "vector")
    )
    by = ("size", "shard", "block")
    found = (
        index.withColumn("block", every_block)
        .groupBy(*by)
        .cogroup(sent.groupBy(*by))
        .applyInArrow(partial(_search_shard, k), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))
