"""Connected components by alternating large-star and small-star steps.

Every edge is kept as (child, parent) with parent < child.  A large-star step
points each node's larger neighbours at the least node it knows; a small-star
step points a node's smaller neighbours, and the node itself, at the least of
them.  Both keep the components as they are, and together they turn every
component into one star around its least node, in rounds that grow with the
logarithm of the component, chains included.  There is no limit on rounds: the
loop ends when a round leaves the edges as they were.

A node's least neighbour comes from a partial aggregate and goes back to the
node's edges by a join, which adaptive execution can split, so a hub with very
many neighbours never has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.operators.lineage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    both = both.toDF("node", "neighbour")
    least = both.groupBy("node").agg(F.min("neighbour").alias("least"))
    return (
        both.where(F.col("neighbour") > F.col("node"))
        .join(least, "node")
        .select(F.col("neighbour").alias("child"), F.least("node", "least").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("child").agg(F.min("parent").alias("least"))
    moved = (
        edges.join(least, "child")
        .where(F.col("parent") != F.col("least"))
        .select(F.col("parent").alias("child"), F.col("least").alias("parent"))
    )
    return moved.unionByName(least.select("child", F.col("least").alias("parent"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Number of edges and the exclusive-or of their hashes: equal only for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges (a, b)``; label is the least node of its component.

    Direction, repeated edges and self-loops do not matter; edges with a NULL
    end are ignored.  No edges give an empty result.
    """
    given = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    loops = given.where(F.col("a") == F.col("b")).select("a")
    stars = saved(
        given.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct()
    )
    before = _signature(stars)
    while before[0]:
        stars = saved(_small_star(_large_star(stars)))
        after = _signature(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("child").alias("node"), F.col("parent").alias("label"))
    alone = stars.select("parent").unionByName(loops.select(F.col("a").alias("parent"))).distinct()
    roots = alone.join(stars, alone["parent"] == stars["child"], "left_anti")
    return members.unionByName(roots.select(F.col("parent").alias("node"), F.col("parent").alias("label")))
