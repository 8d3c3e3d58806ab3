"""Mixing sources to target shares of words by entropy balancing.

The mix takes each document at a rate and should stay as close as it can to the
corpus: among all rates that give every source its target number of words, the
ones with the least relative entropy to one copy of every word are wanted.  The
dual of that problem is convex with one unknown for each source, and its
solution tilts every document exponentially: rate = exp(dual of its source).
All sources take their Newton steps at once.  The sums over documents that a
step needs factor into exp(dual) times the source's words, so documents are
summed once, by partial aggregates, and steps touch one row per source.

Rates become copies without drift: every document is taken floor(rate) times,
and the words still missing are taken once more from the source's documents in
an order fixed by their hashed ids; the last of them is taken in part.  The order is kept
in many small pieces, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventstate.llm.text import WORD, read_table
from eventstate.operators.lineage import saved

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
#: Newton steps; each brings a dual far above its solution one closer, and then squares the error.
STEPS = 60
#: Pieces that a source's documents are ordered in.
PIECES = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """``(source, source_size, target)`` for sources with their sizes.

    Sources by code point, NULL last, take the weights in turn.  A target stops
    at ``most_copies`` times its source, and the rest is shared anew by weight:
    with the sources in order of size over weight, the first ones stop there
    and one common level serves all others.
    """
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighed = ranked.withColumn("weight", F.get(listed, (F.col("place") % len(weights)).cast("int"))).withColumn(
        "fills_at", F.col("source_size") * most_copies / F.col("weight")
    )
    order = Window.orderBy("fills_at", "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    levels = weighed.withColumn(
        "level",
        (
            F.sum("source_size").over(whole) * share
            - F.coalesce(F.sum(F.col("source_size") * most_copies).over(before), F.lit(0.0))
        )
        / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
    )
    # The level that holds is the one of the first source that does not fill up at it.
    common = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "place", "level"))).over(whole)
    return levels.withColumn("common", common["level"]).select(
        "source",
        "source_size",
        F.least(
            F.col("source_size") * most_copies,
            F.coalesce(F.col("common") * F.col("weight"), F.col("source_size") * most_copies),
        ).alias("target"),
    )


def newton_rates(targets: DataFrame, steps: int = STEPS) -> DataFrame:
    """Adds ``rate``, the exponential tilt at which a source's words add up to its target."""
    wanted = F.col("target") / F.col("source_size")
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), lambda d, _: d - 1 + wanted * F.exp(-d))
    return targets.withColumn("rate", F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.exp(dual)).otherwise(0.0))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``(doc_id, source, size, source_size, target, copies, taken)``:
    ``copies`` whole copies, and ``taken`` words with a last copy in part
    included.  Together the targets are ``share`` times all words, at most
    ``most_copies`` times any source.  A NULL text has no words; NULL is a
    source of its own.  Repeated rows are taken on their own; no rows give an
    empty result.  Equal input gives an equal mix.
    """
    sized = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id").alias("spot"),
        ).withColumn("piece", F.pmod("spot", F.lit(PIECES)))
    )
    pieces = sized.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    totals = pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size"))
    rates = newton_rates(source_targets(totals, weights, share, most_copies))
    whole = F.floor(F.col("rate") + 1e-9)
    plan = rates.withColumn("whole", whole).withColumn(
        "rest", F.greatest(F.lit(0), F.round((F.col("rate") - whole) * F.col("source_size")).cast("long"))
    )
    so_far = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.withColumn("start", F.coalesce(F.sum("piece_size").over(so_far), F.lit(0)))
    placed = starts.join(plan, starts["source"].eqNullSafe(plan["source"])).select(
        starts["source"].alias("of"), F.col("piece").alias("at"), "start", "source_size", "target", "whole", "rest"
    )
    within = Window.partitionBy("source", "piece").orderBy("spot", "doc_id", "size")
    before = F.col("start") + F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    more = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    return (
        sized.join(placed, sized["source"].eqNullSafe(placed["of"]) & (sized["piece"] == placed["at"]))
        .withColumn("before", before)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("whole") + F.when(F.col("before") + F.col("size") <= F.col("rest"), 1).otherwise(0)).alias("copies"),
            (F.col("whole") * F.col("size") + more).alias("taken"),
        )
    )


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
