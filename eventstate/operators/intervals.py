"""Interval arithmetic on whole epoch seconds: coverage counts, calendar
splitting, top-k with ties and sliding counts.

Intervals are half-open ``[start, end)`` in whole epoch seconds.  Coverage is
computed as a sweep: +1 where an interval opens, -1 where it closes, deltas
summed per instant (a partial aggregate), then a prefix sum that only keeps a
single partition busy for one row per time bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstate.operators.temporal import running_sum_within_key

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def coverage_steps(
    intervals: DataFrame,
    start_sec: str,
    end_sec: str,
    *,
    keys: Sequence[str] = (),
    bucket_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Step function of how many intervals cover each second.

    Returns ``(*keys, sec, covering)``: from ``sec`` on (until the next row of
    the same keys) ``covering`` intervals contain the second.  ``end_sec``
    NULL means the interval never closes.
    """
    opens = intervals.select(*keys, F.col(start_sec).alias("sec"), F.lit(1).alias("delta"))
    closes = intervals.where(F.col(end_sec).isNotNull()).select(
        *keys, F.col(end_sec).alias("sec"), F.lit(-1).alias("delta")
    )
    deltas = opens.unionByName(closes).groupBy(*keys, "sec").agg(F.sum("delta").alias("delta"))
    bucket = F.floor(F.col("sec") / F.lit(bucket_seconds)).cast("long")
    return running_sum_within_key(
        deltas, list(keys), ["sec"], "delta", "covering", bucket=bucket
    ).drop("delta")


def split_by_day(intervals: DataFrame, start_sec: str, end_sec: str, *, keep_empty: bool = False) -> DataFrame:
    """One row per (interval, UTC day it touches) with ``day_seconds``, the
    whole seconds of ``[start, end)`` falling on that day.  Empty intervals
    produce no row, or with ``keep_empty`` one of no seconds on the day they
    start.  Adds ``day`` (date)."""
    first = F.floor(F.col(start_sec) / SECONDS_PER_DAY).cast("int")
    last = F.floor((F.col(end_sec) - 1) / SECONDS_PER_DAY).cast("int")
    kept = intervals if keep_empty else intervals.where(F.col(end_sec) > F.col(start_sec))
    exploded = kept.withColumn("__dayno", F.explode(F.sequence(first, F.greatest(first, last))))
    day_start = F.col("__dayno").cast("long") * SECONDS_PER_DAY
    seconds = F.least(F.col(end_sec), day_start + SECONDS_PER_DAY) - F.greatest(F.col(start_sec), day_start)
    return exploded.withColumn("day_seconds", seconds.cast("long")).withColumn(
        "day", F.date_from_unix_date(F.col("__dayno"))
    ).drop("__dayno")


def top_k_with_ties(
    df: DataFrame,
    score: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank (1 + number of rows with a strictly greater ``score``)
    is at most ``k``; every row tied at the boundary is kept.

    Each partition passes on only rows that can still be among them, so nothing
    but the result is ever sorted in one task.
    """
    rank = F.rank().over(Window.orderBy(F.col(score).desc()))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)


def halo_range_count(
    events: DataFrame,
    keys: Sequence[str],
    micros: str,
    width_micros: int,
    out: str,
) -> DataFrame:
    """For each event, the number of events of the same keys whose time lies
    in ``[t, t + width]`` (both ends inclusive), on exact microseconds.

    Each key's events are cut into buckets of the window width; every event is
    also copied once into the previous bucket as a read-only halo, so a
    ``(key, bucket)`` window sees everything its own events can reach.  Rows
    are at most doubled, no key is sorted in one task, and no pairs are formed.
    """
    bucket = F.floor(F.col(micros) / F.lit(width_micros)).cast("long")
    home = events.withColumn("__b", bucket).withColumn("__home", F.lit(True))
    halo = events.withColumn("__b", bucket - 1).withColumn("__home", F.lit(False))
    w = (
        Window.partitionBy(*keys, "__b")
        .orderBy(F.col(micros))
        .rangeBetween(0, width_micros)
    )
    both = home.unionByName(halo).withColumn(out, F.count(F.lit(1)).over(w))
    return both.where(F.col("__home")).drop("__b", "__home")


def ceil_rank(n: Column, percent: int) -> Column:
    """1-based nearest-rank position ceil(percent / 100 * n), in integer arithmetic."""
    return F.floor((n * F.lit(percent) + F.lit(99)) / F.lit(100)).cast("long")
