"""Skew-tolerant temporal primitives over keyed, irregular time series.

Every primitive here works on any table with a key, an event time and a total
order inside each key.  None of them sorts a whole key's history in one task:
each key's sequence is cut into time buckets and the work runs in
``(key, bucket)`` windows.  What must cross a bucket's border (the value of the row
before, a last value so far, a running total) passes through the rows at the
edges alone: they meet in one window per key, while all others stay with
their bucket.  A hot key (say a flapping aggregation link holding a third of
all rows) is therefore spread over as many tasks as it has buckets, and the
window of its edges holds at most two rows for each of them.

Each primitive reads its input once, in a straight line of shuffles without joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Width of the time buckets that split each key's sequence (two weeks).
DEFAULT_BUCKET_SECONDS = 14 * 86400

_BUCKET = "__bucket"
_FIRST = "__first"
_LAST = "__last"
_BEFORE = "__before"
_STARTS = "__starts"
_MEETS = "__meets"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ts: Column | str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of an instant: whole epoch seconds divided by the width, floored."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(bucket_seconds)).cast("long")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """One row per key with the ``values`` of its greatest row in ``order``.

    ``order`` is compared as a struct (ascending, NULL first), so list the event
    time first and the tie-breaks after it.  Runs as a partial plus final
    aggregate: no window, no full sort, no skew hot spot.  The maximum of one
    struct holding the ordering followed by the values is the same as
    ``max_by`` but cheaper.
    """
    fields = [_col(o).alias(f"__o{i}") for i, o in enumerate(order)]
    fields += [F.col(v).alias(f"__v{i}") for i, v in enumerate(values)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*fields)).alias("__latest"))
        .select(*keys, *[F.col(f"__latest.__v{i}").alias(v) for i, v in enumerate(values)])
    )


def _within_bucket(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return Window.partitionBy(*keys, _BUCKET).orderBy(*order)


def _let_edges_meet(
    d: DataFrame, keys: Sequence[str], edge: Column, order: Sequence[Column]
) -> tuple[DataFrame, WindowSpec]:
    """A window in which the key's rows with ``edge`` meet, while the others stay with their bucket."""
    # A column of its own, so that several functions over the window share one shuffle.
    return d.withColumn(_MEETS, F.when(~edge, F.col(_BUCKET))), Window.partitionBy(*keys, _MEETS).orderBy(*order)


def shift_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out: str,
    *,
    bucket: Column,
    lead: bool = False,
) -> DataFrame:
    """``lag`` (or ``lead``) of ``value`` along each key's ordered sequence.

    ``bucket`` must be non-decreasing along ``order`` inside a key (a time
    bucket of the ordering time).  ``order`` must be a total order inside each
    key, or rows that tie on it must agree on ``value``.
    """
    order_cols = [_col(o) for o in order]
    shift = F.lead if lead else F.lag
    w = _within_bucket(keys, order_cols)
    d = (
        df.withColumn(_BUCKET, bucket)
        .withColumn(out, shift(F.col(value)).over(w))
        .withColumn(_FIRST, F.lag(F.lit(1)).over(w).isNull())
        .withColumn(_LAST, F.lead(F.lit(1)).over(w).isNull())
    )
    # Of rows that tie, the bucket's first stays before its last.
    d, edges = _let_edges_meet(d, keys, F.col(_FIRST) | F.col(_LAST), [*order_cols, F.col(_FIRST).desc()])
    beyond = F.when(F.col(_LAST if lead else _FIRST), shift(F.col(value)).over(edges))
    return d.withColumn(out, F.coalesce(beyond, F.col(out))).drop(_BUCKET, _FIRST, _LAST, _MEETS)


def _carry(
    d: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Mapping[str, str],
    combine: Callable[[Column], Column],
) -> DataFrame:
    """For each ``{out: column}``, adds to all rows of a bucket what ``combine`` makes of the
    column over the last rows of the key's earlier buckets."""
    d = d.withColumn(_LAST, F.lead(F.lit(1)).over(_within_bucket(keys, order)).isNull())
    d, edges = _let_edges_meet(d, keys, F.col(_LAST), order)
    earlier = edges.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns({out: F.when(F.col(_LAST), combine(F.col(c)).over(earlier)) for out, c in columns.items()})
    whole = Window.partitionBy(*keys, _BUCKET)
    return d.withColumns({out: F.max(out).over(whole) for out in columns}).drop(_LAST, _MEETS)


def _last_value(c: Column) -> Column:
    return F.last(c, ignorenulls=True)


def _fill(d: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Mapping[str, str]) -> DataFrame:
    upto = _within_bucket(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({out: _last_value(F.col(v)).over(upto) for out, v in values.items()})
    carried = {f"__c{i}": out for i, out in enumerate(values)}
    d = _carry(d, keys, order, carried, _last_value)
    return d.withColumns({out: F.coalesce(F.col(out), F.col(c)) for c, out in carried.items()}).drop(*carried)


def fill_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, str],
    *,
    bucket: Column,
) -> DataFrame:
    """For each ``{out: value}``, the last non-null value at or before each row, per key along ``order``.

    This is the engine of the as-of join: put the right side's payload in a
    struct, leave it NULL on left rows, and fill.
    """
    return _fill(df.withColumn(_BUCKET, bucket), keys, [_col(o) for o in order], values).drop(_BUCKET)


def running_sum_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out: str,
    *,
    bucket: Column,
) -> DataFrame:
    """Running total of ``value`` (rows up to and including the current one)
    per key along ``order``; with no keys it is a global prefix sum whose
    single-partition step only touches one row per bucket."""
    order_cols = [_col(o) for o in order]
    upto = _within_bucket(keys, order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = df.withColumn(_BUCKET, bucket).withColumn(out, F.sum(F.col(value)).over(upto))
    d = _carry(d, keys, order_cols, {_BEFORE: out}, F.sum)
    return d.withColumn(out, F.col(out) + F.coalesce(F.col(_BEFORE), F.lit(0))).drop(_BEFORE, _BUCKET)


def _runs(
    d: DataFrame, key: str, time: str, state: str, order: Sequence[Column], previous: str, end: str
) -> DataFrame:
    w = _within_bucket([key], order)
    d = (
        d.withColumn(previous, F.lag(state).over(w))
        .withColumn(_FIRST, F.lag(F.lit(1)).over(w).isNull())
        .where(F.col(_FIRST) | ~F.col(previous).eqNullSafe(F.col(state)))
        .withColumn(end, F.lead(time).over(w))
        .withColumn(_LAST, F.col(end).isNull())
    )
    # A bucket's first run may go on from the bucket before, and its last one into the next.
    d, edges = _let_edges_meet(d, [key], F.col(_FIRST) | F.col(_LAST), [*order, F.col(_FIRST).desc()])
    d = d.withColumn(_BEFORE, F.lag(F.struct(F.col(state).alias("state"))).over(edges))
    goes_on = F.col(_FIRST) & F.col(_BEFORE).isNotNull() & F.col(f"{_BEFORE}.state").eqNullSafe(F.col(state))
    d = d.withColumn(_STARTS, ~goes_on)
    # Read backwards, as a frame up to the end of the window is evaluated anew for each row.
    backwards = Window.partitionBy(key, _MEETS).orderBy(*[o.desc() for o in order], F.col(_FIRST).asc())
    next_start = _last_value(F.when(F.col(_STARTS), F.col(time)).otherwise(F.col(end)))
    return (
        d.withColumn(
            end,
            F.when(F.col(_LAST), next_start.over(backwards.rowsBetween(Window.unboundedPreceding, -1))).otherwise(F.col(end)),
        )
        .where(_STARTS)
        .withColumn(previous, F.when(F.col(_FIRST), F.col(f"{_BEFORE}.state")).otherwise(F.col(previous)))
        .drop(_FIRST, _LAST, _BEFORE, _STARTS, _MEETS)
    )


def state_runs(
    df: DataFrame,
    key: str,
    time: str,
    state: str,
    *,
    previous: str,
    end: str,
    tiebreak: Sequence[Column | str] = (),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The first row of each run of equal ``state`` (NULL equal to NULL) of a key.

    Adds the state the run replaced in ``previous`` (NULL on a key's first row)
    and the time of the first row of the next run in ``end`` (NULL for the last run).
    """
    order = [F.col(time), *[_col(t) for t in tiebreak]]
    d = df.withColumn(_BUCKET, time_bucket(time, bucket_seconds))
    return _runs(d, key, time, state, order, previous, end).drop(_BUCKET)


def joint_runs(
    events: DataFrame,
    key: str,
    time: str,
    states: Sequence[str],
    *,
    end: str,
    tiebreak: Sequence[Column | str] = (),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Merges several step functions of a key into one gap-free history.

    ``events`` holds the changes of all functions, each function's value as a
    struct in one of the columns ``states``, which is NULL on rows that say nothing about it.
    Each result row is a longest stretch in which no field of any state changed: the key, the
    ``time`` it began, its ``end`` (NULL for the last one) and the fields, which are NULL before a
    state's first row.  At one instant the rows apply in the order of
    ``tiebreak``, and only what holds after the last of them counts.
    """
    order = [F.col(time), *[_col(t) for t in tiebreak]]
    now = {f"__s{i}": s for i, s in enumerate(states)}
    d = _fill(events.withColumn(_BUCKET, time_bucket(time, bucket_seconds)), [key], order, now)
    following = F.lead(time).over(_within_bucket([key], order))
    d = (
        d.withColumn(end, following)
        .where(F.col(end).isNull() | (F.col(end) > F.col(time)))
        .select(key, time, _BUCKET, F.struct(*[f"{s}.*" for s in now]).alias("__state"))
    )
    runs = _runs(d, key, time, "__state", [F.col(time)], "__previous", end)
    return runs.select(key, time, end, "__state.*")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    left_time: str,
    right_key: str,
    right_time: str,
    payload: Sequence[str],
    right_tiebreak: Sequence[str] = (),
    how: str = "inner",
    matched: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Backward, inclusive as-of join without tolerance.

    Each left row gets the ``payload`` columns of the last right row with the
    same key and ``right_time <= left_time``; right rows at one instant are
    ordered by ``right_tiebreak`` ascending, NULL first.  The payload travels
    as one struct so a right row whose payload is all NULL (a tombstone) still
    wins over an older one.  ``how="inner"`` drops left rows without a match,
    ``"left"`` keeps them with NULL payload; ``matched`` names an optional
    boolean output column telling whether a right row was found.

    The plan is a union and a bucketed running ``last``: linear in the input,
    with no range join and no per-pair blow-up.
    """
    payload_struct = F.struct(*[F.col(p).alias(p) for p in payload])
    payload_type = right.select(payload_struct.alias("p")).schema["p"].dataType
    tb_types = {t: right.schema[t].dataType for t in right_tiebreak}

    left_cols = left.columns
    lt = left.select(
        *[F.col(c) for c in left_cols],
        F.col(left_key).alias("__k"),
        F.col(left_time).alias("__t"),
        F.lit(1).alias("__side"),
        *[F.lit(None).cast(tb_types[t]).alias(f"__o{i}") for i, t in enumerate(right_tiebreak)],
        F.lit(None).cast(payload_type).alias("__payload"),
    )
    rt = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("__k"),
        F.col(right_time).alias("__t"),
        F.lit(0).alias("__side"),
        *[F.col(t).alias(f"__o{i}") for i, t in enumerate(right_tiebreak)],
        payload_struct.alias("__payload"),
    )
    both = lt.unionByName(rt, allowMissingColumns=True)
    order = ["__t", "__side", *[f"__o{i}" for i in range(len(right_tiebreak))]]
    filled = fill_within_key(
        both, ["__k"], order, {"__match": "__payload"}, bucket=time_bucket("__t", bucket_seconds)
    )
    out = filled.where(F.col("__side") == 1)
    if how == "inner":
        out = out.where(F.col("__match").isNotNull())
    elif how != "left":
        raise ValueError(f"unsupported as-of join type: {how}")
    extra = [F.col("__match").isNotNull().alias(matched)] if matched else []
    return out.select(
        *[F.col(c) for c in left_cols],
        *[F.col(f"__match.{p}").alias(p) for p in payload],
        *extra,
    )
