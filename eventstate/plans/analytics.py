"""Reports built on the outage primitives: snapshots, per-customer and
per-segment totals, rankings, percentiles, calendar splits and coverage.

Every function takes the typed ``mon`` / ``prov`` tables (or a periods table)
and a cutoff, and returns a DataFrame.  Conventions are those of
:mod:`eventstate.plans.outages`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstate import DEFAULT_CUTOFF
from eventstate.functions.predicates import STATUS_DOWN, is_real_customer
from eventstate.functions.timeparse import cutoff_literal, epoch_seconds, seconds_to_timestamp, utc_day
from eventstate.operators.intervals import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    ceil_rank,
    coverage_steps,
    halo_range_count,
    split_by_day,
    top_k_with_ties,
)
from eventstate.operators.temporal import (
    asof_join,
    running_sum_within_key,
    shift_within_key,
    time_bucket,
)
from eventstate.plans.outages import (
    Cutoff,
    active_assignments,
    affected_customers,
    attribute_periods,
    attributed_outages,
    duration_seconds,
    filter_cutoff,
    keyed_rows,
    latest_status,
    outage_periods,
    status_periods,
)
from eventstate.plans.quality import is_copy


def _real(df: DataFrame) -> DataFrame:
    return df.where(is_real_customer("customer_id"))


def _attributed(mon: DataFrame, prov: DataFrame, cutoff: Cutoff, *, with_open_flag: bool = False) -> DataFrame:
    periods = outage_periods(mon, cutoff, with_open_flag=with_open_flag)
    return attribute_periods(periods, filter_cutoff(prov, cutoff))


# ---------------------------------------------------------------- snapshots


def service_status_summary(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Number of services in each latest status (verbatim; NULL is one group)."""
    return latest_status(mon, cutoff).groupBy("status").agg(F.count(F.lit(1)).alias("services"))


def customer_service_counts(prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Services held by each customer at the cutoff, per segment."""
    return (
        active_assignments(prov, cutoff)
        .groupBy("customer_id", "segment")
        .agg(F.count(F.lit(1)).alias("services"))
    )


def unprovisioned_services(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Observed services without an active customer, and whether one ever held them."""
    observed = latest_status(mon, cutoff)
    unassigned = observed.join(active_assignments(prov, cutoff), "service_id", "left_anti")
    ever = (
        _real(filter_cutoff(keyed_rows(prov), cutoff))
        .select("service_id")
        .distinct()
        .withColumn("ever_provisioned", F.lit(True))
    )
    return unassigned.join(ever, "service_id", "left").select(
        "service_id", "status", F.coalesce("ever_provisioned", F.lit(False)).alias("ever_provisioned")
    )


def unmonitored_assignments(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Active assignments whose service has no observation at or before the cutoff."""
    observed = filter_cutoff(keyed_rows(mon), cutoff).select("service_id").distinct()
    return active_assignments(prov, cutoff).join(observed, "service_id", "left_anti")


def silent_services(
    mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, silence_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Assigned services with no observation in the last ``silence_seconds`` before the cutoff."""
    t = cutoff_literal(cutoff)
    last = filter_cutoff(keyed_rows(mon), cutoff).groupBy("service_id").agg(F.max("time").alias("last_seen"))
    joined = active_assignments(prov, cutoff).join(last, "service_id", "left")
    limit = t - F.make_interval(secs=F.lit(silence_seconds))
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < limit)).select(
        "service_id",
        "customer_id",
        "last_seen",
        duration_seconds("last_seen", t).alias("silent_seconds"),
    )


def multi_service_customer_outages(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Customers with at least two services down at the cutoff."""
    return (
        affected_customers(mon, prov, cutoff)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("services_down"),
            F.count_distinct(F.struct("segment")).alias("segments"),
        )
        .where(F.col("services_down") >= 2)
    )


# ---------------------------------------------------------------- attributed totals


def segment_outage_stats(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Outage count, mean and longest duration per segment at outage start."""
    return (
        _real(attributed_outages(mon, prov, cutoff))
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("outages"),
            F.avg("duration_seconds").cast("double").alias("mean_duration_seconds"),
            F.max("duration_seconds").alias("max_duration_seconds"),
        )
    )


def customer_downtime_totals(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Outages, total and longest outage seconds and services per customer at outage start."""
    return (
        _real(attributed_outages(mon, prov, cutoff))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("outages"),
            F.sum("duration_seconds").cast("long").alias("down_seconds"),
            F.max("duration_seconds").alias("longest_seconds"),
            F.count_distinct("service_id").alias("services"),
        )
    )


def downtime_by_segment_day(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Outages, outage seconds and customers per segment and UTC day of outage start."""
    return (
        _real(attributed_outages(mon, prov, cutoff))
        .groupBy("segment", utc_day("downtime_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("outages"),
            F.sum("duration_seconds").cast("long").alias("down_seconds"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def repeat_outage_customers(
    mon: DataFrame,
    prov: DataFrame,
    cutoff: Cutoff = DEFAULT_CUTOFF,
    min_outages: int = 3,
    lookback_seconds: int = 30 * SECONDS_PER_DAY,
) -> DataFrame:
    """Customers with at least ``min_outages`` outages starting in the lookback before the cutoff."""
    t = cutoff_literal(cutoff)
    since = t - F.make_interval(secs=F.lit(lookback_seconds))
    return (
        _real(attributed_outages(mon, prov, cutoff))
        .where((F.col("downtime_start") > since) & (F.col("downtime_start") <= t))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("outages"),
            F.sum("duration_seconds").cast("long").alias("down_seconds"),
        )
        .where(F.col("outages") >= min_outages)
    )


def sla_breaches(
    mon: DataFrame,
    prov: DataFrame,
    cutoff: Cutoff = DEFAULT_CUTOFF,
    limit_seconds: int = 14400,
    segment: str = "BUSINESS",
) -> DataFrame:
    """Business outages longer than the service-level limit."""
    att = _attributed(mon, prov, cutoff, with_open_flag=True)
    return (
        _real(att)
        .where((F.col("segment") == F.lit(segment)) & (F.col("duration_seconds") > limit_seconds))
        .select(
            "service_id",
            "customer_id",
            "downtime_start",
            "duration_seconds",
            (F.col("duration_seconds") - F.lit(limit_seconds)).alias("excess_seconds"),
            "still_open",
        )
    )


def segment_reclassified_outages(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Outages whose segment or customer at start differs from the assignment at the cutoff."""
    att = _real(attributed_outages(mon, prov, cutoff)).select(
        "service_id",
        "downtime_start",
        "duration_seconds",
        F.col("customer_id").alias("customer_at_start"),
        F.col("segment").alias("segment_at_start"),
    )
    now = active_assignments(prov, cutoff).select(
        "service_id", F.col("customer_id").alias("customer_now"), F.col("segment").alias("segment_now")
    )
    joined = att.join(now, "service_id", "left")
    changed = (
        F.col("customer_now").isNull()
        | ~F.col("segment_at_start").eqNullSafe(F.col("segment_now"))
        | (F.col("customer_at_start") != F.col("customer_now"))
    )
    return joined.where(changed)


def orphan_outages(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Outages that began while no real customer held the service, with the reason."""
    periods = outage_periods(mon, cutoff)
    att = asof_join(
        periods,
        keyed_rows(filter_cutoff(prov, cutoff)),
        left_key="service_id",
        left_time="downtime_start",
        right_key="service_id",
        right_time="time",
        payload=["customer_id", "segment"],
        right_tiebreak=["customer_id", "segment"],
        how="left",
        matched="__matched",
    )
    return att.where(~is_real_customer("customer_id")).select(
        "service_id",
        "downtime_start",
        "downtime_end",
        "duration_seconds",
        F.when(F.col("__matched"), F.lit("unprovisioned")).otherwise(F.lit("never_provisioned")).alias("reason"),
    )


def open_outages(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Outages no UP has ended at the cutoff, with their age and the current holder."""
    periods = outage_periods(mon, cutoff, with_open_flag=True).where(F.col("still_open"))
    return periods.join(active_assignments(prov, cutoff), "service_id", "left").select(
        "service_id",
        "downtime_start",
        F.col("duration_seconds").alias("age_seconds"),
        "customer_id",
        "segment",
    )


# ---------------------------------------------------------------- rankings and distributions


def repair_time_curve(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Share of outages still down after each length of time, per segment (Kaplan-Meier estimate).

    An open outage counts as at risk for as long as it has lasted, but never as repaired,
    so the curve does not take it for a finished one.
    """
    lengths = (
        _real(_attributed(mon, prov, cutoff, with_open_flag=True))
        .groupBy("segment", "duration_seconds")
        .agg(F.count(F.lit(1)).alias("outages"), F.count_if(~F.col("still_open")).alias("repaired"))
        .withColumn("__longest_first", -F.col("duration_seconds"))
    )

    def day(c: str) -> Column:
        return F.floor(F.col(c) / SECONDS_PER_DAY)

    at_risk = running_sum_within_key(
        lengths, ["segment"], ["__longest_first"], "outages", "at_risk", bucket=day("__longest_first")
    ).where(F.col("repaired") > 0)
    # Where all at risk were repaired the share is 0, and no later row follows.
    all_repaired = F.col("repaired") == F.col("at_risk")
    stays = F.when(all_repaired, 0.0).otherwise(F.log1p(-F.col("repaired") / F.col("at_risk")))
    curve = running_sum_within_key(
        at_risk.withColumn("__stays", stays), ["segment"], ["duration_seconds"], "__stays", "__share", bucket=day("duration_seconds")
    )
    share = F.when(all_repaired, 0.0).otherwise(F.exp("__share"))
    return curve.select("segment", "duration_seconds", "at_risk", "repaired", share.alias("still_down_share"))


def longest_outages(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, k: int = 100) -> DataFrame:
    """The ``k`` longest outage periods (ties at the boundary kept) with the customer at their start."""
    periods = outage_periods(mon, cutoff).drop("downtime_end")
    top = top_k_with_ties(periods, "duration_seconds", k)
    att = attribute_periods(top, filter_cutoff(prov, cutoff), how="left")
    return att.select("service_id", "downtime_start", "duration_seconds", "rank", "customer_id", "segment")


def most_failing_services(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, k: int = 50) -> DataFrame:
    """The ``k`` services with the most outage periods (ties at the boundary kept)."""
    per_service = (
        outage_periods(mon, cutoff)
        .groupBy("service_id")
        .agg(
            F.count(F.lit(1)).alias("outages"),
            F.sum("duration_seconds").cast("long").alias("down_seconds"),
        )
    )
    return top_k_with_ties(per_service, "outages", k).select("service_id", "outages", "down_seconds", "rank")


def mtbf_by_service(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Mean time between outage starts and mean repair time, services with two or more outages.

    The mean of consecutive start gaps telescopes to (last - first) / (n - 1),
    so no ordering is needed.
    """
    starts = epoch_seconds("downtime_start")
    return (
        outage_periods(mon, cutoff)
        .groupBy("service_id")
        .agg(
            F.count(F.lit(1)).alias("outages"),
            ((F.max(starts) - F.min(starts)) / (F.count(F.lit(1)) - 1)).cast("double").alias(
                "mean_seconds_between_starts"
            ),
            F.avg("duration_seconds").cast("double").alias("mean_repair_seconds"),
        )
        .where(F.col("outages") >= 2)
    )


def outage_duration_percentiles(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of duration per segment.

    Durations are first counted per (segment, duration), so the ordered pass
    only sees distinct durations, never every period.
    """
    counts = (
        _real(attributed_outages(mon, prov, cutoff))
        .groupBy("segment", "duration_seconds")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    w = Window.partitionBy("segment").orderBy("duration_seconds")
    ranked = counts.withColumn(
        "__cum", F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("__total", F.sum("__n").over(Window.partitionBy("segment")))

    def pick(percent: int) -> F.Column:
        return F.min(
            F.when(F.col("__cum") >= ceil_rank(F.col("__total"), percent), F.col("duration_seconds"))
        )

    return ranked.groupBy("segment").agg(
        F.max("__total").cast("long").alias("outages"),
        pick(50).alias("p50"),
        pick(90).alias("p90"),
        pick(99).alias("p99"),
    )


# Duration bands: name, lower bound (inclusive), upper bound (exclusive, None = open).
DURATION_BANDS = [
    ("lt_1m", 0, 60),
    ("1m_5m", 60, 300),
    ("5m_15m", 300, 900),
    ("15m_1h", 900, 3600),
    ("1h_4h", 3600, 14400),
    ("4h_1d", 14400, 86400),
    ("ge_1d", 86400, None),
]


def outage_duration_histogram(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Periods and outage seconds per duration band; every band present."""
    d = F.col("duration_seconds")
    band = None
    for name, lo, hi in DURATION_BANDS:
        cond = d >= lo if hi is None else (d >= lo) & (d < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    counted = (
        outage_periods(mon, cutoff)
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("periods"), F.sum("duration_seconds").cast("long").alias("down_seconds"))
    )
    spark = mon.sparkSession
    bands = spark.createDataFrame([(n,) for n, _, _ in DURATION_BANDS], "band string")
    return bands.join(counted, "band", "left").select(
        "band",
        F.coalesce("periods", F.lit(0)).cast("long").alias("periods"),
        F.coalesce("down_seconds", F.lit(0)).cast("long").alias("down_seconds"),
    )


def approx_outage_duration_quantiles(
    mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile per segment (mergeable sketches)."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        _real(attributed_outages(mon, prov, cutoff))
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("outages"), q.alias("__q"))
        .select(
            "segment",
            "outages",
            F.col("__q")[0].cast("long").alias("p50"),
            F.col("__q")[1].cast("long").alias("p90"),
            F.col("__q")[2].cast("long").alias("p99"),
        )
    )


def approx_distinct_affected_customers(
    mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact outages per UTC day of outage start."""
    return (
        _real(attributed_outages(mon, prov, cutoff))
        .groupBy(utc_day("downtime_start").alias("day"))
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("customers"),
            F.count(F.lit(1)).alias("outages"),
        )
    )


def approx_frequent_failing_services(
    mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, share: float = 0.001
) -> DataFrame:
    """Services holding at least ``share`` of all outage periods.

    Counting per service is a partial aggregate whose size is the number of
    services, so the exact counts are as cheap as a sketch here and trivially
    meet the approximation bounds.
    """
    per_service = outage_periods(mon, cutoff).groupBy("service_id").agg(F.count(F.lit(1)).alias("outages"))
    total = per_service.agg(F.sum("outages").alias("n")).scalar()
    return per_service.where(F.col("outages") >= total * F.lit(share))


# ---------------------------------------------------------------- per-service timelines


def service_activity_span(mon: DataFrame) -> DataFrame:
    """First and last observation, distinct lines and DOWN lines per service (no cutoff).

    Copies of a line are told by their neighbours in file order, as a table of all
    lines seen would outgrow a task's memory.
    """
    in_file = Window.partitionBy("service_id", "source_file").orderBy("line_no")
    lines = keyed_rows(mon).withColumn("__copy", is_copy(in_file)).where(~F.col("__copy"))
    return lines.groupBy("service_id").agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("status") == STATUS_DOWN).alias("down_observations"),
    )


def service_availability(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Share of observed time (first considered observation to the cutoff) not in an outage."""
    down = F.when(F.col("status") == STATUS_DOWN, F.col("duration_seconds")).otherwise(0)
    # A service's first period begins with its first observation, so the periods tell both.
    observed = (
        status_periods(mon, cutoff)
        .groupBy("service_id")
        .agg(F.min("period_start").alias("first_seen"), F.sum(down).cast("long").alias("down_seconds"))
        .withColumn("observed_seconds", duration_seconds("first_seen", cutoff_literal(cutoff)))
    )
    return observed.select(
        "service_id",
        "first_seen",
        "observed_seconds",
        "down_seconds",
        F.when(
            F.col("observed_seconds") != 0,
            F.lit(1.0) - F.col("down_seconds") / F.col("observed_seconds"),
        ).alias("availability"),
    )


def _period_seconds(periods: DataFrame) -> DataFrame:
    return periods.withColumn("__s", epoch_seconds("downtime_start")).withColumn(
        "__e", epoch_seconds("downtime_end")
    )


def daily_downtime_by_service(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Outage seconds per service and UTC day, splitting outages at midnight."""
    periods = _period_seconds(outage_periods(mon, cutoff))
    starts_here = F.col("day") == utc_day("downtime_start")
    return (
        split_by_day(periods, "__s", "__e", keep_empty=True)
        .groupBy("service_id", "day")
        .agg(F.sum("day_seconds").cast("long").alias("down_seconds"), F.count_if(starts_here).alias("outages_started"))
        .where(F.col("down_seconds") > 0)
    )


def hourly_down_services(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Services in an outage at each full UTC hour, from the first outage's hour to the cutoff.

    A sweep over hour boundaries: a period adds one from the first full hour
    at or after its start and removes it at the first full hour at or after
    its end; periods still open at the cutoff never close.  The periods are
    read once, and only one row per hour ever reaches the ordered step.
    """
    h = SECONDS_PER_HOUR

    def full_hour(c: Column) -> Column:
        return (F.floor(c / F.lit(h)) * F.lit(h)).cast("long")

    def step(sec: Column, delta: int) -> Column:
        return F.struct(sec.alias("sec"), F.lit(delta).alias("delta"))

    last_hour = full_hour(epoch_seconds(cutoff_literal(cutoff)))
    closes = F.when(~F.col("still_open"), full_hour(F.col("__e") + F.lit(h - 1)))
    steps = F.array(
        step(full_hour(F.col("__s")), 0),  # the hour of the first start has a row, whether or not one is down at it
        step(full_hour(F.col("__s") + F.lit(h - 1)), 1),
        step(closes, -1),
    )
    deltas = (
        _period_seconds(outage_periods(mon, cutoff, with_open_flag=True))
        .select(F.inline(steps))
        .where(F.col("sec") <= last_hour)
        .groupBy("sec")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.orderBy("sec")
    until = F.coalesce(F.lead("sec").over(w) - F.lit(h), last_hour)
    return (
        deltas.withColumn("services_down", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("__until", until)
        .withColumn("sec", F.explode(F.sequence(F.col("sec"), F.col("__until"), F.lit(h).cast("long"))))
        .select(seconds_to_timestamp("sec").alias("hour"), F.col("services_down").cast("long"))
    )


def peak_concurrent_outages(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Largest number of services in an outage in any whole second, and the first such second."""
    periods = _period_seconds(outage_periods(mon, cutoff))
    steps = coverage_steps(periods, "__s", "__e")
    best = steps.agg(
        F.max(F.struct(F.col("covering").alias("c"), (-F.col("sec")).alias("neg_sec"))).alias("__best")
    )
    return best.select(
        F.when(F.col("__best.c") > 0, F.col("__best.c")).otherwise(F.lit(0)).cast("long").alias("peak_services"),
        F.when(F.col("__best.c") > 0, seconds_to_timestamp(-F.col("__best.neg_sec"))).alias("first_peak_at"),
    )


def flapping_services(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, min_starts: int = 5) -> DataFrame:
    """Services that started at least ``min_starts`` outages within one hour (inclusive)."""
    starts = outage_periods(mon, cutoff).select(
        "service_id", "downtime_start", F.unix_micros("downtime_start").alias("__us")
    )
    counted = halo_range_count(starts, ["service_id"], "__us", SECONDS_PER_HOUR * 1_000_000, "__c")
    best = counted.groupBy("service_id").agg(
        F.max(F.struct(F.col("__c").alias("c"), (-F.col("__us")).alias("neg_us"))).alias("__best")
    )
    return best.select(
        "service_id",
        F.col("__best.c").cast("long").alias("max_starts_in_hour"),
        F.timestamp_micros(-F.col("__best.neg_us")).alias("first_burst_at"),
    ).where(F.col("max_starts_in_hour") >= min_starts)


def merged_outages(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, gap_seconds: int = 300) -> DataFrame:
    """Outages merged into incidents when the recovery between them lasted at most ``gap_seconds``."""
    periods = _period_seconds(outage_periods(mon, cutoff))
    bucket = time_bucket("downtime_start")
    prev = shift_within_key(periods, ["service_id"], ["downtime_start"], "__e", "__prev_end", bucket=bucket)
    flagged = prev.withColumn(
        "__new",
        F.when(
            F.col("__prev_end").isNull() | (F.col("__s") - F.col("__prev_end") > gap_seconds), F.lit(1)
        ).otherwise(F.lit(0)),
    )
    numbered = running_sum_within_key(
        flagged, ["service_id"], ["downtime_start"], "__new", "__incident", bucket=bucket
    )
    return numbered.groupBy("service_id", "__incident").agg(
        F.min("downtime_start").alias("incident_start"),
        F.max("downtime_end").alias("incident_end"),
        F.count(F.lit(1)).alias("periods"),
        F.sum("duration_seconds").cast("long").alias("down_seconds"),
    ).drop("__incident")


def daily_outage_anomalies(
    mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, baseline_days: int = 14, min_outages: int = 3, sigmas: float = 3.0
) -> DataFrame:
    """Service-days with unusually many outage starts against the previous ``baseline_days``.

    Each service gets one row per day from its first outage to the cutoff's
    day (zeros included), so the rolling baseline is a bounded window of
    day rows, never of observations.
    """
    t = cutoff_literal(cutoff)

    def day_no(c: F.Column) -> F.Column:
        return F.floor(epoch_seconds(c) / F.lit(SECONDS_PER_DAY)).cast("int")

    periods = outage_periods(mon, cutoff).withColumn("__d", day_no(F.col("downtime_start")))
    counts = periods.groupBy("service_id", "__d").agg(F.count(F.lit(1)).alias("__n"))
    days = (
        counts.groupBy("service_id")
        .agg(F.min("__d").alias("__first"))
        .select("service_id", F.explode(F.sequence(F.col("__first"), day_no(t))).alias("__d"))
    )
    series = days.join(counts, ["service_id", "__d"], "left").withColumn(
        "__n", F.coalesce("__n", F.lit(0)).cast("long")
    )
    w = Window.partitionBy("service_id").orderBy("__d").rowsBetween(-baseline_days, -1)
    stats = (
        series.withColumn("__k", F.count(F.lit(1)).over(w))
        .withColumn("baseline_mean", F.avg("__n").over(w).cast("double"))
        .withColumn("baseline_stddev", F.stddev_pop("__n").over(w).cast("double"))
    )
    return stats.where(
        (F.col("__k") == baseline_days)
        & (F.col("__n") >= min_outages)
        & (F.col("__n") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev"))
    ).select(
        "service_id",
        F.date_from_unix_date("__d").alias("day"),
        F.col("__n").alias("outages"),
        "baseline_mean",
        "baseline_stddev",
    )
