"""Service state and outage queries at a cutoff.

``mon`` is the typed monitoring table (time, service_id, status, ...) and
``prov`` the typed provisioning change log (time, service_id, customer_id,
segment, ...), both as produced by :mod:`eventstate.sources`.  ``cutoff`` is
ISO-8601 text with a zone (or an aware datetime); it is validated on the
driver and a malformed cutoff raises before any Spark work starts.

Rules shared by every query:

* keys and values compare verbatim; rows with a NULL service_id are ignored;
* rows whose time is NULL (malformed text) fail every cutoff;
* the cutoff is inclusive;
* same-instant monitoring rows are ordered by status ascending, NULL first
  (so UP comes after DOWN); same-instant provisioning rows by
  (customer_id, segment) ascending, NULL first (an assignment after a
  tombstone).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate import DEFAULT_CUTOFF
from eventstate.functions.predicates import STATUS_DOWN, STATUS_UP, is_known_status, is_real_customer
from eventstate.functions.timeparse import cutoff_literal, epoch_seconds
from eventstate.operators.temporal import (
    DEFAULT_BUCKET_SECONDS,
    asof_join,
    latest_per_key,
    state_runs,
)

Cutoff = str | datetime

PERIOD_COLUMNS = ["service_id", "downtime_start", "downtime_end", "duration_seconds"]


def keyed_rows(df: DataFrame) -> DataFrame:
    """Rows with a service key and a parseable time."""
    return df.where(F.col("service_id").isNotNull() & F.col("time").isNotNull())


def filter_cutoff(df: DataFrame, cutoff: Cutoff, column: str = "time") -> DataFrame:
    """Rows at or before the cutoff; NULL times drop out."""
    return df.where(F.col(column) <= cutoff_literal(cutoff))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Floor of end minus floor of start, in whole epoch seconds."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("long")


# ---------------------------------------------------------------- snapshots


def latest_status(mon: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Most recent status of each service at or before the cutoff, verbatim."""
    rows = filter_cutoff(keyed_rows(mon), cutoff)
    return latest_per_key(rows, ["service_id"], ["time", "status"], ["status"])


def latest_provisioning(prov: DataFrame, cutoff: Cutoff | None = DEFAULT_CUTOFF) -> DataFrame:
    """Last provisioning row of each service at the cutoff, tombstones included."""
    rows = keyed_rows(prov)
    if cutoff is not None:
        rows = filter_cutoff(rows, cutoff)
    return latest_per_key(
        rows, ["service_id"], ["time", "customer_id", "segment"], ["customer_id", "segment"]
    )


def active_assignments(prov: DataFrame, cutoff: Cutoff | None = DEFAULT_CUTOFF) -> DataFrame:
    """Customer and segment holding each service at the cutoff.

    The latest row is chosen first and tested afterwards, so an older
    assignment never revives a service whose latest event is a tombstone.
    """
    latest = latest_provisioning(prov, cutoff)
    return latest.where(is_real_customer("customer_id")).select("service_id", "customer_id", "segment")


def customers_of_down_services(status: DataFrame, assignments: DataFrame) -> DataFrame:
    """Customers whose service is DOWN (exactly), from latest statuses and active assignments."""
    down = status.where(F.col("status") == STATUS_DOWN).select("service_id")
    return down.join(assignments, "service_id", "inner").select("customer_id", "service_id", "segment")


def affected_customers(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Customers whose service is DOWN (exactly) and assigned to them at the cutoff."""
    return customers_of_down_services(latest_status(mon, cutoff), active_assignments(prov, cutoff))


# ---------------------------------------------------------------- periods


def considered_observations(mon: DataFrame, cutoff: Cutoff | None = DEFAULT_CUTOFF) -> DataFrame:
    """Keyed, timed rows whose status is exactly UP or DOWN (others are ignored,
    so the previous state continues), at or before the cutoff when one is given."""
    rows = keyed_rows(mon).where(is_known_status("status"))
    if cutoff is not None:
        rows = filter_cutoff(rows, cutoff)
    return rows.select("service_id", "time", "status")


def _status_runs(mon: DataFrame, cutoff: Cutoff | None, bucket_seconds: int) -> DataFrame:
    """Runs of equal UP/DOWN states with ``previous_status`` and ``until`` (NULL for the last one).

    Same-instant rows are ordered DOWN before UP; repeated lines cannot start a
    run because they repeat the state.
    """
    return state_runs(
        considered_observations(mon, cutoff), "service_id", "time", "status",
        previous="previous_status", end="until", tiebreak=["status"], bucket_seconds=bucket_seconds,
    )


def status_changes(
    mon: DataFrame,
    cutoff: Cutoff | None = None,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every change point of each service's UP/DOWN state with the state it left."""
    return _status_runs(mon, cutoff, bucket_seconds).select("service_id", "time", "status", "previous_status")


def status_periods(
    mon: DataFrame,
    cutoff: Cutoff = DEFAULT_CUTOFF,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every UP and DOWN period of each service, the last one closed at the cutoff."""
    end = F.coalesce(F.col("until"), cutoff_literal(cutoff))
    return _status_runs(mon, cutoff, bucket_seconds).select(
        "service_id",
        "status",
        F.col("time").alias("period_start"),
        end.alias("period_end"),
        duration_seconds("time", end).alias("duration_seconds"),
    )


def open_ended_periods(
    mon: DataFrame,
    cutoff: Cutoff | None = DEFAULT_CUTOFF,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Outage periods with ``downtime_end`` NULL when no UP row ended them.

    With a cutoff only rows up to it are considered; without one, all rows.
    """
    return _status_runs(mon, cutoff, bucket_seconds).where(F.col("status") == STATUS_DOWN).select(
        "service_id", F.col("time").alias("downtime_start"), F.col("until").alias("downtime_end")
    )


def outage_periods(
    mon: DataFrame,
    cutoff: Cutoff = DEFAULT_CUTOFF,
    *,
    with_open_flag: bool = False,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Each run of DOWN observations as one period, open ones closed at the cutoff.

    A period starts at a DOWN whose previous considered row is absent or UP,
    later DOWNs extend it, and it ends at the first later UP.  The plan has no
    self-join: change points, then the next change point's time.
    """
    raw = open_ended_periods(mon, cutoff, bucket_seconds=bucket_seconds)
    end = F.coalesce(F.col("downtime_end"), cutoff_literal(cutoff))
    cols = [
        "service_id",
        "downtime_start",
        end.alias("downtime_end"),
        duration_seconds("downtime_start", end).alias("duration_seconds"),
    ]
    if with_open_flag:
        cols.append(F.col("downtime_end").isNull().alias("still_open"))
    return raw.select(*cols)


def attribute_periods(periods: DataFrame, prov: DataFrame, *, how: str = "inner") -> DataFrame:
    """Attach customer and segment of the last provisioning row at or before
    each period's start (inclusive); tombstone matches are kept."""
    rows = keyed_rows(prov)
    return asof_join(
        periods, rows,
        left_key="service_id", left_time="downtime_start",
        right_key="service_id", right_time="time",
        payload=["customer_id", "segment"],
        right_tiebreak=["customer_id", "segment"],
        how=how,
    )


def attributed_outages(mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF) -> DataFrame:
    """Outage periods with the customer and segment in force when each began."""
    periods = outage_periods(mon, cutoff)
    prov_upto = filter_cutoff(prov, cutoff)  # later provisioning cannot precede a start
    return attribute_periods(periods, prov_upto)


def outages_of_segment(attributed: DataFrame, segment: str = "BUSINESS") -> DataFrame:
    """Attributed periods that began while a real customer of ``segment`` held the service."""
    return attributed.where((F.col("segment") == F.lit(segment)) & is_real_customer("customer_id"))


def business_outages(
    mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, segment: str = "BUSINESS"
) -> DataFrame:
    """Attributed periods that began while a real customer of ``segment`` held the service."""
    return outages_of_segment(attributed_outages(mon, prov, cutoff), segment)


def duration_stats(outages: DataFrame) -> DataFrame:
    """One row: unrounded mean and maximum duration; NULLs on empty input."""
    return outages.agg(
        F.avg("duration_seconds").cast("double").alias("mean_duration_seconds"),
        F.max("duration_seconds").cast("long").alias("max_duration_seconds"),
    )


def business_outage_stats(
    mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, segment: str = "BUSINESS"
) -> DataFrame:
    """Mean and longest duration of business outages (over periods, not customers)."""
    return duration_stats(business_outages(mon, prov, cutoff, segment))


def formatted_outage_stats(stats: DataFrame) -> DataFrame:
    """Statistics as display text with two decimals; NULL stays NULL."""
    from eventstate.functions.timeparse import format_two_decimals

    return stats.select(
        format_two_decimals("mean_duration_seconds").alias("mean_text"),
        format_two_decimals("max_duration_seconds").alias("max_text"),
    )
