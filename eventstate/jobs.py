"""Ready-to-run jobs: each takes a session and a folder of raw tables
(``monitoring.parquet``, ``provisioning.parquet``, ``report_requests.parquet``)
and returns the result DataFrame without running it.

These are the entry points a scheduler or notebook calls; the DataFrame-level
functions they wrap live in :mod:`eventstate.plans`.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventstate import DEFAULT_CUTOFF
from eventstate.operators.lineage import shared_folder
from eventstate.plans import analytics as A
from eventstate.plans import graph as G
from eventstate.plans import history as H
from eventstate.plans import outages as O
from eventstate.plans import quality as Q
from eventstate.plans import report as R
from eventstate.plans import forecast, restatements
from eventstate.sources.feeds import (
    read_monitoring,
    read_provisioning,
    read_raw_monitoring,
    read_raw_provisioning,
    read_report_requests,
)


def latest_status(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return O.latest_status(read_monitoring(spark, tables_dir), cutoff)


def active_assignments(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return O.active_assignments(read_provisioning(spark, tables_dir), cutoff)


def affected_customers(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return O.affected_customers(read_monitoring(spark, tables_dir), read_provisioning(spark, tables_dir), cutoff)


def outage_periods(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return O.outage_periods(read_monitoring(spark, tables_dir), cutoff)


def attributed_outages(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return O.attributed_outages(read_monitoring(spark, tables_dir), read_provisioning(spark, tables_dir), cutoff)


def business_outages(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, segment: str = "BUSINESS"
) -> DataFrame:
    return O.business_outages(
        read_monitoring(spark, tables_dir), read_provisioning(spark, tables_dir), cutoff, segment
    )


def business_outage_stats(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, segment: str = "BUSINESS"
) -> DataFrame:
    return O.business_outage_stats(
        read_monitoring(spark, tables_dir), read_provisioning(spark, tables_dir), cutoff, segment
    )


def formatted_outage_stats(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return O.formatted_outage_stats(business_outage_stats(spark, tables_dir, cutoff))


def status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.status_changes(read_monitoring(spark, tables_dir))


def status_periods(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return O.status_periods(read_monitoring(spark, tables_dir), cutoff)


def _mon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_monitoring(spark, tables_dir)


def _prov(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_provisioning(spark, tables_dir)


def service_status_summary(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.service_status_summary(_mon(spark, tables_dir), cutoff)


def customer_service_counts(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.customer_service_counts(_prov(spark, tables_dir), cutoff)


def unprovisioned_services(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.unprovisioned_services(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def unmonitored_assignments(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.unmonitored_assignments(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def silent_services(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.silent_services(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def multi_service_customer_outages(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    return A.multi_service_customer_outages(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def segment_outage_stats(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.segment_outage_stats(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def customer_downtime_totals(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.customer_downtime_totals(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def downtime_by_segment_day(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.downtime_by_segment_day(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def repeat_outage_customers(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.repeat_outage_customers(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def sla_breaches(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.sla_breaches(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def segment_reclassified_outages(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.segment_reclassified_outages(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def orphan_outages(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.orphan_outages(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def open_outages(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.open_outages(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def longest_outages(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.longest_outages(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def most_failing_services(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.most_failing_services(_mon(spark, tables_dir), cutoff)


def mtbf_by_service(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.mtbf_by_service(_mon(spark, tables_dir), cutoff)


def repair_time_curve(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.repair_time_curve(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def outage_duration_percentiles(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.outage_duration_percentiles(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def outage_duration_histogram(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.outage_duration_histogram(_mon(spark, tables_dir), cutoff)


def approx_outage_duration_quantiles(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    return A.approx_outage_duration_quantiles(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def approx_distinct_affected_customers(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    return A.approx_distinct_affected_customers(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def approx_frequent_failing_services(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    return A.approx_frequent_failing_services(_mon(spark, tables_dir), cutoff)


def service_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.service_activity_span(_mon(spark, tables_dir))


def service_availability(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.service_availability(_mon(spark, tables_dir), cutoff)


def daily_downtime_by_service(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.daily_downtime_by_service(_mon(spark, tables_dir), cutoff)


def hourly_down_services(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.hourly_down_services(_mon(spark, tables_dir), cutoff)


def peak_concurrent_outages(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.peak_concurrent_outages(_mon(spark, tables_dir), cutoff)


def flapping_services(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.flapping_services(_mon(spark, tables_dir), cutoff)


def merged_outages(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.merged_outages(_mon(spark, tables_dir), cutoff)


def daily_outage_anomalies(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.daily_outage_anomalies(_mon(spark, tables_dir), cutoff)


def _write_split(spark: SparkSession, split: tuple[DataFrame, DataFrame], out_dir: str | None) -> DataFrame:
    """Writes ``clean`` and ``quarantine`` below ``out_dir`` (a new shared folder if none) and returns the latter."""
    folder = out_dir or f"{shared_folder(spark)}/split-{uuid4().hex}"
    Q.write_split(*split, f"{folder}/clean", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def monitoring_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_split(spark, Q.split_monitoring(read_raw_monitoring(spark, tables_dir)), out_dir)


def provisioning_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_split(spark, Q.split_provisioning(read_raw_provisioning(spark, tables_dir)), out_dir)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_deliveries(read_raw_monitoring(spark, tables_dir), read_raw_provisioning(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_arrivals(_mon(spark, tables_dir))


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.file_ingest_audit(read_raw_monitoring(spark, tables_dir), read_raw_provisioning(spark, tables_dir))


def loaded_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.loaded_event_counts(_mon(spark, tables_dir), _prov(spark, tables_dir))


def assignment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.assignment_history(_prov(spark, tables_dir))


def provisioning_before_outage(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return H.provisioning_before_outage(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def status_at_provisioning(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return H.status_at_provisioning(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def provisioned_while_down(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return H.provisioned_while_down(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def service_timeline(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return H.service_timeline(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def customer_downtime_exposure(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return H.customer_downtime_exposure(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)


def linked_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.linked_customer_groups(_prov(spark, tables_dir))


def status_at_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_at_cutoffs(_mon(spark, tables_dir), read_report_requests(spark, tables_dir))


def affected_at_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.affected_at_cutoffs(_mon(spark, tables_dir), _prov(spark, tables_dir), read_report_requests(spark, tables_dir))


def request_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.request_reports(_mon(spark, tables_dir), _prov(spark, tables_dir), read_report_requests(spark, tables_dir))


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatements.report_restatements(
        _mon(spark, tables_dir), _prov(spark, tables_dir), read_report_requests(spark, tables_dir)
    )


def outage_duration_forecast(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return forecast.outage_duration_forecast(_mon(spark, tables_dir), _prov(spark, tables_dir), cutoff)
