"""Every batch query against an independent DuckDB statement of its result,
on the smallest tables and on the folder of odd rows (NULLs, repeats,
repeated keys) when present."""

import datetime
import math
import os

import duckdb
import pytest

from eventstate import jobs
from eventstate.plans import analytics_sql, outages_sql

BATCH_QUERIES = [
    "latest_status", "active_assignments", "affected_customers", "outage_periods", "attributed_outages",
    "business_outages", "business_outage_stats", "formatted_outage_stats", "status_changes", "status_periods",
    "service_status_summary", "customer_service_counts", "unprovisioned_services", "unmonitored_assignments",
    "silent_services", "multi_service_customer_outages", "segment_outage_stats", "customer_downtime_totals",
    "downtime_by_segment_day", "repeat_outage_customers", "sla_breaches", "segment_reclassified_outages",
    "orphan_outages", "open_outages", "longest_outages", "most_failing_services", "mtbf_by_service",
    "outage_duration_percentiles", "outage_duration_histogram", "service_activity_span", "service_availability",
    "daily_downtime_by_service", "hourly_down_services", "peak_concurrent_outages", "flapping_services",
    "merged_outages", "daily_outage_anomalies", "monitoring_quarantine", "provisioning_quarantine",
    "duplicate_deliveries", "late_arrivals", "file_ingest_audit", "loaded_event_counts", "assignment_history",
    "provisioning_before_outage", "status_at_provisioning", "provisioned_while_down", "customer_downtime_exposure",
    "status_at_cutoffs", "affected_at_cutoffs", "request_reports", "service_timeline", "repair_time_curve",
]


def statement(name):
    key = name.upper() + "_SQL"
    return getattr(outages_sql, key, None) or getattr(analytics_sql, key)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("monitoring", "provisioning", "report_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_statement(spark, tables, name):
    path, con = tables
    got = sorted((tuple(norm(x) for x in r) for r in getattr(jobs, name)(spark, path).collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in con.execute(statement(name)).fetchall()), key=repr)
    assert got == want
