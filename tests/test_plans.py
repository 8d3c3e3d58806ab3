"""Physical plans: built-in expressions only, pruning and pushdown into the scan."""

import re

from eventstate.plans import analytics as A
from eventstate.plans import outages as O
from eventstate.plans import quality as Q
from eventstate.sources.feeds import (
    MONITORING_SCHEMA,
    read_monitoring,
    read_provisioning,
    read_raw_monitoring,
    read_raw_provisioning,
)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(spark, small_tables):
    m, p = read_monitoring(spark, small_tables), read_provisioning(spark, small_tables)
    for df in [
        O.affected_customers(m, p),
        O.business_outage_stats(m, p),
        A.peak_concurrent_outages(m),
        A.flapping_services(m),
        A.longest_outages(m, p),
    ]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_cutoff_and_columns_reach_a_typed_scan(spark, small_tables, scratch):
    path = f"{scratch}/landed_monitoring"
    read_monitoring(spark, small_tables).write.mode("overwrite").parquet(path)
    landed = spark.read.schema(MONITORING_SCHEMA).parquet(path)
    text = O.latest_status(landed)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(service_id), IsNotNull(time), LessThanOrEqual(time," in text
    assert "source_file" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_text_times_are_parsed_once_for_each_row(spark, small_tables):
    m = read_monitoring(spark, small_tables)
    for df in [A.outage_duration_histogram(m), O.latest_status(m)]:
        assert plan(df).count("RLIKE") == 1


def groups_by_line(df):
    return re.search(r"keys=\[[^\]]*\bline_no#", plan(df)) is not None


def test_repeated_lines_are_found_without_a_group_for_each_line(spark, small_tables):
    raw = read_raw_monitoring(spark, small_tables), read_raw_provisioning(spark, small_tables)
    assert not groups_by_line(Q.duplicate_deliveries(*raw))


def test_lines_of_a_file_are_counted_without_a_group_for_each(spark, small_tables):
    raw = read_raw_monitoring(spark, small_tables), read_raw_provisioning(spark, small_tables)
    assert not groups_by_line(Q.file_ingest_audit(*raw))


def test_observations_are_counted_without_a_group_for_each_line(spark, small_tables):
    assert not groups_by_line(A.service_activity_span(read_monitoring(spark, small_tables)))


def test_late_lines_are_found_without_a_group_for_each_line(spark, small_tables):
    assert not groups_by_line(Q.late_arrivals(read_monitoring(spark, small_tables)))
