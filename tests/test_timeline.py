"""The joint history of status and customer, and the plans of the sequence operators."""

import pytest

from eventstate.plans import analytics as A
from eventstate.sources.feeds import read_monitoring, read_provisioning
from tests.helpers import at, mon, rows


@pytest.fixture(scope="module")
def feeds(spark, small_tables):
    return read_monitoring(spark, small_tables), read_provisioning(spark, small_tables)


def shuffles(df):
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count("Exchange hashpartitioning"), final.count("Scan parquet")


def test_availability_reads_the_observations_once(feeds):
    assert shuffles(A.service_availability(feeds[0]))[1] == 1


def test_daily_downtime_finds_the_outages_once(feeds):
    assert shuffles(A.daily_downtime_by_service(feeds[0])) == (3, 1)


def test_an_outage_of_no_seconds_counts_only_on_days_with_downtime(spark):
    """Made-up feed: "s" has one outage of no whole second beside a longer one, "t" has only such an outage."""
    m = mon(spark, [(at(1.2), "s", "DOWN"), (at(1.7), "s", "UP"), (at(5), "s", "DOWN"), (at(9), "s", "UP"), (at(1.2), "t", "DOWN"), (at(1.7), "t", "UP")])
    got = A.daily_downtime_by_service(m, at(60)).drop("day")
    assert rows(got) == [("s", 4, 2)]


def test_hourly_counts_find_the_outages_once(feeds):
    assert shuffles(A.hourly_down_services(feeds[0])) == (3, 1)


def test_hours_without_changes_have_a_row(spark):
    """Made-up feed: one outage over three full hours, a second one within an hour, and a last one still open."""
    times = [("08:30", "DOWN"), ("11:30", "UP"), ("13:10", "DOWN"), ("13:20", "UP"), ("15:00", "DOWN")]
    m = mon(spark, [(f"2021-04-14T{t}:00Z", "s", status) for t, status in times])
    got = A.hourly_down_services(m, "2021-04-14T17:59:00Z").orderBy("hour").collect()
    assert [(r.hour.hour, r.services_down) for r in got] == [(8, 0), (9, 1), (10, 1), (11, 1), (12, 0), (13, 0), (14, 0), (15, 1), (16, 1), (17, 1)]
