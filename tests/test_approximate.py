"""Approximate reports stay within their error bounds of the exact answers."""

from collections import Counter, defaultdict
from math import ceil

import pytest

from eventstate import jobs


@pytest.fixture(scope="module")
def outages(spark, small_tables):
    return [r for r in jobs.attributed_outages(spark, small_tables).collect() if r.customer_id]


def test_quantiles_are_durations_near_their_rank(spark, small_tables, outages):
    found = jobs.approx_outage_duration_quantiles(spark, small_tables).collect()
    durations = defaultdict(list)
    for r in outages:
        durations[r.segment].append(r.duration_seconds)
    assert found
    for row in found:
        ordered = sorted(durations[row.segment])
        assert row.outages == len(ordered)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            places = [i for i, d in enumerate(ordered, 1) if d == value]
            assert min(abs(i - ceil(q * len(ordered))) for i in places) <= 0.01 * len(ordered)


def test_distinct_customers_within_five_percent(spark, small_tables, outages):
    customers, periods = defaultdict(set), Counter()
    for r in outages:
        customers[r.downtime_start.date()].add(r.customer_id)
        periods[r.downtime_start.date()] += 1
    found = jobs.approx_distinct_affected_customers(spark, small_tables).collect()
    assert {r.day: r.outages for r in found} == periods
    for r in found:
        assert abs(r.customers - len(customers[r.day])) <= 0.05 * len(customers[r.day])


def test_frequent_services_are_all_found(spark, small_tables):
    exact = Counter(r.service_id for r in jobs.outage_periods(spark, small_tables).collect())
    total = sum(exact.values())
    found = {r.service_id: r.outages for r in jobs.approx_frequent_failing_services(spark, small_tables).collect()}
    assert {s for s, n in exact.items() if n >= 0.001 * total} <= found.keys()
    assert all(exact[s] >= 0.0005 * total and abs(exact[s] - n) <= 0.0005 * total for s, n in found.items())
