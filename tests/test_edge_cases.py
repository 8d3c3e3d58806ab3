"""One service each, cutoff at second 10; periods as (start, end, duration) in seconds."""

import pytest

from eventstate.functions.timeparse import epoch_seconds
from eventstate.plans import analytics as A
from eventstate.plans import outages as O
from tests.helpers import at, mon, prov

S = "svc"
T = at(10)
BASE = 1618387200  # 2021-04-14T08:00:00Z


def periods(spark, monitoring):
    df = O.outage_periods(mon(spark, monitoring), T)
    out = df.select(
        "service_id", epoch_seconds("downtime_start").alias("s"), epoch_seconds("downtime_end").alias("e"),
        "duration_seconds",
    ).collect()
    return sorted((r.s - BASE, r.e - BASE, r.duration_seconds) for r in out if r.service_id is not None)


def ev(*pairs, service=S):
    return [(at(t), service, st) for st, t in pairs]


@pytest.mark.parametrize(
    "events, expected",
    [
        (ev(("DOWN", 1), ("UP", 3)), [(1, 3, 2)]),
        (ev(("UP", 1), ("DOWN", 2), ("DOWN", 4), ("UP", 6)), [(2, 6, 4)]),
        (ev(("DOWN", 7)), [(7, 10, 3)]),
        (ev(("DOWN", 7), ("UP", 12)), [(7, 10, 3)]),
        (ev(("UP", 1), ("UP", 2)), []),
        (ev(("UP", 1), ("OTHER", 2), ("DOWN", 3), ("UP", 4), ("DOWN", 5)), [(3, 4, 1), (5, 10, 5)]),
        (ev(("DOWN", 1), (None, 2), ("DOWN", 3), ("UP", 4)), [(1, 4, 3)]),
        (ev(("DOWN", 1), ("UP", 1)), [(1, 1, 0)]),
        (ev(("UP", 1), ("DOWN", 1)), [(1, 1, 0)]),
        (ev(("DOWN", 1), ("UP", 2), service=None), []),
        (ev(("down", 1), ("DOWN ", 2)), []),
    ],
)
def test_periods(spark, events, expected):
    assert periods(spark, events) == expected


def test_fractional_seconds_floor_each_endpoint(spark):
    events = ev(("DOWN", 0.9), ("UP", 1.1), ("DOWN", 2.1), ("UP", 2.9))
    assert periods(spark, events) == [(0, 1, 1), (2, 2, 0)]
    m = mon(spark, events)
    p = prov(spark, [(at(0), S, "c", "BUSINESS")])
    stats = O.business_outage_stats(m, p, T).collect()[0]
    assert (stats.mean_duration_seconds, stats.max_duration_seconds) == (0.5, 1)


def test_tied_statuses_latest_is_up(spark):
    latest = O.latest_status(mon(spark, ev(("UP", 1), ("DOWN", 1))), T).collect()
    assert [r.status for r in latest] == ["UP"]


def test_never_down_gives_one_null_row(spark):
    stats = O.business_outage_stats(
        mon(spark, ev(("UP", 1), ("UP", 2))), prov(spark, [(at(0), S, "c", "BUSINESS")]), T
    ).collect()
    assert len(stats) == 1 and stats[0].mean_duration_seconds is None and stats[0].max_duration_seconds is None


def test_never_provisioned_is_in_periods_only(spark):
    m, p = mon(spark, ev(("DOWN", 1))), prov(spark, [(at(0), "other", "c", "BUSINESS")])
    assert O.outage_periods(m, T).count() == 1
    assert O.affected_customers(m, p, T).count() == 0
    assert O.attributed_outages(m, p, T).count() == 0
    orphan = A.orphan_outages(m, p, T).collect()
    assert [r.reason for r in orphan] == ["never_provisioned"]


def test_provisioned_mid_outage_counts_now_not_at_start(spark):
    m, p = mon(spark, ev(("DOWN", 1))), prov(spark, [(at(2), S, "c", "BUSINESS")])
    assert O.affected_customers(m, p, T).count() == 1
    assert O.attributed_outages(m, p, T).count() == 0


def test_tombstone_before_outage_is_kept_with_null_customer(spark):
    m = mon(spark, ev(("DOWN", 3)))
    p = prov(spark, [(at(1), S, "c", "BUSINESS"), (at(2), S, None, None)])
    assert O.affected_customers(m, p, T).count() == 0
    att = O.attributed_outages(m, p, T).collect()
    assert len(att) == 1 and att[0].customer_id is None
    assert O.business_outages(m, p, T).count() == 0
    assert [r.reason for r in A.orphan_outages(m, p, T).collect()] == ["unprovisioned"]


def test_empty_customer_is_a_tombstone(spark):
    m = mon(spark, ev(("DOWN", 3)))
    p = prov(spark, [(at(1), S, "", "BUSINESS")])
    assert O.active_assignments(p, T).count() == 0
    assert [r.customer_id for r in O.attributed_outages(m, p, T).collect()] == [""]
    assert O.business_outages(m, p, T).count() == 0


def test_tombstone_mid_outage_does_not_cut_the_period(spark):
    m = mon(spark, ev(("DOWN", 2), ("UP", 8)))
    p = prov(spark, [(at(1), S, "c", "BUSINESS"), (at(4), S, None, None)])
    got = O.business_outages(m, p, T).select("duration_seconds").collect()
    assert [r.duration_seconds for r in got] == [6]


def test_older_assignment_never_revives_a_tombstone(spark):
    p = prov(spark, [(at(1), S, "c", "BUSINESS"), (at(3), S, None, None)])
    assert O.active_assignments(p, T).count() == 0


def test_same_instant_assignment_beats_tombstone(spark):
    p = prov(spark, [(at(3), S, "c", "BUSINESS"), (at(3), S, None, None)])
    assert [r.customer_id for r in O.active_assignments(p, T).collect()] == ["c"]


def test_provisioning_at_outage_start_applies(spark):
    m = mon(spark, ev(("DOWN", 3), ("UP", 5)))
    p = prov(spark, [(at(1), S, "a", "RESIDENTIAL"), (at(3), S, "b", "BUSINESS")])
    assert [r.customer_id for r in O.attributed_outages(m, p, T).collect()] == ["b"]


def test_malformed_times_fail_every_cutoff(spark):
    m = mon(spark, [("N/A", S, "DOWN"), ("2021-02-30T08:00:00Z", S, "DOWN"), ("1618387200", S, "DOWN"),
                    (None, S, "DOWN"), ("2021-04-14T10:00:01+02:00", S, "DOWN")])
    latest = O.latest_status(m, T).collect()
    assert [(r.service_id, r.status) for r in latest] == [(S, "DOWN")]
    assert m.where("time is null").count() == 4
