"""The two-service sample feed and its expected answers at several cutoffs."""

import pytest

from eventstate.plans import outages as O
from tests.helpers import mon, prov, rows

A, B = "igf-serv-10000", "igf-serv-10001"

MONITORING = [
    ("2021-04-14T08:09:43Z", A, "UP"),
    ("2021-04-14T08:09:45Z", A, "DOWN"),
    ("2021-04-14T08:09:47Z", A, "DOWN"),
    ("2021-04-14T08:09:49Z", A, "UP"),
    ("2021-04-14T08:09:51Z", A, "DOWN"),
    ("2021-04-14T08:09:52Z", A, "UP"),
    ("2021-04-14T08:09:55Z", B, "UP"),
    ("2021-04-14T08:09:57Z", B, "DOWN"),
    ("2021-04-14T08:10:00Z", B, "UP"),
]
PROVISIONING = [
    ("2021-04-14T08:09:41Z", A, "c1", "RESIDENTIAL"),
    ("2021-04-14T08:09:46Z", A, "c1", "BUSINESS"),
    ("2021-04-14T08:09:50Z", A, None, None),
    ("2021-04-14T08:09:51Z", A, "c1", "BUSINESS"),
    ("2021-04-14T08:09:56Z", B, "c2", "RESIDENTIAL"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    return mon(spark, MONITORING), prov(spark, PROVISIONING)


@pytest.mark.parametrize(
    "clock, affected, durations, mean, maximum",
    [
        ("08:09:40", [], [], None, None),
        ("08:09:46", [("c1", A, "BUSINESS")], [1], None, None),
        ("08:09:50", [], [4], None, None),
        ("08:09:51", [("c1", A, "BUSINESS")], [4, 0], 0.0, 0),
        ("08:09:52", [], [4, 1], 1.0, 1),
        ("08:09:58", [("c2", B, "RESIDENTIAL")], [4, 1, 1], 1.0, 1),
        ("08:10:00", [], [4, 1, 3], 1.0, 1),
    ],
)
def test_answers_at_cutoff(feeds, clock, affected, durations, mean, maximum):
    m, p = feeds
    cutoff = f"2021-04-14T{clock}Z"
    assert rows(O.affected_customers(m, p, cutoff)) == sorted(affected, key=repr)
    periods = O.outage_periods(m, cutoff).orderBy("downtime_start").collect()
    assert [r.duration_seconds for r in periods] == durations
    stats = O.business_outage_stats(m, p, cutoff).collect()
    assert len(stats) == 1
    assert stats[0].mean_duration_seconds == mean
    assert stats[0].max_duration_seconds == maximum


def test_formatted_stats_keep_null(feeds):
    m, p = feeds
    text = O.formatted_outage_stats(O.business_outage_stats(m, p, "2021-04-14T08:09:46Z")).collect()[0]
    assert text.mean_text is None and text.max_text is None
    text = O.formatted_outage_stats(O.business_outage_stats(m, p, "2021-04-14T08:09:52Z")).collect()[0]
    assert (text.mean_text, text.max_text) == ("1.00", "1.00")


def test_malformed_cutoff_is_an_error(feeds):
    m, p = feeds
    for bad in ["2021-04-31T08:00:00Z", "yesterday", "2021-04-14 08:00:00", None]:
        with pytest.raises(ValueError):
            O.affected_customers(m, p, bad)
