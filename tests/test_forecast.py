"""Forecasts of outage durations against a plain loop."""

import math

import pytest

from eventstate import jobs


def test_only_finished_outages_count(spark, small_tables):
    got = jobs.outage_duration_forecast(spark, small_tables).collect()
    real = [r for r in jobs.attributed_outages(spark, small_tables).collect() if r.customer_id]
    assert len(got) == len(real)
    length = {(r.service_id, r.downtime_start): r.duration_seconds for r in got}
    over = [r for r in real if length[r.service_id, r.downtime_start] is not None]
    for r in got:
        past = [o for o in over if o.downtime_end < r.downtime_start]
        own = [math.log1p(o.duration_seconds) for o in past if o.service_id == r.service_id and o.customer_id]
        segment = [math.log1p(o.duration_seconds) for o in past if o.segment == r.segment]
        assert r.earlier_outages == len(own)
        if not segment:
            assert r.forecast_seconds is None
            continue
        want = math.expm1((sum(own) + 3 * sum(segment) / len(segment)) / (len(own) + 3))
        assert r.forecast_seconds == pytest.approx(want)
