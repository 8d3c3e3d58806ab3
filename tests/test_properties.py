"""Laws the outage results obey on the real tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventstate import DEFAULT_CUTOFF
from eventstate.plans import outages as O
from eventstate.sources.feeds import read_monitoring, read_provisioning
from tests.helpers import rows


@pytest.fixture(scope="module")
def feeds(spark, small_tables):
    return read_monitoring(spark, small_tables), read_provisioning(spark, small_tables)


def test_periods_never_overlap_or_go_negative(feeds):
    m, _ = feeds
    p = O.outage_periods(m)
    assert p.where("duration_seconds < 0").count() == 0
    w = Window.partitionBy("service_id").orderBy("downtime_start")
    overlaps = p.withColumn("prev_end", F.lag("downtime_end").over(w)).where("prev_end > downtime_start")
    assert overlaps.count() == 0


def test_status_periods_tile_and_contain_outages(feeds):
    m, _ = feeds
    sp = O.status_periods(m)
    w = Window.partitionBy("service_id").orderBy("period_start", "status")
    gaps = sp.withColumn("prev_end", F.lag("period_end").over(w)).where(
        "prev_end is not null and prev_end <> period_start"
    )
    assert gaps.count() == 0
    down = sp.where("status = 'DOWN'").select("service_id", "period_start", "period_end", "duration_seconds")
    assert rows(down) == rows(O.outage_periods(m))


def test_open_outage_iff_latest_considered_status_is_down(feeds):
    m, _ = feeds
    open_ = O.outage_periods(m, with_open_flag=True).where("still_open").select("service_id")
    considered = O.considered_observations(m, DEFAULT_CUTOFF)
    latest_known = O.latest_status(considered, DEFAULT_CUTOFF).where("status = 'DOWN'").select("service_id")
    assert rows(open_) == rows(latest_known)


def test_row_order_partitioning_and_later_rows_change_nothing(feeds):
    m, p = feeds
    shuffled_m = m.repartition(7, F.rand(3))
    shuffled_p = p.repartition(5, F.rand(4))
    assert rows(O.attributed_outages(m, p)) == rows(O.attributed_outages(shuffled_m, shuffled_p))
    early = m.where(F.col("time") <= F.lit(DEFAULT_CUTOFF).try_cast("timestamp"))
    assert rows(O.outage_periods(m)) == rows(O.outage_periods(early))


def test_repeated_lines_change_nothing(feeds):
    m, p = feeds
    assert rows(O.business_outage_stats(m.unionByName(m), p.unionByName(p))) == rows(O.business_outage_stats(m, p))


def test_bucket_width_does_not_change_periods(feeds):
    m, _ = feeds
    assert rows(O.outage_periods(m, bucket_seconds=60)) == rows(O.outage_periods(m, bucket_seconds=86400 * 30))
