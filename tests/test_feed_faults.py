"""Empty feeds, lines without an identity, and the two tables of a quality split."""

import tempfile

from eventstate import jobs
from eventstate.plans.quality import loaded_event_counts
from eventstate.sources.feeds import read_raw_monitoring
from eventstate.streaming import feeds
from tests.helpers import mon, prov


def test_empty_feeds_count_zero(spark):
    one = mon(spark, [("2021-04-14T08:00:00Z", "s1", "UP")])
    assert sorted(map(tuple, loaded_event_counts(one, prov(spark, [])).collect())) == [("monitoring", 1), ("provisioning", 0)]
    both = loaded_event_counts(mon(spark, []), prov(spark, [])).collect()
    assert sorted(map(tuple, both)) == [("monitoring", 0), ("provisioning", 0)]


def test_split_writes_every_line_to_one_of_two_tables(spark, small_tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quarantine = jobs.monitoring_quarantine(spark, small_tables, folder)
    key = ["source_file", "line_no"]
    clean = spark.read.parquet(f"{folder}/clean").select(*key).distinct()
    every = read_raw_monitoring(spark, small_tables).select(*key).distinct()
    assert quarantine.count() > 0 and clean.join(quarantine, key).count() == 0
    assert clean.count() + quarantine.count() == every.count()
