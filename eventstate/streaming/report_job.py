"""The whole outage report: land both feeds, then report at one cutoff.

Validates the cutoff before any Spark work, lands both drop-file feeds
concurrently (failing if either fails), writes the affected customers, the
business outages and their statistics as Parquet tables, and returns a
one-row summary built from the written tables.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate import DEFAULT_CUTOFF
from eventstate.functions.timeparse import parse_cutoff
from eventstate.plans.outages import affected_customers, business_outages, duration_stats
from eventstate.sources.feeds import MONITORING_SCHEMA, PROVISIONING_SCHEMA
from eventstate.streaming.feeds import ingest_feeds, read_landed

RESULT_TABLES = ("affected_customers", "business_outages", "business_outage_stats")


def run_outage_report(
    spark: SparkSession,
    monitoring_input: str,
    provisioning_input: str,
    work_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    segment: str = "BUSINESS",
) -> DataFrame:
    """Run the job; result tables go to ``work_dir/results/<name>``."""
    parse_cutoff(cutoff)
    mon, prov = ingest_feeds(spark, monitoring_input, provisioning_input, f"{work_dir}/landed")
    mon_until = read_landed(spark, f"{work_dir}/landed/monitoring", MONITORING_SCHEMA, until=cutoff)
    prov_until = read_landed(spark, f"{work_dir}/landed/provisioning", PROVISIONING_SCHEMA, until=cutoff)
    results = f"{work_dir}/results"

    affected_customers(mon_until, prov_until, cutoff).write.mode("overwrite").parquet(f"{results}/affected_customers")
    business_outages(mon_until, prov_until, cutoff, segment).write.mode("overwrite").parquet(f"{results}/business_outages")
    business = spark.read.parquet(f"{results}/business_outages")
    duration_stats(business).write.mode("overwrite").parquet(f"{results}/business_outage_stats")
    affected = spark.read.parquet(f"{results}/affected_customers")

    def part(df: DataFrame, slot: int, duration: str | None = None) -> DataFrame:
        flags = [F.lit(1 if i == slot else 0).alias(f"c{i}") for i in range(4)]
        d = F.col(duration).cast("long") if duration else F.lit(None).cast("long")
        return df.select(*flags, d.alias("d"))

    every = (
        part(mon, 0)
        .unionByName(part(prov, 1))
        .unionByName(part(affected, 2))
        .unionByName(part(business, 3, "duration_seconds"))
    )
    return every.agg(
        F.coalesce(F.sum("c0"), F.lit(0)).cast("long").alias("monitoring_events"),
        F.coalesce(F.sum("c1"), F.lit(0)).cast("long").alias("provisioning_events"),
        F.coalesce(F.sum("c2"), F.lit(0)).cast("long").alias("affected_customers"),
        F.coalesce(F.sum("c3"), F.lit(0)).cast("long").alias("business_outages"),
        F.avg("d").cast("double").alias("mean_duration_seconds"),
        F.max("d").cast("long").alias("max_duration_seconds"),
    )
