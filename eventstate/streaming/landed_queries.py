"""The core outage questions, answered from landed tables.

The feeds are landed once as typed tables split by event day.  Any cutoff can then
be asked of them: only days up to it are read, and no text is parsed again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate import DEFAULT_CUTOFF
from eventstate.functions.predicates import is_real_customer
from eventstate.functions.timeparse import parse_cutoff
from eventstate.plans import outages
from eventstate.sources.feeds import MONITORING_SCHEMA, PROVISIONING_SCHEMA
from eventstate.streaming.feeds import ingest_feeds, read_landed


def landed_results(
    spark: SparkSession,
    landing_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    keep: Callable[[str, DataFrame], DataFrame] = lambda name, result: result,
) -> dict[str, DataFrame]:
    """Result of each question at ``cutoff``, from the tables below ``landing_dir``.

    Some questions start from the result of another.  ``keep`` may store a result when it
    is named and return the stored rows, so that none is worked out twice.
    """
    mon = read_landed(spark, f"{landing_dir}/monitoring", MONITORING_SCHEMA, until=cutoff)
    prov = read_landed(spark, f"{landing_dir}/provisioning", PROVISIONING_SCHEMA, until=cutoff)
    status = keep("latest_status", outages.latest_status(mon, cutoff))
    assignments = keep("active_assignments", outages.active_assignments(prov, cutoff))
    periods = keep("outage_periods", outages.outage_periods(mon, cutoff))
    attributed = keep("attributed_outages", outages.attribute_periods(periods, outages.filter_cutoff(prov, cutoff)))
    return {
        "latest_status": status,
        "active_assignments": assignments,
        "affected_customers": keep("affected_customers", outages.customers_of_down_services(status, assignments)),
        "outage_periods": periods,
        "attributed_outages": attributed,
        "business_outages": keep("business_outages", outages.outages_of_segment(attributed)),
    }


def _summary(name: str, result: DataFrame) -> DataFrame:
    """One row about a result, also about an empty one."""
    nothing = F.lit(None).cast("long")
    has_customer, has_duration = (c in result.columns for c in ("customer_id", "duration_seconds"))
    real = F.when(is_real_customer("customer_id"), F.col("customer_id"))
    return result.agg(
        F.lit(name).alias("query"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("service_id").alias("services"),
        (F.count_distinct(real) if has_customer else F.max(nothing)).alias("customers"),
        F.avg("duration_seconds" if has_duration else nothing).cast("double").alias("mean_duration_seconds"),
        F.max("duration_seconds" if has_duration else nothing).alias("max_duration_seconds"),
    )


def answer_from_landed(spark: SparkSession, landing_dir: str, results_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Write each result as a table below ``results_dir``; returns one row about each."""
    parse_cutoff(cutoff)

    def stored(name: str, result: DataFrame) -> DataFrame:
        result.write.mode("overwrite").parquet(f"{results_dir}/{name}")
        return spark.read.schema(result.schema).parquet(f"{results_dir}/{name}")

    results = landed_results(spark, landing_dir, cutoff, stored)
    return reduce(DataFrame.unionByName, [_summary(name, result) for name, result in results.items()])


def land_and_answer(
    spark: SparkSession, monitoring_input: str, provisioning_input: str, work_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Land the new drop files of both feeds below ``work_dir``, then answer all questions."""
    parse_cutoff(cutoff)
    ingest_feeds(spark, monitoring_input, provisioning_input, f"{work_dir}/landed")
    return answer_from_landed(spark, f"{work_dir}/landed", f"{work_dir}/results", cutoff)
