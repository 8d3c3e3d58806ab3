"""Builders for small hand-made feeds used by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventstate.sources.feeds import (
    MONITORING_RAW_SCHEMA,
    PROVISIONING_RAW_SCHEMA,
    normalize_monitoring,
    normalize_provisioning,
)

DAY = "2021-04-14T"


def mon(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed monitoring from (time text, service, status) triples."""
    full = [(t, s, st, "m.csv", i + 2) for i, (t, s, st) in enumerate(rows)]
    return normalize_monitoring(spark.createDataFrame(full, MONITORING_RAW_SCHEMA))


def prov(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed provisioning from (time text, service, customer, segment) tuples."""
    full = [(t, s, c, g, "p.csv", i + 2) for i, (t, s, c, g) in enumerate(rows)]
    return normalize_provisioning(spark.createDataFrame(full, PROVISIONING_RAW_SCHEMA))


def at(second: float) -> str:
    """Instant ``second`` seconds after 2021-04-14T08:00:00Z, as ISO text."""
    whole = int(second)
    frac = round(second - whole, 6)
    m, s = divmod(whole, 60)
    text = f"2021-04-14T08:{m:02d}:{s:02d}"
    if frac:
        text += f"{frac:.6f}"[1:]
    return text + "Z"


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
