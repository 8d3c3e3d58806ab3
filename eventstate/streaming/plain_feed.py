"""Monitoring drop files in the plain layout ``time,service_id,status``.

Their lines name neither file nor number, so equal lines can't be told from copies:
each one is landed, exactly once, and each one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from eventstate.functions.predicates import STATUS_DOWN
from eventstate.functions.timeparse import parse_instant
from eventstate.streaming.feeds import await_all, feed_stream, land_stream, read_landed

PLAIN_FEED_SCHEMA = StructType([StructField(c, StringType()) for c in ("time", "service_id", "status")])
PLAIN_SCHEMA = StructType(
    [StructField("time", TimestampType()), StructField("service_id", StringType()), StructField("status", StringType())]
)


def normalize_plain(raw: DataFrame) -> DataFrame:
    """Typed lines; an empty field is NULL, all other text stays as it is."""
    kept = {c: F.nullif(F.col(c), F.lit("")) for c in ("service_id", "status")}
    return raw.select(parse_instant("time").alias("time"), *[value.alias(c) for c, value in kept.items()])


def land_plain_feed(
    spark: SparkSession, input_path: str, out_path: str, checkpoint: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Land all new drop files and return the landed table."""
    stream = feed_stream(spark, input_path, PLAIN_FEED_SCHEMA, files_per_batch=files_per_batch)
    await_all([land_stream(stream, normalize_plain, out_path, checkpoint)])
    return read_landed(spark, out_path, PLAIN_SCHEMA)


def down_counts(lines: DataFrame, width: str = "5 minutes") -> DataFrame:
    """DOWN lines and distinct down services per window of event time, however late a line came."""
    counted = (
        lines.where(F.col("time").isNotNull() & F.col("service_id").isNotNull() & (F.col("status") == STATUS_DOWN))
        .groupBy(F.window("time", width).alias("w"), "service_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counted.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        F.sum("lines").alias("down_observations"), F.count(F.lit(1)).alias("services_down")
    )
