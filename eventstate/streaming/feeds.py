"""Structured Streaming sources and Parquet landing for the two feeds.

Drop files are CSV with a header; every field is read as text and bound by
position (whatever the header calls the columns), so the provisioning
``segment``/``customer_segment`` header difference does not matter.  Each
line carries the drop file and line number it came from.  An unquoted empty
field is NULL and a quoted ``""`` is empty text, so both tombstone forms
survive.  Landing parses ``time`` (NULL when malformed, row kept) and
renames ``customer_segment`` to ``segment``.  Landed tables are partitioned by the UTC
day of the event, so a read up to a cutoff never opens later days.

Each landing query owns a durable checkpoint next to its output: a rerun
picks up only new files, a stopped run resumes where it committed, and the
Parquet sink's commit log makes every batch land exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from eventstate.functions.timeparse import cutoff_literal, utc_day
from eventstate.sources.feeds import (
    MONITORING_SCHEMA,
    PROVISIONING_SCHEMA,
    normalize_monitoring,
    normalize_provisioning,
)

# Text layout of the drop files, in column order.
MONITORING_FEED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("time", "service_id", "status", "source_file", "line_no")]
)
PROVISIONING_FEED_SCHEMA = StructType(
    [
        StructField(c, StringType())
        for c in ("time", "service_id", "customer_id", "customer_segment", "source_file", "line_no")
    ]
)

# Never present in the data: lets a quoted "" stay empty text while a bare empty field is NULL.
NULL_MARKER = "\u0000"

# Partition column of landed tables; NULL for lines without a valid time.
EVENT_DAY = "event_day"


def feed_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over a folder (searched recursively) of CSV drop files."""
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("nullValue", NULL_MARKER)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(path)


def monitoring_stream(spark: SparkSession, path: str, *, files_per_batch: int | None = None) -> DataFrame:
    return feed_stream(spark, path, MONITORING_FEED_SCHEMA, files_per_batch=files_per_batch)


def provisioning_stream(spark: SparkSession, path: str, *, files_per_batch: int | None = None) -> DataFrame:
    return feed_stream(spark, path, PROVISIONING_FEED_SCHEMA, files_per_batch=files_per_batch)


def land_stream(
    stream: DataFrame,
    normalize: Callable[[DataFrame], DataFrame],
    out_path: str,
    checkpoint: str,
    *,
    name: str | None = None,
) -> StreamingQuery:
    """Start landing a stream as typed Parquet; drains what is available, then stops."""
    writer = (
        normalize(stream)
        .withColumn(EVENT_DAY, utc_day("time"))
        .hint("rebalance", EVENT_DAY)  # a batch of many small drop files leaves few files for each day
        .writeStream.format("parquet")
        .partitionBy(EVENT_DAY)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(out_path)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query; if one fails, stop the others and re-raise."""
    try:
        for q in queries:
            q.awaitTermination()
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def read_landed(spark: SparkSession, out_path: str, schema: StructType, until: str | datetime | None = None) -> DataFrame:
    """Batch read of a landed table through the sink's commit log; empty input gives an empty table.

    With ``until``, days after that instant are not read, nor are lines
    without a valid time; rows later on its own day are still there.
    """
    landed = spark.read.schema(StructType([*schema.fields, StructField(EVENT_DAY, DateType())])).parquet(out_path)
    if until is not None:
        landed = landed.where(F.col(EVENT_DAY) <= utc_day(cutoff_literal(until)))
    return landed.select(*schema.fieldNames())


def ingest_monitoring(
    spark: SparkSession, input_path: str, out_path: str, checkpoint: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Land the monitoring drop files and return the landed, typed table."""
    q = land_stream(
        monitoring_stream(spark, input_path, files_per_batch=files_per_batch), normalize_monitoring, out_path, checkpoint
    )
    await_all([q])
    return read_landed(spark, out_path, MONITORING_SCHEMA)


def ingest_provisioning(
    spark: SparkSession, input_path: str, out_path: str, checkpoint: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Land the provisioning drop files and return the landed, typed table."""
    q = land_stream(
        provisioning_stream(spark, input_path, files_per_batch=files_per_batch),
        normalize_provisioning,
        out_path,
        checkpoint,
    )
    await_all([q])
    return read_landed(spark, out_path, PROVISIONING_SCHEMA)


def ingest_feeds(
    spark: SparkSession,
    monitoring_input: str,
    provisioning_input: str,
    landing_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Land both feeds concurrently under ``landing_dir`` (tables and their
    checkpoints side by side) and return the two typed tables."""
    mon_q = land_stream(
        monitoring_stream(spark, monitoring_input),
        normalize_monitoring,
        f"{landing_dir}/monitoring",
        f"{landing_dir}/_checkpoints/monitoring",
    )
    prov_q = land_stream(
        provisioning_stream(spark, provisioning_input),
        normalize_provisioning,
        f"{landing_dir}/provisioning",
        f"{landing_dir}/_checkpoints/provisioning",
    )
    await_all([mon_q, prov_q])
    return (
        read_landed(spark, f"{landing_dir}/monitoring", MONITORING_SCHEMA),
        read_landed(spark, f"{landing_dir}/provisioning", PROVISIONING_SCHEMA),
    )
