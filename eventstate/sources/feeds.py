"""Schemas and batch readers for the two feeds and the report requests.

Raw feeds keep every CSV field as text, bound by position, plus the drop file
(``source_file``) and line number (``line_no``) that name each input line.
Normalisation parses ``time`` into an instant (NULL when malformed, the row is
kept), renames ``customer_segment`` to ``segment`` and copies everything else
verbatim.  Schemas are always declared, never inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventstate.functions.timeparse import parse_instant

MONITORING_RAW_SCHEMA = StructType(
    [
        StructField("time", StringType()),
        StructField("service_id", StringType()),
        StructField("status", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
    ]
)

PROVISIONING_RAW_SCHEMA = StructType(
    [
        StructField("time", StringType()),
        StructField("service_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_segment", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
    ]
)

MONITORING_SCHEMA = StructType(
    [
        StructField("time", TimestampType()),
        StructField("service_id", StringType()),
        StructField("status", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
    ]
)

PROVISIONING_SCHEMA = StructType(
    [
        StructField("time", TimestampType()),
        StructField("service_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("segment", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
    ]
)

REPORT_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("query_time", StringType()),
        StructField("segment", StringType()),
        StructField("requested_by", StringType()),
        StructField("submitted_at", TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _parsed_once(text: str) -> Column:
    """The instant in ``text``, for a select; later filters on it do not parse the text again.

    Spark moves a filter below a projection and repeats the expression there, but not below a generator.
    """
    return F.explode(F.array(parse_instant(text)))


def normalize_monitoring(raw: DataFrame) -> DataFrame:
    """Raw monitoring text rows -> typed observations (time parsed, rest verbatim)."""
    return raw.select(
        _parsed_once("time").alias("time"),
        F.col("service_id"),
        F.col("status"),
        F.col("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
    )


def normalize_provisioning(raw: DataFrame) -> DataFrame:
    """Raw provisioning text rows -> typed change log, ``customer_segment`` as ``segment``."""
    return raw.select(
        _parsed_once("time").alias("time"),
        F.col("service_id"),
        F.col("customer_id"),
        F.col("customer_segment").alias("segment"),
        F.col("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
    )


def arrival_time(source_file: Column | str = "source_file") -> Column:
    """When a drop file arrives: at the end of the hour or day (UTC) that its name carries.

    ``..._2026030100_c00.csv`` is an hourly file, ``..._20260301_c00.csv`` a
    daily one; other names give NULL.
    """
    stamp = F.regexp_extract(source_file, r"_(\d{8}|\d{10})_[^/]*$", 1)
    text = F.regexp_replace(F.rpad(stamp, 10, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:00:00Z")
    length = F.when(F.length(stamp) == 10, 3600).otherwise(86400)
    return F.timestamp_seconds(F.unix_seconds(parse_instant(text)) + length)


def read_raw_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MONITORING_RAW_SCHEMA).parquet(table_path(tables_dir, "monitoring"))


def read_raw_provisioning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PROVISIONING_RAW_SCHEMA).parquet(table_path(tables_dir, "provisioning"))


def read_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed monitoring observations read from a folder of raw tables."""
    return normalize_monitoring(read_raw_monitoring(spark, tables_dir))


def read_provisioning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed provisioning change log read from a folder of raw tables."""
    return normalize_provisioning(read_raw_provisioning(spark, tables_dir))


def read_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(REPORT_REQUESTS_SCHEMA).parquet(table_path(tables_dir, "report_requests"))
