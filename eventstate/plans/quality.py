"""Data-quality checks on the raw feeds: quarantine with reasons, repeated
deliveries, late arrivals and a per-file audit.

These work on the raw text tables (``time`` still text) so quarantined rows
keep exactly what arrived.  An input line is named by
``(source_file, line_no)``; copies of a line are identical in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventstate.functions.predicates import is_known_segment, is_known_status, is_real_customer
from eventstate.functions.timeparse import epoch_seconds, parse_instant
from eventstate.plans.outages import keyed_rows

LINE = ["source_file", "line_no"]
# Neighbouring lines of a file that share a row while their copies are counted.
LINES_COUNTED_TOGETHER = 16

# Quarantine reasons, in the order the checks run.
NULL_SERVICE = "null_service"
BAD_TIME = "bad_time"
BAD_STATUS = "bad_status"
BAD_SEGMENT = "bad_segment"


def is_copy(in_file: WindowSpec) -> Column:
    """Whether a line repeats the one before it, in a window over lines of one file in their order."""
    return F.coalesce(F.lag("line_no").over(in_file) == F.col("line_no"), F.lit(False))


def monitoring_failure(raw: DataFrame) -> Column:
    """First failing check of a raw monitoring row, NULL when the row is valid."""
    return (
        F.when(F.col("service_id").isNull(), F.lit(NULL_SERVICE))
        .when(parse_instant("time").isNull(), F.lit(BAD_TIME))
        .when(~is_known_status("status"), F.lit(BAD_STATUS))
    )


def provisioning_failure(raw: DataFrame) -> Column:
    """First failing check of a raw provisioning row; tombstones are valid whatever their segment."""
    return (
        F.when(F.col("service_id").isNull(), F.lit(NULL_SERVICE))
        .when(parse_instant("time").isNull(), F.lit(BAD_TIME))
        .when(is_real_customer("customer_id") & ~is_known_segment("customer_segment"), F.lit(BAD_SEGMENT))
    )


def split_monitoring(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) for raw monitoring rows; quarantine has one row per failing line."""
    tagged = raw.withColumn("reason", monitoring_failure(raw))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = (
        tagged.where(F.col("reason").isNotNull())
        .dropDuplicates(LINE)
        .select("source_file", "line_no", "time", "service_id", "status", "reason")
    )
    return clean, quarantine


def split_provisioning(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) for raw provisioning rows."""
    tagged = raw.withColumn("reason", provisioning_failure(raw))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = (
        tagged.where(F.col("reason").isNotNull())
        .dropDuplicates(LINE)
        .select("source_file", "line_no", "time", "service_id", "customer_id", "customer_segment", "reason")
    )
    return clean, quarantine


def write_split(clean: DataFrame, quarantine: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean rows and the quarantined lines as two Parquet tables."""
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def duplicate_deliveries(raw_mon: DataFrame, raw_prov: DataFrame) -> DataFrame:
    """Lines delivered more than once, per feed, with the number of copies.

    Neighbouring lines of a file are counted in one row, so few groups are held at a time.
    """

    def repeated(df: DataFrame, stream: str) -> DataFrame:
        place = F.pmod("line_no", F.lit(LINES_COUNTED_TOGETHER))
        counts = [F.count_if(place == i).alias(f"__n{i}") for i in range(LINES_COUNTED_TOGETHER)]
        return (
            df.groupBy("source_file", (F.col("line_no") - place).alias("__from"))
            .agg(*counts)
            .where(F.greatest(*[F.col(f"__n{i}") for i in range(LINES_COUNTED_TOGETHER)]) > 1)
            .select("source_file", "__from", F.posexplode(F.array(*[f"__n{i}" for i in range(LINES_COUNTED_TOGETHER)])).alias("__i", "copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(stream).alias("stream"), "source_file", (F.col("__from") + F.col("__i")).alias("line_no"), "copies")
        )

    return repeated(raw_mon, "monitoring").unionByName(repeated(raw_prov, "provisioning"))


def file_stamp(source_file: Column | str = "source_file") -> Column:
    """The YYYYMMDD[HH] stamp in a drop file name, as a number (NULL when absent)."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    stamp = F.regexp_extract(c, r"_(\d{8,10})_c\d+\.csv$", 1)
    return F.when(stamp != "", stamp.cast("long"))


def late_arrivals(mon: DataFrame) -> DataFrame:
    """Monitoring lines that arrived after a later event of the same service.

    Arrival order is (file stamp, line_no) and files sharing a stamp are not
    ordered against each other.  The greatest earlier-arrived time combines a
    prefix maximum over files with an earlier stamp (one row per service and file)
    with a running maximum over earlier lines of the same file; neither sorts a
    service's whole history in one task.
    """
    lines = keyed_rows(mon)
    earlier = Window.partitionBy("service_id").orderBy("__stamp").rangeBetween(Window.unboundedPreceding, -1)
    before = (
        lines.groupBy("service_id", "source_file")
        .agg(F.max("time").alias("__m"))
        .withColumn("__stamp", file_stamp())
        .select("service_id", "source_file", F.when(F.col("__stamp").isNotNull(), F.max("__m").over(earlier)).alias("__before_file"))
    )
    in_file = Window.partitionBy("service_id", "source_file").orderBy("line_no")
    before_line = F.max("time").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    scored = (
        lines.withColumns({"__before_line": before_line, "__copy": is_copy(in_file)})
        .where(~F.col("__copy"))
        .join(before, ["service_id", "source_file"], "left")
    )
    latest_before = F.greatest("__before_file", "__before_line")
    return scored.where(latest_before > F.col("time")).select(
        "source_file",
        "line_no",
        "service_id",
        "time",
        (epoch_seconds(latest_before) - epoch_seconds("time")).cast("long").alias("lag_seconds"),
    )


def file_ingest_audit(raw_mon: DataFrame, raw_prov: DataFrame) -> DataFrame:
    """Rows, distinct lines, bad times, NULL services and bad values per drop file.

    The distinct lines are bits of a number for every 64 neighbouring ones.
    """

    def audit(df: DataFrame, stream: str, bad_value: Column) -> DataFrame:
        place = F.pmod("line_no", F.lit(64))
        counts = {
            "rows": F.count(F.lit(1)),
            "bad_time": F.count_if(parse_instant("time").isNull()),
            "null_service": F.count_if(F.col("service_id").isNull()),
            "bad_value": F.count_if(bad_value),
        }
        blocks = df.groupBy("source_file", (F.col("line_no") - place).alias("__from")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("__lines"),
            *[count.alias(name) for name, count in counts.items()],
        )
        return blocks.groupBy("source_file").agg(
            F.lit(stream).alias("stream"),
            F.sum(F.coalesce(F.bit_count("__lines"), F.lit(0))).cast("long").alias("distinct_lines"),
            *[F.sum(name).alias(name) for name in counts],
        )

    mon_bad = ~is_known_status("status")
    prov_bad = is_real_customer("customer_id") & ~is_known_segment("customer_segment")
    cols = ["stream", "source_file", "rows", "distinct_lines", "bad_time", "null_service", "bad_value"]
    return audit(raw_mon, "monitoring", mon_bad).select(*cols).unionByName(
        audit(raw_prov, "provisioning", prov_bad).select(*cols)
    )


def loaded_event_counts(mon: DataFrame, prov: DataFrame) -> DataFrame:
    """Rows landed per feed, before any cutoff, repeated lines and bad rows included; an empty feed counts 0."""

    def events(feed: DataFrame, stream: str) -> DataFrame:
        return feed.agg(F.count(F.lit(1)).alias("events")).select(F.lit(stream).alias("stream"), "events")

    return events(mon, "monitoring").unionByName(events(prov, "provisioning"))
