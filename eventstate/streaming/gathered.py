"""Landed feeds whose many small drop files are gathered into few files for each day.

Collectors drop a file an hour, and late lines reach back over days, so landing files as
they come leaves thousands of small ones.  Here each day of events is a part of a maintained
table: a batch rewrites the days it brings lines for, whole, and leaves all others alone.
Readers see a day before or after a batch, never in between.  Replaced files go once
all batches are committed.

A batch rewrites a touched day once, so let it hold all files that wait.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventstate.functions.timeparse import parse_cutoff, utc_day
from eventstate.sources.feeds import normalize_monitoring, normalize_provisioning
from eventstate.streaming.feeds import await_all
from eventstate.streaming.tables import PART, current_files, read_current, remove_replaced, write_parts

#: Rows in a file; a monitoring row takes about 6 bytes in Parquet, so this is some 120 MB.
ROWS_PER_FILE = 20_000_000
#: Day number of lines without a valid time.
NO_DAY = 0


def day_number(time: Column | str = "time") -> Column:
    """The UTC day as a number such as 20260314."""
    return F.coalesce(F.date_format(utc_day(time), "yyyyMMdd").cast("int"), F.lit(NO_DAY))


def add_rows(rows: DataFrame, path: str, batch_id: int, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Add a batch of typed rows to the table at ``path``; a replay of the batch changes nothing."""
    spark = rows.sparkSession
    rows = rows.persist()
    new = {r.day: r.n for r in rows.groupBy(day_number().alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}  # a row for each day
    before = read_current(spark, path, rows.schema, below=batch_id, parts=list(new))
    held = {r.day: r.n for r in before.groupBy(day_number().alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    pieces = {day: -(-(n + held.get(day, 0)) // rows_per_file) for day, n in new.items()}
    large = [F.lit(x) for day, count in pieces.items() if count > 1 for x in (day, count)]
    piece = F.pmod(F.xxhash64(*rows.columns), F.coalesce(F.create_map(*large)[day_number()], F.lit(1))) if large else None
    write_parts(before.unionByName(rows), path, batch_id, list(new), part=day_number(), piece=piece)
    rows.unpersist()


def land_gathered(
    stream: DataFrame, normalize: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, rows_per_file: int = ROWS_PER_FILE
) -> StreamingQuery:
    """Start landing the drop files that a raw stream finds; stops when none waits."""
    return (
        normalize(stream)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: add_rows(batch, path, batch_id, rows_per_file))
        .trigger(availableNow=True)
        .start()
    )


def read_gathered(spark: SparkSession, path: str, schema: StructType, until: str | None = None) -> DataFrame:
    """The landed rows; with ``until``, files of later days are not read, nor are lines without a valid time."""
    days = None if until is None else range(NO_DAY + 1, int(parse_cutoff(until).strftime("%Y%m%d")) + 1)
    return read_current(spark, path, schema, parts=days)


def land_both_gathered(monitoring: DataFrame, provisioning: DataFrame, landing_dir: str) -> DataFrame:
    """Land what waits in both raw streams below ``landing_dir``; returns the files of each day.

    ``(stream, event_date, rows, files)``; lines without a valid time are under a NULL date.
    """
    spark = monitoring.sparkSession
    feeds = {"monitoring": (monitoring, normalize_monitoring), "provisioning": (provisioning, normalize_provisioning)}
    await_all(
        [land_gathered(raw, normalize, f"{landing_dir}/{name}", f"{landing_dir}/_checkpoints/{name}") for name, (raw, normalize) in feeds.items()]
    )
    found = []
    for name in feeds:
        remove_replaced(spark, f"{landing_dir}/{name}")
        day = F.to_date(F.when(F.col(PART) != NO_DAY, F.col(PART).cast("string")), "yyyyMMdd")
        found.append(current_files(spark, f"{landing_dir}/{name}").select(F.lit(name).alias("stream"), day.alias("event_date"), "rows", "files"))
    return reduce(DataFrame.unionByName, found)
