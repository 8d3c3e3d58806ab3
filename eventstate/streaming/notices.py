"""A log of customers that become affected by a down service, and of those that no longer are.

Drop files arrive at the end of the hour or day in their name.  After each such step the
lines so far tell which services are down and who holds them; a service whose
affected customer changed from one step to the next gives notices.  A batch may hold any number of
steps: a service's lines are first reduced to the latest of each step, so even a busy one
brings a row for every hour at most, and the steps then follow from a running maximum.

The state before a batch, one row for each service, is a maintained table.  Notices are only
appended: each batch owns a partition of the log, which a replay writes again as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from eventstate.functions.predicates import STATUS_DOWN, is_real_customer
from eventstate.plans.outages import keyed_rows
from eventstate.sources.feeds import arrival_time, normalize_monitoring, normalize_provisioning
from eventstate.streaming.tables import read_current, touched_parts, upsert

NOTICE_SCHEMA = StructType(
    [
        StructField("service_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("notified_at", TimestampType()),
        StructField("change", StringType()),
        StructField("segment", StringType()),
    ]
)
_STATUS = StructType([StructField("time", TimestampType()), StructField("status", StringType())])
_HOLDER = StructType(
    [StructField("time", TimestampType()), StructField("customer_id", StringType()), StructField("segment", StringType())]
)
_STATE_SCHEMA = StructType(
    [
        StructField("service_id", StringType()),
        StructField("step", TimestampType()),
        StructField("seen", _STATUS),
        StructField("held", _HOLDER),
    ]
)
_BATCH = "batch"


def feed_lines(monitoring: DataFrame, provisioning: DataFrame) -> DataFrame:
    """Lines of both raw feeds as ``(service_id, step, seen, held)``, each with one of the last two."""
    step = arrival_time().alias("step")
    seen = keyed_rows(normalize_monitoring(monitoring)).select("service_id", step, F.struct("time", "status").alias("seen"))
    held = keyed_rows(normalize_provisioning(provisioning)).select(
        "service_id", step, F.struct("time", "customer_id", "segment").alias("held")
    )
    return seen.withColumn("held", F.lit(None).cast(_HOLDER)).unionByName(held.withColumn("seen", F.lit(None).cast(_STATUS)))


def state_after_steps(lines: DataFrame, before: DataFrame) -> DataFrame:
    """State of each service in ``lines`` after every step that brings it lines, and the state before them."""
    # A file that comes late belongs to no step before those already done.
    last = before.select("service_id", F.col("step").alias("__done"))
    known = lines.join(last, "service_id", "left").withColumn("step", F.greatest("step", "__done")).drop("__done")
    services = known.select("service_id").distinct()
    rows = known.withColumn("old", F.lit(0)).unionByName(before.join(services, "service_id", "left_semi").withColumn("old", F.lit(1)))
    upto = Window.partitionBy("service_id").orderBy("step", F.desc("old")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.groupBy("service_id", "step", "old")
        .agg(F.max("seen").alias("seen"), F.max("held").alias("held"))
        .withColumns({"seen": F.max("seen").over(upto), "held": F.max("held").over(upto)})
    )


def notices_between(states: DataFrame) -> DataFrame:
    """Notices for every change of a service's affected customer along its steps."""
    w = Window.partitionBy("service_id").orderBy("step", F.desc("old"))
    down = (F.col("seen.status") == STATUS_DOWN) & is_real_customer("held.customer_id")
    affected = F.when(down, F.struct("held.customer_id", "held.segment"))

    def notice(change: str, who: str) -> Column:
        return F.when(
            F.col(who).isNotNull(),
            F.struct(F.col(f"{who}.customer_id").alias("customer_id"), F.lit(change).alias("change"), F.col(f"{who}.segment").alias("segment")),
        )

    changed = (
        states.withColumn("now", affected)
        .withColumn("was", F.lag("now").over(w))
        .where(~F.col("now.customer_id").eqNullSafe(F.col("was.customer_id")))
    )
    notices = F.inline(F.array_compact(F.array(notice("cleared", "was"), notice("down", "now"))))
    return changed.where("old = 0").select("service_id", F.col("step").alias("notified_at"), notices).select(*NOTICE_SCHEMA.fieldNames())


def log_notices(monitoring: DataFrame, provisioning: DataFrame, work_dir: str) -> StreamingQuery:
    """Append to ``work_dir/notices`` what the new drop files of both raw streams change.

    All files that are there make one batch, so run it as often as files arrive and leave the
    number of files per batch open: files of a later hour must not overtake others.
    """
    spark = monitoring.sparkSession
    state = f"{work_dir}/state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = batch.groupBy("service_id", "step").agg(F.max("seen").alias("seen"), F.max("held").alias("held")).persist()
        before = read_current(spark, state, _STATE_SCHEMA, below=batch_id, parts=touched_parts(lines))
        states = state_after_steps(lines, before).persist()
        (
            notices_between(states)
            .withColumn(_BATCH, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_BATCH)
            .parquet(f"{work_dir}/notices")
        )
        latest = states.groupBy("service_id").agg(F.max("step").alias("step"), F.max("seen").alias("seen"), F.max("held").alias("held"))
        upsert(spark, state, _STATE_SCHEMA, latest, ["service_id"], batch_id)
        states.unpersist()
        lines.unpersist()

    return (
        feed_lines(monitoring, provisioning)
        .writeStream.option("checkpointLocation", f"{work_dir}/_checkpoint")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )


def notices(spark: SparkSession, work_dir: str) -> DataFrame:
    """The log so far."""
    stored = StructType([*NOTICE_SCHEMA.fields, StructField(_BATCH, IntegerType())])
    return spark.read.schema(stored).parquet(f"{work_dir}/notices").select(*NOTICE_SCHEMA.fieldNames())
