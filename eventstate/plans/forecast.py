"""How long an outage will last, judged when it starts.

The forecast is a geometric mean of finished outages: those of the service itself, and those of
its segment, which count as much as a few outages of the service.  A service
without history gets its segment's figure; with each outage its own counts for more.  Only outages
that had ended before the new one began are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate import DEFAULT_CUTOFF
from eventstate.functions.predicates import is_real_customer
from eventstate.operators.temporal import running_sum_within_key, time_bucket
from eventstate.plans.outages import Cutoff, attribute_periods, filter_cutoff, outage_periods

#: So many outages of the service weigh as much as all of its segment.
SEGMENT_WEIGHT = 3


def outage_duration_forecast(
    mon: DataFrame, prov: DataFrame, cutoff: Cutoff = DEFAULT_CUTOFF, segment_weight: int = SEGMENT_WEIGHT
) -> DataFrame:
    """One row per outage that began while a real customer held the service.

    ``forecast_seconds`` is NULL while neither the service nor its segment has a finished outage;
    ``earlier_outages`` counts those of the service.  ``duration_seconds`` is what it lasted, NULL while it is open.
    """
    outages = attribute_periods(outage_periods(mon, cutoff, with_open_flag=True), filter_cutoff(prov, cutoff)).where(
        is_real_customer("customer_id")
    )
    # Each outage asks when it starts (0) and, if it is over by then, answers later ones when it ends.
    length = F.log1p("duration_seconds")
    asks = F.struct(F.col("downtime_start").alias("at"), F.lit(0).alias("ended"), F.lit(0.0).alias("length"))
    answers = F.when(~F.col("still_open"), F.struct(F.col("downtime_end").alias("at"), F.lit(1).alias("ended"), length.alias("length")))
    rows = outages.withColumn("moment", F.explode(F.array_compact(F.array(asks, answers)))).select("*", "moment.*")
    order = ["at", "ended", "service_id", "downtime_start"]
    for keys, name in ((["service_id"], "own"), (["segment"], "all")):
        for value in ("ended", "length"):
            rows = running_sum_within_key(rows, keys, order, value, f"{name}_{value}", bucket=time_bucket("at"))
    segment_mean = F.when(F.col("all_ended") > 0, F.col("all_length") / F.col("all_ended"))
    mean = (F.col("own_length") + segment_weight * segment_mean) / (F.col("own_ended") + segment_weight)
    return rows.where("ended = 0").select(
        "service_id",
        "downtime_start",
        "segment",
        F.col("own_ended").cast("long").alias("earlier_outages"),
        F.expm1(mean).alias("forecast_seconds"),
        F.when(~F.col("still_open"), F.col("duration_seconds")).alias("duration_seconds"),
    )
