"""Hours in which a zone has far more pickups than usual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK_HOURS = 7 * 24


def demand_surge_events(
    clean: DataFrame, start: str = "2024-11-01", end: str = "2025-05-01", deviations: float = 4.0
) -> DataFrame:
    """Unbroken runs of hours in which a zone had far more pickups than usual for that weekday and hour.

    The usual count is the median over all weeks from ``start`` up to ``end``, hours without trips included.  An hour is a surge when its
    count is at least ``deviations`` times the square root of the usual count (1 at least) above it.  Hours are numbered from
    ``start`` by wall clock, so runs go on over midnight.

    Trips are counted per zone and hour first.  Hours without trips are never written out: how many there
    are follows from the length of the span, and they come first in the order that the median is taken from.
    """
    hours = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days * 24
    first = F.lit(start).cast("date")
    hour = F.datediff("pickup_date", first) * 24 + F.col("pickup_hour")
    counts = (
        clean.select("PULocationID", hour.alias("hour"))
        .where(F.col("hour").between(0, hours - 1))
        .groupBy("PULocationID", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    slot = F.col("hour") % WEEK_HOURS
    weeks = F.floor((F.lit(hours - 1) - F.col("slot")) / WEEK_HOURS) + 1
    empty = F.col("weeks") - F.size("seen")
    middle = (F.ceil(F.col("weeks") / 2) - empty).cast("int")
    usual = F.when(middle > 0, F.get(F.array_sort(F.col("seen.n")), middle - 1)).otherwise(F.lit(0).cast("long"))
    surges = (
        counts.groupBy("PULocationID", slot.alias("slot"))
        .agg(F.collect_list(F.struct("hour", "n")).alias("seen"))
        .withColumn("weeks", weeks)
        .select("PULocationID", usual.alias("usual"), F.inline("seen"))
        .where(F.col("n") >= F.col("usual") + F.lit(deviations) * F.sqrt(F.greatest("usual", F.lit(1))))
    )
    in_order = Window.partitionBy("PULocationID").orderBy("hour")
    return (
        surges.withColumn("run", F.col("hour") - F.row_number().over(in_order))
        .groupBy("PULocationID", "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.sum("n").alias("trips"),
            F.sum("usual").alias("usual_trips"),
        )
        .select(
            "PULocationID",
            (first.cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("first_hour"))).alias("start_hour"),
            "hours",
            "trips",
            "usual_trips",
        )
        .orderBy("PULocationID", "start_hour")
    )
