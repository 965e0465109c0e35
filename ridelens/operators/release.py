"""Trips made safe to publish: no time and place that fewer than a few trips share."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.cleaning import dedup_trips
from ridelens.operators.lookups import zone_attributes


def to_nearest(value: Column, step: float) -> Column:
    """The multiple of ``step`` nearest to ``value``, halves up; NULL and NaN stay as they are."""
    return F.when(F.isnan(value), value).otherwise(F.floor(value / F.lit(step) + F.lit(0.5)) * F.lit(step))


def public_trips(clean: DataFrame, zones: DataFrame, least_trips: int = 5) -> DataFrame:
    """Trips with time and place only as fine as at least ``least_trips`` trips share, and amounts rounded.

    ``detail`` says how fine: ``zone`` (pickup date and hour, both zones), ``borough`` (date and hour, both boroughs) or
    ``day`` (date, both boroughs).  Each trip gets the finest detail whose group, without the trips published in more
    detail, is large enough; trips without one are withheld, as are those without pickup time.  Repeated rows count once.

    Trips of the same hour and zones always share their detail, so it is decided on their counts; the trips
    themselves are joined to it once.
    """
    trips = dedup_trips(clean).where(F.col("pickup_datetime").isNotNull())
    place = ["pickup_date", "pickup_hour", "PULocationID", "DOLocationID"]
    cells = trips.groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    for side, zone in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        borough = zone_attributes(zones, f"{side}_", {"borough": F.col("borough")})
        cells = cells.join(borough, F.col(zone) == F.col(f"{side}_location_id"), "left")
    boroughs = ["pickup_borough", "dropoff_borough"]
    cells = cells.withColumn("detail", F.when(F.col("n") >= least_trips, "zone"))
    for detail, group in (("borough", ["pickup_date", "pickup_hour", *boroughs]), ("day", ["pickup_date", *boroughs])):
        left = F.sum(F.when(F.col("detail").isNull(), F.col("n"))).over(Window.partitionBy(*group))
        cells = cells.withColumn("left", left).withColumn(
            "detail", F.coalesce("detail", F.when(F.col("left") >= least_trips, detail))
        )
    shared = cells.where("detail IS NOT NULL").select(*[F.col(c).alias(f"of_{c}") for c in place], *boroughs, "detail")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in place])
    hour = F.when(F.col("detail") == "day", 0).otherwise(F.col("pickup_hour"))
    by_zone = F.col("detail") == "zone"
    return trips.join(shared, same).select(
        "detail",
        (F.col("pickup_date").cast("timestamp_ntz") + F.make_dt_interval(hours=hour)).alias("pickup_time"),
        F.when(by_zone, F.col("PULocationID")).alias("pickup_zone"),
        F.when(by_zone, F.col("DOLocationID")).alias("dropoff_zone"),
        *boroughs,
        F.floor("trip_miles").cast("int").alias("miles"),
        to_nearest(F.col("base_passenger_fare"), 2.5).alias("fare"),
        to_nearest(F.col("tips"), 1.0).alias("tip"),
    )
