"""Like-for-like comparisons: before and after the central-district fee, and one company against another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.lookups import zone_attributes


def cbd_fee_impact(
    clean: DataFrame, zone_fees: DataFrame, start: str = "2024-11-01", end: str = "2025-05-01"
) -> DataFrame:
    """Trips per day, mean revenue and speed before and after the central-district fee began, per direction.

    Covers pickups from ``start`` up to ``end``.  The district is every zone with a first day of the fee, and the
    fee began on the earliest of them; without any, all trips are ``outside`` and ``after``.  The speed is the ratio of summed
    miles to summed hours of trips with a duration.  The fee table holds one row per zone and joins the
    trips before they are aggregated, so only sums are shuffled.
    """
    district = zone_fees.where("cbd_from IS NOT NULL").select("location_id", "cbd_from")
    began = district.agg(F.min("cbd_from")).scalar()
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    trips = clean.where(F.col("pickup_date").between(first, F.date_sub(last, 1)))
    for side, zone in (("from", "PULocationID"), ("to", "DOLocationID")):
        ids = district.select(F.col("location_id").alias(f"{side}_district"))
        trips = trips.join(ids, F.col(zone) == F.col(f"{side}_district"), "left")
    leaves, enters = F.col("from_district").isNotNull(), F.col("to_district").isNotNull()
    direction = F.when(leaves & enters, "within").when(enters, "into").when(leaves, "out").otherwise("outside")
    timed = F.col("trip_time") > 0
    days = F.datediff(last, first)
    days_before = F.coalesce(F.least(F.greatest(F.datediff(began, first), F.lit(0)), days), F.lit(0))
    return (
        trips.groupBy(
            direction.alias("direction"),
            F.when(F.col("pickup_date") < began, "before").otherwise("after").alias("period"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("total_revenue").alias("avg_revenue"),
            F.sum(F.when(timed, F.col("trip_miles"))).alias("miles"),
            F.sum(F.when(timed, F.col("trip_time"))).alias("seconds"),
        )
        .select(
            "direction",
            "period",
            "trips",
            (F.col("trips") / F.when(F.col("period") == "before", days_before).otherwise(days - days_before)).alias("trips_per_day"),
            "avg_revenue",
            (F.col("miles") / (F.col("seconds") / F.lit(3600.0))).alias("avg_speed_mph"),
        )
        .orderBy("direction", F.col("period").desc())
    )


def company_price_comparison(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean fares of every two companies over like trips, per pickup month.

    Trips are alike when pickup month and hour of day, both boroughs and whole miles are equal.  A group of alike trips
    counts for two licences when both have trips in it, with the smaller of their trip counts as its weight.  Trips without
    pickup time or with a NaN fare are left out.  Trips are summed per group and licence first; a group then holds one
    entry per licence.
    """
    trips = clean.where(F.col("pickup_datetime").isNotNull() & ~F.isnan("base_passenger_fare"))
    for side, zone in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        borough = zone_attributes(zones, f"{side}_", {"borough": F.col("borough")})
        trips = trips.join(borough, F.col(zone) == F.col(f"{side}_location_id"), "left")
    alike = ["pickup_month", "pickup_hour", "pickup_borough", "dropoff_borough", "miles"]
    fares = (
        trips.withColumn("miles", F.floor("trip_miles"))
        .groupBy(*alike, F.col("hvfhs_license_num").alias("license"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("base_passenger_fare").alias("fare"))
    )
    groups = fares.groupBy(*alike).agg(F.collect_list(F.struct("license", "n", "fare")).alias("companies"))
    pairs = (
        groups.where(F.size("companies") > 1)
        .select("pickup_month", "companies", F.explode("companies").alias("a"))
        .select("pickup_month", "a", F.explode("companies").alias("b"))
        .where("a.license < b.license")
        .withColumn("weight", F.least("a.n", "b.n"))
    )

    def weighted_fare(side: str) -> F.Column:
        return (F.sum(F.col(f"{side}.fare") * F.col("weight")) / F.sum("weight")).alias(f"avg_fare_{side}")

    return (
        pairs.groupBy("pickup_month", F.col("a.license").alias("license_a"), F.col("b.license").alias("license_b"))
        .agg(F.sum("weight").alias("matched_trips"), weighted_fare("a"), weighted_fare("b"))
        .withColumn("price_ratio", F.col("avg_fare_b") / F.col("avg_fare_a"))
        .orderBy("pickup_month", "license_a", "license_b")
    )
