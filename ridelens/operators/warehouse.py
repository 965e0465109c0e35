"""A star schema of trips: one fact table, and dimensions for dates, zones, bases and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.trips import WHITESPACE, base_key

UNKNOWN_KEY = -1
UNKNOWN_BASE = "UNKNOWN"
MEASURES = ["trip_miles", "trip_time", "total_revenue", "tips", "driver_pay", "file_month"]


def trip_facts(clean: DataFrame, zones: DataFrame, bases: DataFrame) -> DataFrame:
    """One row per trip with a key into each dimension and the measures.

    Trips without pickup time, with zones absent from the zone table or with unregistered bases get the key of the
    dimension's unknown row.  The zone and base tables join before anything is aggregated, and nothing is shuffled
    while they are small enough for Spark to broadcast.
    """
    trips = clean.withColumn("base", base_key())
    for side, zone in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        ids = zones.select(F.col("location_id").cast("int").alias(f"{side}_zone")).distinct()
        trips = trips.join(ids, F.col(zone) == F.col(f"{side}_zone"), "left")
    registered = bases.select(F.col("base_num").alias("registered")).distinct()
    trips = trips.join(registered, F.col("base") == F.col("registered"), "left")
    unknown = F.lit(UNKNOWN_KEY)
    return trips.select(
        F.coalesce(F.date_format("pickup_date", "yyyyMMdd").cast("int"), unknown).alias("date_key"),
        F.coalesce("pickup_hour", unknown).alias("pickup_hour"),
        F.coalesce("pickup_zone", unknown).alias("pickup_zone_key"),
        F.coalesce("dropoff_zone", unknown).alias("dropoff_zone_key"),
        F.coalesce("registered", F.lit(UNKNOWN_BASE)).alias("base_key"),
        F.col("hvfhs_license_num").alias("company_key"),
        *MEASURES,
    )


def one_row_per_key(table: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``; of several, the smallest by the other columns in their order."""
    others = [c for c in table.columns if c != key]
    return table.groupBy(key).agg(F.min(F.struct(*others)).alias("row")).select(key, "row.*")


def with_unknown(table: DataFrame, key: str, value: int | str) -> DataFrame:
    """``table`` without rows that lack a key, and with one row whose key is ``value`` and that is NULL elsewhere."""
    unknown = table.sparkSession.range(1).select(
        *[F.lit(value if f.name == key else None).cast(f.dataType).alias(f.name) for f in table.schema.fields]
    )
    return table.where(F.col(key).isNotNull() & (F.col(key) != value)).unionByName(unknown)


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every date with trips, and the unknown one: date, year, month, day, ISO weekday (Monday is 1), whether a weekend."""
    date = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    weekday = F.weekday("date") + 1
    dates = facts.where(F.col("date_key") != UNKNOWN_KEY).select("date_key").distinct().withColumn("date", date)
    return with_unknown(
        dates.select(
            "date_key",
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.day("date").alias("day"),
            weekday.alias("weekday"),
            (weekday > 5).alias("is_weekend"),
        ),
        "date_key",
        UNKNOWN_KEY,
    )


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Every zone, and the unknown one: trimmed name, borough and service zone."""
    rows = zones.select(
        F.col("location_id").cast("int").alias("zone_key"),
        F.trim("zone_name", F.lit(WHITESPACE)).alias("zone_name"),
        "borough",
        "service_zone",
    )
    return with_unknown(one_row_per_key(rows, "zone_key"), "zone_key", UNKNOWN_KEY)


def base_dimension(bases: DataFrame) -> DataFrame:
    """Every registered base, and the unknown one: name, status, company and first day of its licence."""
    rows = bases.select(
        F.col("base_num").alias("base_key"), "base_name", "status", F.col("hvfhs_license_num").alias("company_key"), "licensed_since"
    )
    return with_unknown(one_row_per_key(rows, "base_key"), "base_key", UNKNOWN_BASE)


def company_dimension(facts: DataFrame, bases: DataFrame) -> DataFrame:
    """Every company licence that trips or bases name, with the brand of its bases."""
    brands = bases.select(F.col("hvfhs_license_num").alias("company_key"), F.col("dba").alias("brand"))
    named = facts.select("company_key").distinct().withColumn("brand", F.lit(None).cast("string"))
    return brands.unionByName(named).groupBy("company_key").agg(F.min("brand").alias("brand"))
