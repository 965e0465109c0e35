"""Breakdowns by company licence and dispatching base, and service-level rates.

One licence carries most trips, so every breakdown relies on partial
aggregation before its shuffle; the base registry is joined (broadcast by
the planner from its size) onto the per-key aggregate, never onto raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.clock import seconds_between
from ridelens.functions.sums import SumSpec, final_sum, partial_sums
from ridelens.functions.trips import base_key
from ridelens.operators.distributions import nearest_rank_percentiles
from ridelens.operators.lookups import lookup


def licence_brands(bases: DataFrame) -> DataFrame:
    """The brand (dba) of each licence: the non-NULL dba of its bases, NULL if none."""
    return bases.groupBy("hvfhs_license_num").agg(F.min("dba").alias("dba"))


def company_monthly_metrics(clean: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips, revenue, driver pay and tips per pickup month and licence, with the brand."""
    specs = [
        SumSpec("revenue", F.col("total_revenue")),
        SumSpec("pay", F.col("driver_pay")),
        SumSpec("tips", F.col("tips")),
    ]
    agg = clean.groupBy("pickup_month", "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips"), *[a for s in specs for a in partial_sums(s)]
    )
    brands = lookup(licence_brands(bases))
    return (
        agg.join(brands, "hvfhs_license_num", "left")
        .select(
            "pickup_month",
            "hvfhs_license_num",
            "dba",
            F.col("trips").cast("bigint"),
            final_sum("revenue").alias("total_revenue"),
            final_sum("pay").alias("total_driver_pay"),
            final_sum("tips").alias("total_tips"),
        )
        .orderBy(F.col("pickup_month").asc_nulls_first(), "hvfhs_license_num")
    )


def _registry(bases: DataFrame) -> DataFrame:
    return lookup(bases.select(F.col("base_num").alias("base_key"), "base_name", "status"))


def base_monthly_metrics(clean: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips and revenue per month and normalised base key, with registry name and status (NULL if unregistered)."""
    agg = (
        clean.withColumn("base_key", base_key())
        .groupBy("pickup_month", "base_key")
        .agg(F.count(F.lit(1)).alias("trips"), *partial_sums(SumSpec("revenue", F.col("total_revenue"))))
    )
    return (
        agg.join(_registry(bases), "base_key", "left")
        .select(
            "pickup_month",
            "base_key",
            "base_name",
            "status",
            F.col("trips").cast("bigint"),
            final_sum("revenue").alias("total_revenue"),
        )
        .orderBy(F.col("pickup_month").asc_nulls_first(), "base_key")
    )


def company_market_share(clean: DataFrame) -> DataFrame:
    """Each licence's share of the month's trips and revenue.

    Shares divide by a window total over the per-(month, licence) aggregate,
    a handful of rows per month.
    """
    agg = clean.groupBy("pickup_month", "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips"), *partial_sums(SumSpec("revenue", F.col("total_revenue")))
    )
    month = Window.partitionBy("pickup_month")
    with_totals = agg.select(
        "*",
        F.sum("trips").over(month).alias("month_trips"),
        F.sum("revenue__sum").over(month).alias("m__sum"),
    )
    return with_totals.select(
        "pickup_month",
        "hvfhs_license_num",
        F.col("trips").cast("bigint"),
        (F.col("trips") / F.col("month_trips")).alias("trip_share"),
        F.try_divide(final_sum("revenue"), final_sum("m")).alias("revenue_share"),
    ).orderBy(F.col("pickup_month").asc_nulls_first(), "hvfhs_license_num")


def driver_pay_share(clean: DataFrame) -> DataFrame:
    """Fare and driver pay totals per month and licence, their ratio and pay per mile."""
    specs = [
        SumSpec("fare", F.col("base_passenger_fare")),
        SumSpec("pay", F.col("driver_pay")),
        SumSpec("miles", F.col("trip_miles")),
    ]
    agg = clean.groupBy("pickup_month", "hvfhs_license_num").agg(*[a for s in specs for a in partial_sums(s)])
    out = agg.select(
        "pickup_month",
        "hvfhs_license_num",
        final_sum("fare").alias("total_fare"),
        final_sum("pay").alias("total_driver_pay"),
        final_sum("miles").alias("total_miles"),
    )
    return out.select(
        "pickup_month",
        "hvfhs_license_num",
        "total_fare",
        "total_driver_pay",
        F.try_divide(F.col("total_driver_pay"), F.col("total_fare")).alias("pay_ratio"),
        F.try_divide(F.col("total_driver_pay"), F.col("total_miles")).alias("avg_driver_pay_per_mile"),
    ).orderBy(F.col("pickup_month").asc_nulls_first(), "hvfhs_license_num")


def inactive_base_trips(clean: DataFrame, bases: DataFrame) -> DataFrame:
    """Trips per month and base for bases the registry marks INACTIVE."""
    agg = (
        clean.withColumn("base_key", base_key())
        .groupBy("pickup_month", "base_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    )
    inactive = lookup(
        bases.filter(F.col("status") == "INACTIVE").select(F.col("base_num").alias("base_key"), "base_name")
    )
    return (
        agg.join(inactive, "base_key")
        .select("pickup_month", "base_key", "base_name", "trips")
        .orderBy(F.col("pickup_month").asc_nulls_first(), "base_key")
    )


def unknown_base_trips(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Normalised base keys named by trips but absent from the registry, with usage facts.

    Trips are first counted per raw spelling and file: a hashed count, while the least
    and greatest of a text would sort all trips.  These few rows are then merged per
    spelling and per key, which also counts the distinct spellings.
    """
    spellings = (
        trips.groupBy("dispatching_base_num", "file_month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("base_key", base_key())
        .groupBy("base_key", "dispatching_base_num")
        .agg(
            F.sum("trips").alias("trips"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
    )
    per_key = spellings.groupBy("base_key").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.count(F.lit(1)).cast("bigint").alias("raw_variants"),
        F.min("first_file_month").alias("first_file_month"),
        F.max("last_file_month").alias("last_file_month"),
    )
    known = lookup(bases.select(F.col("base_num").alias("base_key")))
    return per_key.join(known, "base_key", "left_anti").orderBy("base_key")


def _flag(col: str) -> F.Column:
    return F.coalesce(F.col(col) == "Y", F.lit(False))


def shared_match_rate(clean: DataFrame) -> DataFrame:
    """Shared-ride requests and matches per month and licence, and the match rate."""
    agg = clean.groupBy("pickup_month", "hvfhs_license_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.count_if(_flag("shared_request_flag")).cast("bigint").alias("shared_requests"),
        F.count_if(_flag("shared_request_flag") & _flag("shared_match_flag")).cast("bigint").alias("shared_matches"),
    )
    return agg.withColumn(
        "match_rate", F.try_divide(F.col("shared_matches").cast("double"), F.col("shared_requests").cast("double"))
    ).orderBy(F.col("pickup_month").asc_nulls_first(), "hvfhs_license_num")


def wav_fulfilment_rate(clean: DataFrame) -> DataFrame:
    """Wheelchair-accessible requests, how many were served so, and unrequested accessible trips."""
    agg = clean.groupBy("pickup_month", "hvfhs_license_num").agg(
        F.count_if(_flag("wav_request_flag")).cast("bigint").alias("wav_requests"),
        F.count_if(_flag("wav_request_flag") & _flag("wav_match_flag")).cast("bigint").alias("wav_fulfilled"),
        F.count_if(~_flag("wav_request_flag") & _flag("wav_match_flag")).cast("bigint").alias("unrequested_wav_trips"),
    )
    return agg.select(
        "pickup_month",
        "hvfhs_license_num",
        "wav_requests",
        "wav_fulfilled",
        F.try_divide(F.col("wav_fulfilled").cast("double"), F.col("wav_requests").cast("double")).alias(
            "fulfilment_rate"
        ),
        "unrequested_wav_trips",
    ).orderBy(F.col("pickup_month").asc_nulls_first(), "hvfhs_license_num")


def wait_seconds() -> F.Column:
    """Whole seconds from request to pickup."""
    return seconds_between(F.col("request_datetime"), F.col("pickup_datetime"))


def wait_time_percentiles(clean: DataFrame) -> DataFrame:
    """Mean, nearest-rank median and 90th percentile of the passenger wait per month and licence."""
    waits = clean.filter(F.col("pickup_datetime").isNotNull()).withColumn("wait_s", wait_seconds())
    waits = waits.filter(F.col("wait_s") >= 0)
    return nearest_rank_percentiles(
        waits,
        ["pickup_month", "hvfhs_license_num"],
        "wait_s",
        {"median_wait_s": 0.5, "p90_wait_s": 0.9},
        step=60,
        mean_name="mean_wait_s",
    ).select(
        "pickup_month",
        "hvfhs_license_num",
        "trips",
        "mean_wait_s",
        F.col("median_wait_s").cast("bigint"),
        F.col("p90_wait_s").cast("bigint"),
    ).orderBy(F.col("pickup_month").asc_nulls_first(), "hvfhs_license_num")


def active_bases_per_day(clean: DataFrame) -> DataFrame:
    """Distinct normalised bases and licences with valid trips on each pickup date."""
    combos = (
        clean.filter(F.col("pickup_datetime").isNotNull())
        .select("pickup_date", base_key().alias("base_key"), "hvfhs_license_num")
        .distinct()
    )
    return (
        combos.groupBy("pickup_date")
        .agg(
            F.countDistinct("base_key").cast("bigint").alias("active_bases"),
            F.countDistinct("hvfhs_license_num").cast("bigint").alias("active_licences"),
        )
        .orderBy("pickup_date")
    )


def driver_pay_per_hour(clean: DataFrame) -> DataFrame:
    """Driver pay per hour of trip time, per pickup month and licence.

    ``driver_hours`` sums the recorded durations of trips with a positive
    ``trip_time``; ``pay_per_hour`` divides the pay of those trips by them.
    """
    timed = clean.filter(F.col("trip_time") > 0)
    agg = timed.groupBy("pickup_month", "hvfhs_license_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        *partial_sums(SumSpec("pay", F.col("driver_pay"))),
        F.sum("trip_time").alias("seconds"),
    )
    return agg.select(
        "pickup_month",
        "hvfhs_license_num",
        "trips",
        final_sum("pay").alias("total_driver_pay"),
        (F.col("seconds") / F.lit(3600.0)).alias("driver_hours"),
        F.try_divide(final_sum("pay"), F.col("seconds") / F.lit(3600.0)).alias("pay_per_hour"),
    ).orderBy(F.col("pickup_month").asc_nulls_first(), "hvfhs_license_num")
