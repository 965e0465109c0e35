"""Breakdowns of valid trips by pickup and dropoff zone, borough and airport.

Trips are first aggregated by zone id (partial aggregation keeps a hot zone,
such as a busy airport, from concentrating raw rows on one task); only that
aggregate, at most months x zones rows, meets the zone lookup, which the
planner broadcasts from its size estimate.  Partial sums are then merged by borough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.sums import SumSpec, final_avg, final_sum, merge_partials, partial_sums
from ridelens.operators.calendar import days_in_span
from ridelens.operators.distributions import nearest_rank_percentiles
from ridelens.operators.lookups import join_zone, zone_attributes


def _revenue() -> SumSpec:
    return SumSpec("revenue", F.col("total_revenue"))


def _miles() -> SumSpec:
    return SumSpec("miles", F.col("trip_miles"))


def _fare() -> SumSpec:
    return SumSpec("fare", F.col("base_passenger_fare"))


def borough_monthly_metrics(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue (sum, mean) and miles per pickup month and pickup borough."""
    specs = [_revenue(), _miles()]
    per_zone = clean.groupBy("pickup_month", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), *[a for s in specs for a in partial_sums(s)]
    )
    joined = join_zone(per_zone, zones, "PULocationID", "pu_")
    merged = joined.groupBy("pickup_month", F.col("pu_borough").alias("pickup_borough")).agg(
        F.sum("trips").alias("trips"), *[a for s in specs for a in merge_partials(s.name)]
    )
    return merged.select(
        "pickup_month",
        "pickup_borough",
        F.col("trips").cast("bigint").alias("trips"),
        final_sum("revenue").alias("total_revenue"),
        final_avg("revenue").alias("avg_revenue_per_trip"),
        final_sum("miles").alias("total_miles"),
    ).orderBy(F.col("pickup_month").asc_nulls_first(), F.col("pickup_borough").asc_nulls_first())


def zone_monthly_pickups(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month and pickup zone, with the trimmed zone name."""
    per_zone = clean.groupBy("pickup_month", "PULocationID").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum(F.col("total_revenue")).alias("total_revenue"),
    )
    return (
        join_zone(per_zone, zones, "PULocationID", "pu_")
        .select("pickup_month", "PULocationID", F.col("pu_zone_name").alias("zone_name"), "trips", "total_revenue")
        .orderBy(F.col("pickup_month").asc_nulls_first(), "PULocationID")
    )


def od_flow_matrix(clean: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup month and origin-destination pair."""
    return clean.groupBy("pickup_month", "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum(F.col("total_revenue")).alias("total_revenue"),
        F.avg(F.col("trip_miles")).alias("avg_trip_miles"),
    )


def airport_trip_metrics(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Airport trips per month and direction ('from', 'to', 'both'): count, revenue, distance, fees."""
    specs = [_revenue(), _miles(), SumSpec("airport_fee", F.col("airport_fee")), SumSpec("tolls", F.col("tolls"))]
    per_pair = clean.groupBy("pickup_month", "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), *[a for s in specs for a in partial_sums(s)]
    )
    joined = join_zone(join_zone(per_pair, zones, "PULocationID", "pu_"), zones, "DOLocationID", "do_")
    pu = F.coalesce(F.col("pu_is_airport"), F.lit(False))
    do = F.coalesce(F.col("do_is_airport"), F.lit(False))
    direction = F.when(pu & do, "both").when(pu, "from").when(do, "to")
    merged = (
        joined.withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
        .groupBy("pickup_month", "direction")
        .agg(F.sum("trips").alias("trips"), *[a for s in specs for a in merge_partials(s.name)])
    )
    return merged.select(
        "pickup_month",
        "direction",
        F.col("trips").cast("bigint").alias("trips"),
        final_sum("revenue").alias("total_revenue"),
        final_avg("miles").alias("avg_trip_miles"),
        final_sum("airport_fee").alias("total_airport_fee"),
        final_sum("tolls").alias("total_tolls"),
    ).orderBy(F.col("pickup_month").asc_nulls_first(), "direction")


def revenue_rollup_borough_month(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue and trips at three levels: borough x month, borough, and all.

    The ``level`` column tells a subtotal from a NULL borough or month group.
    All levels derive from one per-(borough, month) aggregate, and the 'all'
    row comes from a global aggregate, so it exists even with no trips.
    """
    per_zone = clean.groupBy("pickup_month", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), *partial_sums(_revenue())
    )
    base = (
        join_zone(per_zone, zones, "PULocationID", "pu_")
        .groupBy(F.col("pu_borough").alias("pickup_borough"), "pickup_month")
        .agg(F.sum("trips").alias("trips"), *merge_partials("revenue"))
    )

    def finish(df: DataFrame, level: str, borough: F.Column, month: F.Column) -> DataFrame:
        return df.select(
            F.lit(level).alias("level"),
            borough.cast("string").alias("pickup_borough"),
            month.cast("string").alias("pickup_month"),
            F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
            final_sum("revenue").alias("total_revenue"),
        )

    merge = [F.sum("trips").alias("trips"), *merge_partials("revenue")]
    cells = finish(base, "borough_month", F.col("pickup_borough"), F.col("pickup_month"))
    boroughs = finish(base.groupBy("pickup_borough").agg(*merge), "borough", F.col("pickup_borough"), F.lit(None))
    total = finish(base.agg(*merge), "all", F.lit(None), F.lit(None))
    return cells.unionByName(boroughs).unionByName(total)


def top_pickup_zones_per_month(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup zones of each month; tied zones share a rank and all are kept."""
    counts = (
        clean.filter(F.col("pickup_month").isNotNull())
        .groupBy("pickup_month", "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("pickup_month").orderBy(F.col("trips").desc()))
    )
    return (
        ranked.filter(F.col("rank") <= n)
        .select("pickup_month", "PULocationID", F.col("rank").cast("int"), F.col("trips").cast("bigint"))
        .orderBy("pickup_month", "rank", "PULocationID")
    )


def zone_hour_profile_filled(
    clean: DataFrame, zones: DataFrame, start: str = "2024-11-01", end: str = "2025-05-01"
) -> DataFrame:
    """Valid pickups for every zone and hour of day in ``[start, end)``, zero-filled, with a daily mean.

    The zone x hour grid is produced by exploding the 24 hours of each zone
    row, then left-joined with the per-zone-hour counts.
    """
    span = clean.filter(
        (F.col("pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("pickup_datetime") < F.lit(end).cast("timestamp_ntz"))
    )
    counts = span.groupBy(F.col("PULocationID").alias("location_id"), "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips")
    )
    grid = zones.select(
        F.col("location_id").cast("int").alias("location_id"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"),
    )
    days = float(days_in_span(start, end))
    return (
        grid.join(counts, ["location_id", "pickup_hour"], "left")
        .select(
            "location_id",
            F.col("pickup_hour").cast("int"),
            F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        )
        .withColumn("avg_daily_trips", F.col("trips") / F.lit(days))
        .orderBy("location_id", "pickup_hour")
    )


def fare_per_mile_by_borough(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, fare and miles per month and pickup borough, and their ratio (of sums)."""
    specs = [_fare(), _miles()]
    per_zone = clean.groupBy("pickup_month", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), *[a for s in specs for a in partial_sums(s)]
    )
    merged = (
        join_zone(per_zone, zones, "PULocationID", "pu_")
        .groupBy("pickup_month", F.col("pu_borough").alias("pickup_borough"))
        .agg(F.sum("trips").alias("trips"), *[a for s in specs for a in merge_partials(s.name)])
    )
    out = merged.select(
        "pickup_month",
        "pickup_borough",
        F.col("trips").cast("bigint").alias("trips"),
        final_sum("fare").alias("total_fare"),
        final_sum("miles").alias("total_miles"),
    )
    return out.withColumn("fare_per_mile", F.try_divide(F.col("total_fare"), F.col("total_miles"))).orderBy(
        F.col("pickup_month").asc_nulls_first(), F.col("pickup_borough").asc_nulls_first()
    )


def cbd_fee_daily(clean: DataFrame, zones: DataFrame, since: str = "2025-01-05") -> DataFrame:
    """Per pickup date and borough since ``since``: trips, charged trips, fee total, trips lacking the fee."""
    fee = SumSpec("fee", F.col("cbd_congestion_fee"))
    per_zone = (
        clean.filter(F.col("pickup_datetime") >= F.lit(since).cast("timestamp_ntz"))
        .groupBy("pickup_date", "PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("cbd_congestion_fee") > 0).alias("charged_trips"),
            F.count_if(F.col("cbd_congestion_fee").isNull()).alias("missing_fee_trips"),
            *partial_sums(fee),
        )
    )
    merged = (
        join_zone(per_zone, zones, "PULocationID", "pu_")
        .groupBy("pickup_date", F.col("pu_borough").alias("pickup_borough"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("charged_trips").alias("charged_trips"),
            F.sum("missing_fee_trips").alias("missing_fee_trips"),
            *merge_partials("fee"),
        )
    )
    return merged.select(
        "pickup_date",
        "pickup_borough",
        F.col("trips").cast("bigint"),
        F.col("charged_trips").cast("bigint"),
        final_sum("fee").alias("total_cbd_fee"),
        F.col("missing_fee_trips").cast("bigint"),
    ).orderBy("pickup_date", F.col("pickup_borough").asc_nulls_first())


def zone_reference_check(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows naming a zone absent from the zone table, rows touching an unspecified zone.

    An unspecified zone is one whose borough is 'Unknown' or NULL.  Rows are
    first counted per (file, pickup zone, dropoff zone), so the lookups join
    onto a small aggregate.
    """
    pairs = trips.groupBy("file_month", "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("rows"))
    zattrs = {
        "known": F.lit(True),
        "unspecified": F.coalesce(F.col("borough") == "Unknown", F.lit(False)) | F.col("borough").isNull(),
    }
    pu = zone_attributes(zones, "pu_", zattrs)
    do = zone_attributes(zones, "do_", zattrs)
    joined = pairs.join(pu, pairs["PULocationID"] == pu["pu_location_id"], "left").join(
        do, pairs["DOLocationID"] == do["do_location_id"], "left"
    )
    unknown = F.col("pu_known").isNull() | F.col("do_known").isNull()
    unspecified = F.coalesce(F.col("pu_unspecified"), F.lit(False)) | F.coalesce(F.col("do_unspecified"), F.lit(False))
    return (
        joined.groupBy("file_month")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(unknown, F.col("rows"))), F.lit(0)).cast("bigint").alias("unknown_zone_rows"),
            F.coalesce(F.sum(F.when(unspecified, F.col("rows"))), F.lit(0)).cast("bigint").alias("unspecified_zone_rows"),
        )
        .orderBy("file_month")
    )


def zone_pair_travel_time(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile trip duration per borough pair and hour of day.

    Trips get their boroughs first, since counts per zone pair and second would
    hardly be fewer than the trips; the percentiles rank the distinct durations
    of each borough pair and hour.
    """
    timed = clean.filter(F.col("pickup_datetime").isNotNull())
    joined = join_zone(join_zone(timed, zones, "PULocationID", "pu_"), zones, "DOLocationID", "do_")
    weighted = joined.groupBy(
        F.col("pu_borough").alias("pickup_borough"), F.col("do_borough").alias("dropoff_borough"), "pickup_hour", "trip_time"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        nearest_rank_percentiles(
            weighted,
            ["pickup_borough", "dropoff_borough", "pickup_hour"],
            "trip_time",
            {"median_trip_time": 0.5, "p90_trip_time": 0.9},
            step=60,
            weight="n",
        )
        .select(
            "pickup_borough",
            "dropoff_borough",
            F.col("pickup_hour").cast("int"),
            "trips",
            F.col("median_trip_time").cast("bigint"),
            F.col("p90_trip_time").cast("bigint"),
        )
        .orderBy(F.col("pickup_borough").asc_nulls_first(), F.col("dropoff_borough").asc_nulls_first(), "pickup_hour")
    )


# Surcharges: name, the trips' column, the zones' column with its first day, and whether the dropoff zone counts too.
SURCHARGES = [
    ("congestion", "congestion_surcharge", "congestion_from", True),
    ("airport", "airport_fee", "airport_from", False),
    ("cbd", "cbd_congestion_fee", "cbd_from", True),
]


def surcharge_reconciliation(clean: DataFrame, zone_fees: DataFrame) -> DataFrame:
    """Per pickup month, licence and surcharge: trips that owed it against trips that paid it.

    A trip owes a surcharge from the day it began in the pickup zone or, but for the
    airport fee, in the dropoff zone; a trip without pickup time or with unlisted zones
    owes none.  It paid if the fee is above 0.  ``missing_trips`` owed and did not
    pay, ``undue_trips`` paid without owing.  The fee table holds one row per
    zone and joins the trips before they are aggregated, so only sums are shuffled.
    """

    def first_days(prefix: str) -> DataFrame:
        days = [F.col(since).alias(f"{prefix}_{since}") for _, _, since, _ in SURCHARGES]
        return zone_fees.select(F.col("location_id").alias(f"{prefix}_location_id"), *days)

    pu, do = first_days("pu"), first_days("do")
    trips = clean.join(pu, clean["PULocationID"] == pu["pu_location_id"], "left").join(
        do, clean["DOLocationID"] == do["do_location_id"], "left"
    )
    sums, rows = [], []
    for name, amount, since, at_dropoff in SURCHARGES:
        owed = F.coalesce(F.col(f"pu_{since}") <= F.col("pickup_date"), F.lit(False))
        if at_dropoff:
            owed = owed | F.coalesce(F.col(f"do_{since}") <= F.col("pickup_date"), F.lit(False))
        paid = F.coalesce(F.col(amount) > 0, F.lit(False))
        measures = {
            "liable_trips": F.count_if(owed),
            "charged_trips": F.count_if(paid),
            "missing_trips": F.count_if(owed & ~paid),
            "undue_trips": F.count_if(paid & ~owed),
            "total_charged": F.coalesce(F.sum(F.when(paid, F.col(amount))), F.lit(0.0)),
        }
        sums += [value.alias(f"{name}_{measure}") for measure, value in measures.items()]
        rows.append(F.struct(F.lit(name).alias("fee"), *[F.col(f"{name}_{m}").alias(m) for m in measures]))
    return (
        trips.groupBy("pickup_month", "hvfhs_license_num")
        .agg(*sums)
        .select("pickup_month", "hvfhs_license_num", F.inline(F.array(*rows)))
        .orderBy(F.col("pickup_month").asc_nulls_first(), "hvfhs_license_num", "fee")
    )
