"""Exact distributions of trip measures: nearest-rank percentiles, bands, rates, outliers."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    percentiles: dict[str, float],
    step: float = 1,
    mean_name: str | None = None,
    max_name: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per group of ``keys``.

    The p-th percentile of n values is the smallest v with at least
    ceil(p * n) values at or below v.  Rows are first collapsed to (group,
    value) counts.  Counts per range of ``step`` values then tell which range holds each rank, and
    only the values of these ranges are sorted, each range by itself; a group as a whole never is.  Also
    returns ``trips`` (the group size) and, when named, the mean and the
    maximum of the values (NaN, if present, is the maximum).  With
    ``weight``, each input row stands for that many values (rows already
    counted upstream).
    """
    multiplicity = F.sum(weight) if weight else F.count(F.lit(1))
    v = F.col(value)
    above_all = F.lit((1 << 63) - 1)
    counts = (
        df.groupBy(*keys, value)
        .agg(multiplicity.alias("_n"))
        .withColumn("_range", F.when(F.isnan(v.cast("double")), above_all).otherwise(F.floor(v / F.lit(step))))
    )
    group = Window.partitionBy(*keys)
    lower = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        counts.groupBy(*keys, "_range")
        .agg(F.sum("_n").alias("_n"), F.sum(v * F.col("_n")).alias("_sum"), F.max(v).alias("_max"))
        .select(
            *[F.col(k).alias(f"_of_{k}") for k in keys],
            F.col("_range").alias("_in"),
            "_n",
            F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_before"),
            F.sum("_n").over(group).alias("_total"),
            F.sum("_sum").over(group).alias("_sum"),
            F.max("_max").over(group).alias("_max"),
        )
    )
    rank = {name: F.ceil(F.col("_total") * F.lit(p)) for name, p in percentiles.items()}
    holds = [(F.col("_before") < r) & (F.col("_before") + F.col("_n") >= r) for r in rank.values()]
    ranges = ranges.where(reduce(or_, holds)).drop("_n")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys] + [F.col("_range").eqNullSafe(F.col("_in"))]
    upto = Window.partitionBy(*keys, "_range").orderBy(v.asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(ranges, reduce(and_, same)).withColumn("_upto", F.col("_before") + F.sum("_n").over(upto))
    aggs = [F.first("_total").cast("bigint").alias("trips")]
    aggs += [F.min(F.when(F.col("_upto") >= r, v)).alias(name) for name, r in rank.items()]
    if mean_name:
        aggs.append((F.first("_sum") / F.first("_total")).alias(mean_name))
    if max_name:
        aggs.append(F.first("_max").alias(max_name))
    return ranked.groupBy(*keys).agg(*aggs)


def fare_percentiles_exact(clean: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile, and the maximum, of the base fare per month."""
    return nearest_rank_percentiles(
        clean,
        ["pickup_month"],
        "base_passenger_fare",
        {"median_fare": 0.5, "p95_fare": 0.95},
        step=1,
        max_name="max_fare",
    ).orderBy(F.col("pickup_month").asc_nulls_first())


def distinct_zone_pairs(clean: DataFrame) -> DataFrame:
    """Exact distinct pickup zones, dropoff zones and ordered zone pairs per month."""
    pairs = clean.select("pickup_month", "PULocationID", "DOLocationID").distinct()
    return (
        pairs.groupBy("pickup_month")
        .agg(
            F.countDistinct("PULocationID").cast("bigint").alias("pickup_zones"),
            F.countDistinct("DOLocationID").cast("bigint").alias("dropoff_zones"),
            F.count(F.lit(1)).cast("bigint").alias("zone_pairs"),
        )
        .orderBy(F.col("pickup_month").asc_nulls_first())
    )


def tip_rate_by_hour(clean: DataFrame) -> DataFrame:
    """Per hour: trips, tipped trips, tip rate, mean tip when tipped, mean tip as share of fare."""
    rows = clean.filter(F.col("pickup_datetime").isNotNull() & F.col("tips").isNotNull())
    tipped = F.col("tips") > 0
    return (
        rows.groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.count_if(tipped).cast("bigint").alias("tipped_trips"),
            F.avg(F.when(tipped, F.col("tips"))).alias("avg_tip_when_tipped"),
            F.avg(F.when(tipped, F.col("tips") / F.col("base_passenger_fare"))).alias("avg_tip_pct"),
        )
        .select(
            F.col("pickup_hour").cast("int"),
            "trips",
            "tipped_trips",
            (F.col("tipped_trips") / F.col("trips")).alias("tip_rate"),
            "avg_tip_when_tipped",
            "avg_tip_pct",
        )
        .orderBy("pickup_hour")
    )


def speed_mph() -> F.Column:
    """Average speed implied by distance and recorded duration; NULL for a duration of 0 or less."""
    return F.when(F.col("trip_time") > 0, F.col("trip_miles") / (F.col("trip_time") / F.lit(3600.0)))


def trip_speed_outliers(clean: DataFrame, trip_columns: list[str], max_mph: float = 80.0) -> DataFrame:
    """Valid trips faster than ``max_mph`` or with no positive duration, with the implied speed."""
    return clean.select(*trip_columns, speed_mph().alias("speed_mph")).filter(
        (F.col("speed_mph") > F.lit(max_mph)) | (F.col("trip_time") <= 0)
    )


# Distance bands: label and lower bound in miles; each band runs up to the next bound.
DISTANCE_BANDS = [("0-1", 0.0), ("1-2", 1.0), ("2-5", 2.0), ("5-10", 5.0), ("10-20", 10.0), ("20-200", 20.0)]


def distance_band() -> F.Column:
    """Band label of ``trip_miles``; each band includes its lower bound and excludes its upper."""
    labels = [b[0] for b in DISTANCE_BANDS]
    bounds = [b[1] for b in DISTANCE_BANDS]
    out = F.when(F.col("trip_miles") >= F.lit(bounds[-1]), F.lit(labels[-1]))
    for label, lower in zip(reversed(labels[:-1]), reversed(bounds[:-1])):
        out = out.when(F.col("trip_miles") >= F.lit(lower), F.lit(label))
    return out


def distance_band_profile(clean: DataFrame) -> DataFrame:
    """Per distance band: trips, mean duration, mean fare and revenue per mile (ratio of sums)."""
    return (
        clean.groupBy(distance_band().alias("distance_band"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.avg(F.col("trip_time").cast("double")).alias("avg_trip_time_s"),
            F.avg(F.col("base_passenger_fare")).alias("avg_fare"),
            F.try_divide(
                F.sum(F.col("total_revenue")), F.sum(F.col("trip_miles"))
            ).alias("revenue_per_mile"),
        )
    )
