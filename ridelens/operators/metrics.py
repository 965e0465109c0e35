"""Monthly, hourly and overall trip metrics, and the report-side re-aggregations.

Every metric is a hash aggregate with map-side partial aggregation, so a
month or hour holding a large share of all trips never lands on one task as
raw rows.  Sums are plain doubles with mergeable partial states (see
``ridelens.functions.sums``); their last digits depend on the order of addition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.sums import SumSpec, final_avg, final_sum, merge_in_order, merge_partials, partial_sums
from ridelens.functions.trips import is_valid
from ridelens.schema import DEFAULT_RULES, CleaningRules

# The summed measures of a cleaned trip: (name, column).
TRIP_MEASURES = (
    ("revenue", "total_revenue"),
    ("miles", "trip_miles"),
    ("tips", "tips"),
)


def trip_partials(keys: list[str]) -> tuple[list[str], list[Column]]:
    """Partial aggregate expressions of trips, revenue, miles and tips."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("trips")]
    for name, col in TRIP_MEASURES:
        aggs += partial_sums(SumSpec(name, F.col(col)))
    return keys, aggs


def merge_trip_partials(order: str | None = None) -> list[Column]:
    """Expressions that merge stored partial trip aggregates; with ``order``, sums are added in its order."""
    aggs: list[Column] = [F.sum("trips").alias("trips")]
    for name, _ in TRIP_MEASURES:
        total, count = merge_partials(name)
        aggs += [merge_in_order(f"{name}__sum", order) if order else total, count]
    return aggs


def partial_trip_aggregate(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable per-key state: trip count and partial sums of revenue, miles and tips."""
    keys, aggs = trip_partials(keys)
    return clean.groupBy(*keys).agg(*aggs)


def monthly_from_partials(partials: DataFrame) -> DataFrame:
    """Monthly metrics from partial states keyed by ``pickup_month`` (and possibly more)."""
    merged = partials.groupBy("pickup_month").agg(*merge_trip_partials())
    return monthly_columns(merged).orderBy(F.col("pickup_month").asc_nulls_first())


def monthly_columns(state: DataFrame) -> DataFrame:
    """Final monthly metric columns from one merged state row per month."""
    return state.select(
        "pickup_month",
        F.col("trips").cast("bigint").alias("trips"),
        final_sum("revenue").alias("total_revenue"),
        final_avg("revenue").alias("avg_revenue_per_trip"),
        final_sum("miles").alias("total_miles"),
        final_avg("miles").alias("avg_trip_miles"),
        final_sum("tips").alias("total_tips"),
        final_avg("tips").alias("avg_tip"),
    )


def monthly_metrics(clean: DataFrame) -> DataFrame:
    """Per pickup month: trips, and sum and mean of revenue, miles and tips.

    Means skip NULLs, so ``avg_tip`` is over trips with a tip value.  Ordered by
    month, NULL first.
    """
    return monthly_from_partials(partial_trip_aggregate(clean, ["pickup_month"]))


def hourly_volume(clean: DataFrame) -> DataFrame:
    """Trips per (pickup month, hour of day); empty cells are absent."""
    return (
        clean.groupBy("pickup_month", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("pickup_month").asc_nulls_first(), F.col("pickup_hour").asc_nulls_first())
    )


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """The one-row overall summary from partial states (any keys)."""
    merged = partials.agg(*merge_trip_partials())
    return merged.select(
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        final_sum("revenue").alias("total_revenue"),
        final_sum("miles").alias("total_miles"),
        final_avg("miles").alias("avg_trip_miles"),
        final_avg("revenue").alias("avg_revenue_per_trip"),
        final_sum("tips").alias("total_tips"),
    )


def overall_summary(clean: DataFrame) -> DataFrame:
    """Exactly one row: trips, revenue, miles (sum and mean), mean revenue, tips.

    A global aggregate (not a rollup), so empty input still gives one row of 0
    and NULLs.
    """
    _, aggs = trip_partials([])
    return summary_from_partials(clean.agg(*aggs))


def hour_profile(hourly: DataFrame) -> DataFrame:
    """Per hour of day, the unweighted mean of the monthly counts of the months having that hour."""
    return (
        hourly.filter(F.col("pickup_hour").isNotNull())
        .groupBy("pickup_hour")
        .agg(F.avg(F.col("trips").cast("double")).alias("avg_trips"))
        .select(F.col("pickup_hour").cast("int"), "avg_trips")
        .orderBy("pickup_hour")
    )


def grand_totals(monthly: DataFrame) -> DataFrame:
    """Total revenue and trips summed over monthly rows; 0, not NULL, when there are none.

    They agree with the overall summary within float rounding.
    """
    return monthly.agg(
        F.coalesce(F.sum(F.col("total_revenue")), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("total_trips"),
    )


def row_counts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw and valid row counts in one pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_valid(rules)).alias("clean_rows"),
    )
