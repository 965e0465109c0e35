"""Report tables built from stored monthly and hourly aggregates.

They carry the series a chart or a printed summary needs (revenue and trips
per month scaled to a unit with labels, distance beside revenue per trip,
the hour-of-day profile, grand totals), as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.metrics import grand_totals, hour_profile

REPORT_COLUMNS = [
    "pickup_month",
    "trips",
    "total_revenue",
    "revenue_millions",
    "revenue_label",
    "trips_millions",
    "trips_label",
    "avg_trip_miles",
    "avg_revenue_per_trip",
]


def one_decimal(x: Column) -> Column:
    """``x`` with one decimal, rounded half to even on its binary value, without grouping commas."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def money_label(x: Column) -> Column:
    """``$1,234.56`` style label; ``$nan`` for NaN."""
    return F.concat(F.lit("$"), F.when(F.isnan(x), F.lit("nan")).otherwise(F.format_number(x, 2)))


def count_label(x: Column) -> Column:
    """``1,234`` style label."""
    return F.format_number(x, 0)


def monthly_report(monthly: DataFrame, unit: float = 1e6, suffix: str = "M") -> DataFrame:
    """Per month: stored counts and totals, both scaled to ``unit`` and labelled, and per-trip means."""
    revenue_scaled = F.col("total_revenue") / F.lit(unit)
    trips_scaled = F.col("trips") / F.lit(unit)
    return (
        monthly.select(
            "pickup_month",
            "trips",
            "total_revenue",
            revenue_scaled.alias("revenue_millions"),
            F.concat(F.lit("$"), one_decimal(revenue_scaled), F.lit(suffix)).alias("revenue_label"),
            trips_scaled.alias("trips_millions"),
            F.concat(one_decimal(trips_scaled), F.lit(suffix)).alias("trips_label"),
            "avg_trip_miles",
            "avg_revenue_per_trip",
        )
        .orderBy(F.col("pickup_month").asc_nulls_first())
    )


def grand_totals_labelled(monthly: DataFrame) -> DataFrame:
    """Grand totals with printable labels."""
    return grand_totals(monthly).select(
        "total_revenue",
        "total_trips",
        money_label(F.col("total_revenue")).alias("revenue_label"),
        count_label(F.col("total_trips")).alias("trips_label"),
    )


def build_report(
    monthly: DataFrame | None, hourly: DataFrame | None, unit: float = 1e6, suffix: str = "M"
) -> dict[str, DataFrame]:
    """Report tables from whichever stored aggregates exist.

    Keys: ``monthly`` (see :func:`monthly_report`) and ``grand_totals`` when
    monthly metrics exist; ``hour_profile`` when hourly volume exists.  With
    neither, the result is empty.
    """
    out: dict[str, DataFrame] = {}
    if monthly is not None:
        out["monthly"] = monthly_report(monthly, unit, suffix)
        out["grand_totals"] = grand_totals_labelled(monthly)
    if hourly is not None:
        out["hour_profile"] = hour_profile(hourly)
    return out


def combined_run_report(stored: DataFrame) -> DataFrame:
    """One row per stored monthly row of several runs, then one with the totals over all, each with printable labels.

    ``stored`` has ``pickup_month``, ``trips``, ``total_revenue`` and ``total_tips``; sums skip NULL.  A month that two runs stored
    keeps both rows.  Without stored rows there is no total either.
    """
    measures = ["trips", "total_revenue", "total_tips"]
    months = stored.select(F.lit("month").alias("section"), "pickup_month", *measures)
    total = (
        stored.agg(F.count(F.lit(1)).alias("stored_rows"), *[F.sum(m).alias(m) for m in measures])
        .where("stored_rows > 0")
        .select(F.lit("total").alias("section"), F.lit(None).cast("string").alias("pickup_month"), *measures)
    )
    return (
        months.unionByName(total)
        .withColumns({"trips_label": count_label(F.col("trips")), "revenue_label": money_label(F.col("total_revenue"))})
        .orderBy("section", F.col("pickup_month").asc_nulls_first())
    )
