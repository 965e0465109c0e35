"""Calendar series of valid trips: daily, weekday by hour, rolling, growth, pivots.

Each function first collapses trips to a small per-date or per-hour
aggregate with a partial (map-side) aggregation; windows, joins and
explodes then run on that aggregate, whose size is bounded by the calendar,
not by the number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.sums import SumSpec, final_sum, partial_sums


def _with_pickup(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("pickup_datetime").isNotNull())


def daily_trip_series(clean: DataFrame) -> DataFrame:
    """Trips, revenue and miles per pickup date, NULL pickups left out; ordered by date."""
    return (
        _with_pickup(clean)
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("total_revenue")).alias("total_revenue"),
            F.sum(F.col("trip_miles")).alias("total_miles"),
        )
        .orderBy("pickup_date")
    )


def _date_hour_counts(clean: DataFrame) -> DataFrame:
    return _with_pickup(clean).groupBy("pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


def weekday_hour_heatmap(clean: DataFrame) -> DataFrame:
    """Trips per (weekday 1=Monday..7, hour), the weekday's distinct dates, and trips per date.

    One scan: trips collapse to (date, hour) counts; a window per weekday over
    that calendar-bounded aggregate counts the weekday's dates.
    """
    per_date_hour = _date_hour_counts(clean).withColumn("day_of_week", (F.weekday("pickup_date") + 1).cast("int"))
    with_days = per_date_hour.withColumn(
        "days", F.size(F.collect_set("pickup_date").over(Window.partitionBy("day_of_week")))
    )
    return (
        with_days.groupBy("day_of_week", "pickup_hour")
        .agg(F.sum("trips").cast("bigint").alias("trips"), F.first("days").cast("bigint").alias("days"))
        .select(
            "day_of_week",
            F.col("pickup_hour").cast("int").alias("pickup_hour"),
            "trips",
            "days",
            (F.col("trips") / F.col("days")).alias("avg_trips_per_day"),
        )
        .orderBy("day_of_week", "pickup_hour")
    )


def rolling_7day_trips(clean: DataFrame, days: int = 7) -> DataFrame:
    """Trips per date and over the ``days`` calendar days ending that date.

    Each date's count is sent to itself and the following ``days - 1`` dates
    with an explode and summed there, so missing dates count as 0; the date's
    own count travels with offset 0.  One scan, no join and no
    single-partition window.
    """
    daily = _with_pickup(clean).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"),
        "pickup_date",
        "trips",
    ).select(F.date_add("pickup_date", F.col("offset")).alias("pickup_date"), "trips", "offset")
    return (
        spread.groupBy("pickup_date")
        .agg(
            F.sum(F.when(F.col("offset") == 0, F.col("trips"))).cast("bigint").alias("trips"),
            F.sum("trips").cast("bigint").alias("trips_7d"),
        )
        .filter(F.col("trips").isNotNull())
        .select("pickup_date", "trips", "trips_7d", (F.col("trips_7d") / F.lit(float(days))).alias("avg_7d"))
        .orderBy("pickup_date")
    )


def _monthly_totals(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("pickup_month").isNotNull())
        .groupBy("pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"), *partial_sums(SumSpec("revenue", F.col("total_revenue"))))
    )


def previous_month(month: F.Column) -> F.Column:
    """The calendar month before a ``yyyy-MM`` key, as ``yyyy-MM``."""
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -1), "yyyy-MM")


def month_over_month_growth(clean: DataFrame) -> DataFrame:
    """Trips and revenue per month with the change from the calendar month before.

    The comparison is a join on the previous calendar month's key, so a month
    without trips is never skipped over.
    """
    months = _monthly_totals(clean).select(
        "pickup_month", F.col("trips").cast("bigint").alias("trips"), final_sum("revenue").alias("total_revenue")
    )
    prev = months.select(
        F.col("pickup_month").alias("prev_month"),
        F.col("trips").alias("prev_trips"),
        F.col("total_revenue").alias("prev_revenue"),
    )
    return (
        months.withColumn("prev_month", previous_month(F.col("pickup_month")))
        .join(prev, "prev_month", "left")
        .select(
            "pickup_month",
            "trips",
            "total_revenue",
            "prev_month",
            (F.col("trips") - F.col("prev_trips")).alias("trips_change"),
            (F.try_divide(F.col("total_revenue"), F.col("prev_revenue")) - F.lit(1.0)).alias("revenue_growth"),
        )
        .orderBy("pickup_month")
    )


def cumulative_revenue(clean: DataFrame) -> DataFrame:
    """Running totals of trips and revenue over months in calendar order.

    The running sum runs over the monthly aggregate (one row per month, a
    calendar-bounded size).
    """
    months = _monthly_totals(clean)
    upto = Window.orderBy("pickup_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = months.select(
        "pickup_month",
        "trips",
        "revenue__sum",
        F.sum("trips").over(upto).alias("cumulative_trips"),
        F.sum("revenue__sum").over(upto).alias("cum__sum"),
    )
    return running.select(
        "pickup_month",
        F.col("trips").cast("bigint").alias("trips"),
        final_sum("revenue").alias("total_revenue"),
        F.col("cumulative_trips").cast("bigint").alias("cumulative_trips"),
        final_sum("cum").alias("cumulative_revenue"),
    ).orderBy("pickup_month")


def peak_hour_per_month(clean: DataFrame) -> DataFrame:
    """Per month, the busiest hour (smallest on ties), its trips and share of the month."""
    cells = (
        _with_pickup(clean).groupBy("pickup_month", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))
    )
    by_month = Window.partitionBy("pickup_month")
    ranked = cells.select(
        "pickup_month",
        "pickup_hour",
        "trips",
        F.sum("trips").over(by_month).alias("month_trips"),
        F.row_number().over(by_month.orderBy(F.col("trips").desc(), F.col("pickup_hour").asc())).alias("rn"),
    )
    return (
        ranked.filter(F.col("rn") == 1)
        .select(
            "pickup_month",
            F.col("pickup_hour").cast("int").alias("peak_hour"),
            F.col("trips").cast("bigint").alias("peak_trips"),
            F.col("month_trips").cast("bigint").alias("month_trips"),
            (F.col("trips") / F.col("month_trips")).alias("peak_share"),
        )
        .orderBy("pickup_month")
    )


HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]


def hourly_volume_pivot(clean: DataFrame) -> DataFrame:
    """One row per month, one column ``hNN`` per hour of day (0 when empty), and their total."""
    pivoted = (
        _with_pickup(clean)
        .groupBy("pickup_month")
        .pivot("pickup_hour", list(range(24)))
        .agg(F.count(F.lit(1)))
    )
    cells = [F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(HOUR_COLUMNS[h]) for h in range(24)]
    out = pivoted.select("pickup_month", *cells)
    total = sum((F.col(c) for c in HOUR_COLUMNS[1:]), F.col(HOUR_COLUMNS[0]))
    return out.withColumn("total", total.cast("bigint")).orderBy("pickup_month")


def days_in_span(start: str, end: str) -> int:
    """Number of calendar days in ``[start, end)``, dates as ``yyyy-MM-dd``."""
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
