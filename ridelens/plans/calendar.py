"""Calendar series queries over valid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import calendar
from ridelens.plans.core import clean
from ridelens.plans.sql_fragments import CLEAN_CTE, miles_sum, money_sum


def daily_trip_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, revenue and miles per pickup date."""
    return calendar.daily_trip_series(clean(spark, tables_dir))


DAILY_TRIP_SERIES_SQL = (
    f"WITH {CLEAN_CTE} SELECT pickup_date, COUNT(*) AS trips, {money_sum('total_revenue')} AS total_revenue, "
    f"{miles_sum('trip_miles')} AS total_miles FROM clean WHERE pickup_datetime IS NOT NULL "
    "GROUP BY pickup_date ORDER BY pickup_date"
)


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per weekday and hour, with the weekday's dates and trips per date."""
    return calendar.weekday_hour_heatmap(clean(spark, tables_dir))


WEEKDAY_HOUR_HEATMAP_SQL = (
    f"WITH {CLEAN_CTE}, c AS (SELECT CAST(isodow(pickup_date) AS INTEGER) AS day_of_week, pickup_date, pickup_hour "
    "FROM clean WHERE pickup_datetime IS NOT NULL), "
    "d AS (SELECT day_of_week, COUNT(DISTINCT pickup_date) AS days FROM c GROUP BY ALL), "
    "t AS (SELECT day_of_week, pickup_hour, COUNT(*) AS trips FROM c GROUP BY ALL) "
    "SELECT t.day_of_week, t.pickup_hour, t.trips, CAST(d.days AS BIGINT) AS days, "
    "CAST(t.trips AS DOUBLE) / d.days AS avg_trips_per_day FROM t JOIN d USING (day_of_week) "
    "ORDER BY 1, 2"
)


def rolling_7day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per date and over the seven calendar days ending that date."""
    return calendar.rolling_7day_trips(clean(spark, tables_dir))


ROLLING_7DAY_TRIPS_SQL = (
    f"WITH {CLEAN_CTE}, d AS (SELECT pickup_date, COUNT(*) AS trips FROM clean "
    "WHERE pickup_datetime IS NOT NULL GROUP BY ALL) "
    "SELECT a.pickup_date, a.trips, CAST(SUM(b.trips) AS BIGINT) AS trips_7d, SUM(b.trips) / 7.0 AS avg_7d "
    "FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date "
    "GROUP BY a.pickup_date, a.trips ORDER BY 1"
)


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips and revenue per month with the change from the calendar month before."""
    return calendar.month_over_month_growth(clean(spark, tables_dir))


MONTH_OVER_MONTH_GROWTH_SQL = (
    f"WITH {CLEAN_CTE}, m AS (SELECT pickup_month, COUNT(*) AS trips, {money_sum('total_revenue')} AS total_revenue "
    "FROM clean WHERE pickup_month IS NOT NULL GROUP BY ALL), "
    "k AS (SELECT *, strftime(CAST(pickup_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS prev_month FROM m) "
    "SELECT k.pickup_month, k.trips, k.total_revenue, k.prev_month, k.trips - p.trips AS trips_change, "
    "CASE WHEN p.total_revenue <> 0 THEN k.total_revenue / p.total_revenue - 1 END AS revenue_growth "
    "FROM k LEFT JOIN m p ON p.pickup_month = k.prev_month ORDER BY 1"
)


def cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of valid trips and revenue over months in calendar order."""
    return calendar.cumulative_revenue(clean(spark, tables_dir))


CUMULATIVE_REVENUE_SQL = (
    f"WITH {CLEAN_CTE}, m AS (SELECT pickup_month, COUNT(*) AS trips, "
    "SUM(CAST(ROUND(total_revenue * 100) AS BIGINT)) AS cents FROM clean WHERE pickup_month IS NOT NULL GROUP BY ALL) "
    "SELECT pickup_month, trips, CAST(cents AS DOUBLE) / 100.0 AS total_revenue, "
    "CAST(SUM(trips) OVER (ORDER BY pickup_month) AS BIGINT) AS cumulative_trips, "
    "CAST(SUM(cents) OVER (ORDER BY pickup_month) AS DOUBLE) / 100.0 AS cumulative_revenue FROM m ORDER BY 1"
)


def peak_hour_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest hour of each month and its share of the month's valid trips."""
    return calendar.peak_hour_per_month(clean(spark, tables_dir))


PEAK_HOUR_PER_MONTH_SQL = (
    f"WITH {CLEAN_CTE}, c AS (SELECT pickup_month, pickup_hour, COUNT(*) AS trips FROM clean "
    "WHERE pickup_datetime IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, SUM(trips) OVER (PARTITION BY pickup_month) AS month_trips, "
    "row_number() OVER (PARTITION BY pickup_month ORDER BY trips DESC, pickup_hour) AS rn FROM c) "
    "SELECT pickup_month, pickup_hour AS peak_hour, trips AS peak_trips, CAST(month_trips AS BIGINT) AS month_trips, "
    "trips / month_trips AS peak_share FROM r WHERE rn = 1 ORDER BY 1"
)


def hourly_volume_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per month with one column per hour of day."""
    return calendar.hourly_volume_pivot(clean(spark, tables_dir))


HOURLY_VOLUME_PIVOT_SQL = (
    f"WITH {CLEAN_CTE} SELECT pickup_month, "
    + ", ".join(f"COUNT(*) FILTER (WHERE pickup_hour = {h}) AS h{h:02d}" for h in range(24))
    + ", COUNT(*) AS total FROM clean WHERE pickup_datetime IS NOT NULL GROUP BY pickup_month ORDER BY 1"
)
