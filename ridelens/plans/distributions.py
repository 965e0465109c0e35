"""Distribution, band and rate queries over valid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import distributions
from ridelens.plans.companies import nearest_rank_sql
from ridelens.plans.core import clean
from ridelens.plans.sql_fragments import CLEAN_CTE, miles_sum, money_avg, money_sum
from ridelens.schema import TRIP_COLUMNS


def fare_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 95th percentile and maximum base fare per pickup month."""
    return distributions.fare_percentiles_exact(clean(spark, tables_dir))


_F_RANKED, _F_PICKS = nearest_rank_sql(
    "clean", "pickup_month", "base_passenger_fare", {"median_fare": 0.5, "p95_fare": 0.95}
)

FARE_PERCENTILES_EXACT_SQL = (
    f"WITH {CLEAN_CTE}, r AS ({_F_RANKED}) SELECT pickup_month, COUNT(*) AS trips, {_F_PICKS}, "
    "MAX(base_passenger_fare) AS max_fare FROM r GROUP BY ALL ORDER BY 1 NULLS FIRST"
)


def distinct_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct pickup zones, dropoff zones and zone pairs per month."""
    return distributions.distinct_zone_pairs(clean(spark, tables_dir))


DISTINCT_ZONE_PAIRS_SQL = (
    f"WITH {CLEAN_CTE} SELECT pickup_month, COUNT(DISTINCT PULocationID) AS pickup_zones, "
    "COUNT(DISTINCT DOLocationID) AS dropoff_zones, COUNT(DISTINCT (PULocationID, DOLocationID)) AS zone_pairs "
    "FROM clean GROUP BY ALL ORDER BY 1 NULLS FIRST"
)


def tip_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips tipped and typical tip, per hour of day."""
    return distributions.tip_rate_by_hour(clean(spark, tables_dir))


TIP_RATE_BY_HOUR_SQL = (
    f"WITH {CLEAN_CTE}, t AS (SELECT pickup_hour, tips, base_passenger_fare, tips > 0 AS tipped FROM clean "
    "WHERE pickup_datetime IS NOT NULL AND tips IS NOT NULL) "
    "SELECT pickup_hour, COUNT(*) AS trips, COUNT(*) FILTER (WHERE tipped) AS tipped_trips, "
    "COUNT(*) FILTER (WHERE tipped) / COUNT(*) AS tip_rate, "
    f"{money_avg('CASE WHEN tipped THEN tips END')} AS avg_tip_when_tipped, "
    "AVG(CASE WHEN tipped THEN tips / base_passenger_fare END) AS avg_tip_pct FROM t GROUP BY ALL ORDER BY 1"
)


def trip_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips with an implausible implied speed."""
    return distributions.trip_speed_outliers(clean(spark, tables_dir), TRIP_COLUMNS)


TRIP_SPEED_OUTLIERS_SQL = (
    f"WITH {CLEAN_CTE}, s AS (SELECT {', '.join(TRIP_COLUMNS)}, "
    "CASE WHEN trip_time > 0 THEN trip_miles / (trip_time / 3600.0) END AS speed_mph FROM clean) "
    "SELECT * FROM s WHERE speed_mph > 80 OR trip_time <= 0"
)


def distance_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, duration, fare and revenue per mile per distance band."""
    return distributions.distance_band_profile(clean(spark, tables_dir))


DISTANCE_BAND_PROFILE_SQL = (
    f"WITH {CLEAN_CTE}, b AS (SELECT *, CASE WHEN trip_miles >= 20 THEN '20-200' WHEN trip_miles >= 10 THEN '10-20' "
    "WHEN trip_miles >= 5 THEN '5-10' WHEN trip_miles >= 2 THEN '2-5' WHEN trip_miles >= 1 THEN '1-2' "
    "WHEN trip_miles >= 0 THEN '0-1' END AS distance_band FROM clean) "
    "SELECT distance_band, COUNT(*) AS trips, AVG(CAST(trip_time AS DOUBLE)) AS avg_trip_time_s, "
    f"{money_avg('base_passenger_fare')} AS avg_fare, ({money_sum('total_revenue')}) / ({miles_sum('trip_miles')}) "
    "AS revenue_per_mile FROM b GROUP BY ALL"
)

