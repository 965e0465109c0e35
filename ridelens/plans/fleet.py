"""Queries over trips that happen at the same time or right after one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import fleet
from ridelens.plans.core import clean
from ridelens.plans.sql_fragments import VALID


def peak_concurrent_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most trips under way at the same moment, per date and licence, and when."""
    return fleet.peak_concurrent_trips(clean(spark, tables_dir))


PEAK_CONCURRENT_TRIPS_SQL = (
    f"WITH t AS (SELECT DISTINCT * FROM trips WHERE {VALID} AND dropoff_datetime > pickup_datetime "
    "AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR), "
    "e AS (SELECT hvfhs_license_num, pickup_datetime AS moment, 1 AS step FROM t "
    "UNION ALL SELECT hvfhs_license_num, dropoff_datetime, -1 FROM t "
    "UNION ALL SELECT hvfhs_license_num, date_trunc('day', dropoff_datetime)::TIMESTAMP, 0 FROM t "
    "WHERE dropoff_datetime::DATE > pickup_datetime::DATE), "
    "m AS (SELECT hvfhs_license_num, moment, SUM(step) AS step FROM e GROUP BY ALL), "
    "n AS (SELECT *, SUM(step) OVER (PARTITION BY hvfhs_license_num ORDER BY moment) AS n FROM m), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY hvfhs_license_num, moment::DATE ORDER BY n DESC, moment) AS place FROM n) "
    "SELECT moment::DATE AS service_date, hvfhs_license_num, CAST(n AS BIGINT) AS peak_trips, moment AS peak_time "
    "FROM r WHERE place = 1 AND n > 0 ORDER BY 1, 2 NULLS FIRST"
)


def pooling_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of unshared trips that could have ridden together, per month and licence."""
    return fleet.pooling_potential(clean(spark, tables_dir))


POOLING_POTENTIAL_SQL = (
    f"WITH t AS (SELECT DISTINCT * FROM trips WHERE {VALID} AND pickup_datetime IS NOT NULL "
    "AND shared_match_flag IS DISTINCT FROM 'Y'), "
    "g AS (SELECT *, CASE WHEN pickup_datetime <= LAG(pickup_datetime) OVER w + INTERVAL 300 SECOND THEN 0 ELSE 1 END AS starts FROM t "
    "WINDOW w AS (PARTITION BY hvfhs_license_num, PULocationID, DOLocationID, pickup_datetime::DATE ORDER BY pickup_datetime)), "
    "r AS (SELECT *, SUM(starts) OVER (PARTITION BY hvfhs_license_num, PULocationID, DOLocationID, pickup_datetime::DATE "
    "ORDER BY pickup_datetime ROWS UNBOUNDED PRECEDING) AS run FROM g), "
    "c AS (SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, hvfhs_license_num, COUNT(*) AS n FROM r "
    "GROUP BY 1, 2, PULocationID, DOLocationID, pickup_datetime::DATE, run) "
    "SELECT pickup_month, hvfhs_license_num, CAST(SUM(n) AS BIGINT) AS trips, CAST(SUM(n // 2) AS BIGINT) AS pairs, "
    "SUM(n // 2) / SUM(n) AS saved_share FROM c GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"
)


def vehicle_reuse_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that could take their next passenger where the last one got out, and the empty drives left, per zone."""
    return fleet.vehicle_reuse_by_zone(clean(spark, tables_dir))
