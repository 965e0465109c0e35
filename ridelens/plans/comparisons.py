"""Queries that set trips against like trips: before and after a fee, between companies, and against usual demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import comparisons, surges
from ridelens.plans.core import clean
from ridelens.plans.sql_fragments import CLEAN_CTE
from ridelens.plans.zones import zones
from ridelens.sources.trips import read_table


def cbd_fee_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips, mean revenue and speed before and after the central-district fee began, per direction."""
    return comparisons.cbd_fee_impact(clean(spark, tables_dir), read_table(spark, tables_dir, "zone_fees"))


CBD_FEE_IMPACT_SQL = (
    f"WITH {CLEAN_CTE}, d AS (SELECT location_id FROM zone_fees WHERE cbd_from IS NOT NULL), "
    "b AS (SELECT MIN(cbd_from) AS began FROM zone_fees), "
    "t AS (SELECT *, PULocationID IN (FROM d) AS f, DOLocationID IN (FROM d) AS g, "
    "COALESCE(pickup_date < (SELECT began FROM b), FALSE) AS early FROM clean "
    "WHERE pickup_datetime >= TIMESTAMP '2024-11-01' AND pickup_datetime < TIMESTAMP '2025-05-01') "
    "SELECT CASE WHEN f AND g THEN 'within' WHEN g THEN 'into' WHEN f THEN 'out' ELSE 'outside' END AS direction, "
    "CASE WHEN early THEN 'before' ELSE 'after' END AS period, COUNT(*) AS trips, "
    "COUNT(*) / CAST(CASE WHEN early THEN (SELECT began FROM b) - DATE '2024-11-01' ELSE DATE '2025-05-01' - (SELECT began FROM b) END AS DOUBLE) AS trips_per_day, "
    "AVG(total_revenue) AS avg_revenue, SUM(trip_miles) FILTER (WHERE trip_time > 0) "
    "/ (SUM(trip_time) FILTER (WHERE trip_time > 0) / 3600.0::DOUBLE) AS avg_speed_mph "
    "FROM t GROUP BY direction, period, early ORDER BY direction, period DESC"
)


def company_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fares of every two companies over trips of the same month, hour, boroughs and distance."""
    return comparisons.company_price_comparison(clean(spark, tables_dir), zones(spark, tables_dir))


COMPANY_PRICE_COMPARISON_SQL = (
    f"WITH {CLEAN_CTE}, g AS (SELECT pickup_month, pickup_hour, p.borough AS pb, d.borough AS db, floor(trip_miles) AS miles, "
    "c.hvfhs_license_num AS license, COUNT(*) AS n, AVG(base_passenger_fare) AS fare FROM clean c "
    "LEFT JOIN zones p ON p.location_id = c.PULocationID LEFT JOIN zones d ON d.location_id = c.DOLocationID "
    "WHERE pickup_datetime IS NOT NULL AND NOT isnan(base_passenger_fare) GROUP BY ALL), "
    "m AS (SELECT a.pickup_month, a.license AS license_a, b.license AS license_b, LEAST(a.n, b.n) AS w, a.fare AS fa, b.fare AS fb "
    "FROM g a JOIN g b ON a.pickup_month = b.pickup_month AND a.pickup_hour = b.pickup_hour AND a.miles = b.miles "
    "AND a.pb IS NOT DISTINCT FROM b.pb AND a.db IS NOT DISTINCT FROM b.db AND a.license < b.license) "
    "SELECT pickup_month, license_a, license_b, CAST(SUM(w) AS BIGINT) AS matched_trips, SUM(w * fa) / SUM(w) AS avg_fare_a, "
    "SUM(w * fb) / SUM(w) AS avg_fare_b, SUM(w * fb) / SUM(w * fa) AS price_ratio FROM m GROUP BY ALL ORDER BY 1, 2, 3"
)


def demand_surge_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where far more passengers were picked up than usual for that zone, weekday and hour."""
    return surges.demand_surge_events(clean(spark, tables_dir))


DEMAND_SURGE_EVENTS_SQL = (
    f"WITH {CLEAN_CTE}, c AS (SELECT PULocationID, date_trunc('hour', pickup_datetime)::TIMESTAMP AS hour, COUNT(*) AS n FROM clean "
    "WHERE pickup_datetime >= TIMESTAMP '2024-11-01' AND pickup_datetime < TIMESTAMP '2025-05-01' GROUP BY ALL), "
    "h AS (SELECT z.PULocationID, s.hour, COALESCE(c.n, 0) AS n FROM (SELECT DISTINCT PULocationID FROM c) z "
    "CROSS JOIN (SELECT unnest(range(TIMESTAMP '2024-11-01', TIMESTAMP '2025-05-01', INTERVAL 1 HOUR)) AS hour) s "
    "LEFT JOIN c ON c.PULocationID = z.PULocationID AND c.hour = s.hour), "
    "u AS (SELECT PULocationID, dayofweek(hour) AS weekday, hour(hour) AS of_day, "
    "list_sort(list(n))[CAST(ceil(COUNT(*) / 2.0) AS INTEGER)] AS usual FROM h GROUP BY ALL), "
    "s AS (SELECT h.*, u.usual FROM h JOIN u ON u.PULocationID = h.PULocationID AND weekday = dayofweek(hour) AND of_day = hour(hour) "
    "WHERE n >= usual + 4 * sqrt(GREATEST(usual, 1))), "
    "r AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY PULocationID ORDER BY hour) AS run FROM s) "
    "SELECT PULocationID, MIN(hour) AS start_hour, CAST(COUNT(*) AS INTEGER) AS hours, CAST(SUM(n) AS BIGINT) AS trips, "
    "CAST(SUM(usual) AS BIGINT) AS usual_trips FROM r GROUP BY PULocationID, run ORDER BY 1, 2"
)
