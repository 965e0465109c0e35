"""Zone, borough and airport queries over valid trips and the zone table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import routes
from ridelens.operators import zones as zone_ops
from ridelens.plans.companies import nearest_rank_sql
from ridelens.plans.core import clean, trips
from ridelens.plans.sql_fragments import CLEAN_CTE, miles_avg, miles_sum, money_avg, money_sum
from ridelens.session import fresh_work_dir
from ridelens.sources.trips import read_table


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone table of a folder of tables."""
    return read_table(spark, tables_dir, "zones")


_PU = "LEFT JOIN zones z ON z.location_id = c.PULocationID"


def borough_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, revenue and miles per pickup month and pickup borough."""
    return zone_ops.borough_monthly_metrics(clean(spark, tables_dir), zones(spark, tables_dir))


BOROUGH_MONTHLY_METRICS_SQL = (
    f"WITH {CLEAN_CTE} SELECT c.pickup_month, z.borough AS pickup_borough, COUNT(*) AS trips, "
    f"{money_sum('total_revenue')} AS total_revenue, {money_avg('total_revenue')} AS avg_revenue_per_trip, "
    f"{miles_sum('trip_miles')} AS total_miles FROM clean c {_PU} GROUP BY ALL ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"
)


def zone_monthly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips and revenue per pickup month and zone, with the zone's name."""
    return zone_ops.zone_monthly_pickups(clean(spark, tables_dir), zones(spark, tables_dir))


ZONE_MONTHLY_PICKUPS_SQL = (
    f"WITH {CLEAN_CTE} SELECT c.pickup_month, c.PULocationID, trim(z.zone_name) AS zone_name, COUNT(*) AS trips, "
    f"{money_sum('total_revenue')} AS total_revenue FROM clean c {_PU} GROUP BY ALL ORDER BY 1 NULLS FIRST, 2"
)


def od_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, revenue and mean distance per month and origin-destination pair."""
    return zone_ops.od_flow_matrix(clean(spark, tables_dir))


OD_FLOW_MATRIX_SQL = (
    f"WITH {CLEAN_CTE} SELECT pickup_month, PULocationID, DOLocationID, COUNT(*) AS trips, "
    f"{money_sum('total_revenue')} AS total_revenue, {miles_avg('trip_miles')} AS avg_trip_miles "
    "FROM clean GROUP BY ALL"
)


def airport_trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport trips per month and direction."""
    return zone_ops.airport_trip_metrics(clean(spark, tables_dir), zones(spark, tables_dir))


AIRPORT_TRIP_METRICS_SQL = (
    f"WITH {CLEAN_CTE}, a AS (SELECT c.*, "
    "COALESCE(zp.service_zone IN ('Airports', 'EWR'), FALSE) AS pa, COALESCE(zd.service_zone IN ('Airports', 'EWR'), FALSE) AS da "
    "FROM clean c LEFT JOIN zones zp ON zp.location_id = c.PULocationID "
    "LEFT JOIN zones zd ON zd.location_id = c.DOLocationID), "
    "b AS (SELECT *, CASE WHEN pa AND da THEN 'both' WHEN pa THEN 'from' WHEN da THEN 'to' END AS direction FROM a) "
    f"SELECT pickup_month, direction, COUNT(*) AS trips, {money_sum('total_revenue')} AS total_revenue, "
    f"{miles_avg('trip_miles')} AS avg_trip_miles, {money_sum('airport_fee')} AS total_airport_fee, "
    f"{money_sum('tolls')} AS total_tolls FROM b WHERE direction IS NOT NULL GROUP BY ALL ORDER BY 1 NULLS FIRST, 2"
)


def revenue_rollup_borough_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and trips by borough and month with borough subtotals and a grand total."""
    return zone_ops.revenue_rollup_borough_month(clean(spark, tables_dir), zones(spark, tables_dir))


REVENUE_ROLLUP_BOROUGH_MONTH_SQL = (
    f"WITH {CLEAN_CTE}, b AS (SELECT z.borough AS pickup_borough, c.pickup_month, c.total_revenue FROM clean c {_PU}) "
    f"SELECT 'borough_month' AS level, pickup_borough, pickup_month, COUNT(*) AS trips, {money_sum('total_revenue')} AS total_revenue "
    "FROM b GROUP BY pickup_borough, pickup_month UNION ALL "
    f"SELECT 'borough', pickup_borough, NULL, COUNT(*), {money_sum('total_revenue')} FROM b GROUP BY pickup_borough UNION ALL "
    f"SELECT 'all', NULL, NULL, COUNT(*), {money_sum('total_revenue')} FROM b"
)


def top_pickup_zones_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each month, ties kept."""
    return zone_ops.top_pickup_zones_per_month(clean(spark, tables_dir))


TOP_PICKUP_ZONES_PER_MONTH_SQL = (
    f"WITH {CLEAN_CTE}, c AS (SELECT pickup_month, PULocationID, COUNT(*) AS trips FROM clean "
    "WHERE pickup_month IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, CAST(rank() OVER (PARTITION BY pickup_month ORDER BY trips DESC) AS INTEGER) AS rank FROM c) "
    "SELECT pickup_month, PULocationID, rank, trips FROM r WHERE rank <= 10 ORDER BY 1, 3, 2"
)


def zone_hour_profile_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pickups for every zone and hour over the six current months, zero-filled."""
    return zone_ops.zone_hour_profile_filled(clean(spark, tables_dir), zones(spark, tables_dir))


ZONE_HOUR_PROFILE_FILLED_SQL = (
    f"WITH {CLEAN_CTE}, c AS (SELECT PULocationID AS location_id, pickup_hour, COUNT(*) AS trips FROM clean "
    "WHERE pickup_datetime >= TIMESTAMP '2024-11-01' AND pickup_datetime < TIMESTAMP '2025-05-01' GROUP BY ALL), "
    "g AS (SELECT location_id, CAST(h AS INTEGER) AS pickup_hour FROM zones, range(24) t(h)) "
    "SELECT g.location_id, g.pickup_hour, COALESCE(c.trips, 0) AS trips, COALESCE(c.trips, 0) / 181.0 AS avg_daily_trips "
    "FROM g LEFT JOIN c USING (location_id, pickup_hour) ORDER BY 1, 2"
)


def fare_per_mile_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger fare per mile per pickup month and borough."""
    return zone_ops.fare_per_mile_by_borough(clean(spark, tables_dir), zones(spark, tables_dir))


FARE_PER_MILE_BY_BOROUGH_SQL = (
    f"WITH {CLEAN_CTE}, s AS (SELECT c.pickup_month, z.borough AS pickup_borough, COUNT(*) AS trips, "
    f"{money_sum('base_passenger_fare')} AS total_fare, {miles_sum('trip_miles')} AS total_miles "
    f"FROM clean c {_PU} GROUP BY ALL) SELECT *, CASE WHEN total_miles <> 0 THEN total_fare / total_miles END AS fare_per_mile "
    "FROM s ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"
)


def cbd_fee_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Central-district fee per pickup day and borough since the fee began."""
    return zone_ops.cbd_fee_daily(clean(spark, tables_dir), zones(spark, tables_dir))


CBD_FEE_DAILY_SQL = (
    f"WITH {CLEAN_CTE} SELECT c.pickup_date, z.borough AS pickup_borough, COUNT(*) AS trips, "
    "COUNT(*) FILTER (WHERE cbd_congestion_fee > 0) AS charged_trips, "
    f"{money_sum('cbd_congestion_fee')} AS total_cbd_fee, "
    "COUNT(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS missing_fee_trips "
    f"FROM clean c {_PU} WHERE c.pickup_datetime >= TIMESTAMP '2025-01-05' GROUP BY ALL ORDER BY 1, 2 NULLS FIRST"
)


def zone_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, rows naming unknown or unspecified zones."""
    return zone_ops.zone_reference_check(trips(spark, tables_dir), zones(spark, tables_dir))


ZONE_REFERENCE_CHECK_SQL = (
    "SELECT t.file_month, COUNT(*) AS rows, "
    "COUNT(*) FILTER (WHERE zp.location_id IS NULL OR zd.location_id IS NULL) AS unknown_zone_rows, "
    "COUNT(*) FILTER (WHERE (zp.location_id IS NOT NULL AND (zp.borough = 'Unknown' OR zp.borough IS NULL)) "
    "OR (zd.location_id IS NOT NULL AND (zd.borough = 'Unknown' OR zd.borough IS NULL))) AS unspecified_zone_rows "
    "FROM trips t LEFT JOIN zones zp ON zp.location_id = t.PULocationID "
    "LEFT JOIN zones zd ON zd.location_id = t.DOLocationID GROUP BY ALL ORDER BY 1"
)


def zone_pair_travel_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile trip duration per borough pair and hour of day."""
    return zone_ops.zone_pair_travel_time(clean(spark, tables_dir), zones(spark, tables_dir))


def _travel_time_sql() -> str:
    keys = "pickup_borough, dropoff_borough, pickup_hour"
    ranked, picks = nearest_rank_sql("t", keys, "trip_time", {"median_trip_time": 0.5, "p90_trip_time": 0.9})
    return (
        f"WITH {CLEAN_CTE}, t AS (SELECT zp.borough AS pickup_borough, zd.borough AS dropoff_borough, c.pickup_hour, "
        "c.trip_time FROM clean c LEFT JOIN zones zp ON zp.location_id = c.PULocationID "
        "LEFT JOIN zones zd ON zd.location_id = c.DOLocationID WHERE c.pickup_datetime IS NOT NULL), "
        f"r AS ({ranked}) SELECT {keys}, COUNT(*) AS trips, {picks} FROM r GROUP BY ALL "
        "ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3"
    )


ZONE_PAIR_TRAVEL_TIME_SQL = _travel_time_sql()


def surcharge_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that owed each surcharge against trips that paid it, per month and licence."""
    return zone_ops.surcharge_reconciliation(clean(spark, tables_dir), read_table(spark, tables_dir, "zone_fees"))


def _surcharge_sql() -> str:
    def one(fee: str, amount: str, since: str, dropoff: str) -> str:
        owed = f"COALESCE(p.{since} <= c.pickup_date, FALSE){dropoff}"
        return (
            f"SELECT c.pickup_month, c.hvfhs_license_num, '{fee}' AS fee, COALESCE({amount}, 0) AS amount, "
            f"{owed} AS owed FROM clean c LEFT JOIN zone_fees p ON p.location_id = c.PULocationID "
            "LEFT JOIN zone_fees d ON d.location_id = c.DOLocationID"
        )

    parts = [
        one("congestion", "congestion_surcharge", "congestion_from", " OR COALESCE(d.congestion_from <= c.pickup_date, FALSE)"),
        one("airport", "airport_fee", "airport_from", ""),
        one("cbd", "cbd_congestion_fee", "cbd_from", " OR COALESCE(d.cbd_from <= c.pickup_date, FALSE)"),
    ]
    return (
        f"WITH {CLEAN_CTE}, f AS ({' UNION ALL '.join(parts)}) SELECT pickup_month, hvfhs_license_num, fee, "
        "COUNT(*) FILTER (WHERE owed) AS liable_trips, COUNT(*) FILTER (WHERE amount > 0) AS charged_trips, "
        "COUNT(*) FILTER (WHERE owed AND NOT amount > 0) AS missing_trips, "
        "COUNT(*) FILTER (WHERE amount > 0 AND NOT owed) AS undue_trips, "
        "COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0.0) AS total_charged FROM f GROUP BY ALL "
        "ORDER BY 1 NULLS FIRST, 2, 3"
    )


SURCHARGE_RECONCILIATION_SQL = _surcharge_sql()


def zone_travel_time_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical travel time between every two zones, by way of other zones where too few trips join them."""
    direct = routes.direct_times(clean(spark, tables_dir), zones(spark, tables_dir))
    return routes.travel_time_matrix(direct, fresh_work_dir(spark, "travel-times"))
