"""Company licence and dispatching base queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import companies
from ridelens.plans.core import clean, trips
from ridelens.plans.sql_fragments import CLEAN_CTE, miles_sum, money_sum
from ridelens.sources.trips import read_table

# Base key in SQL: white space trimmed from both ends, upper case.
BASE_KEY_SQL = "upper(trim(dispatching_base_num, ' \t\n\r\f\x0b'))"


def bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base registry of a folder of tables."""
    return read_table(spark, tables_dir, "bases")


def company_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, revenue, driver pay and tips per month and licence, with the brand."""
    return companies.company_monthly_metrics(clean(spark, tables_dir), bases(spark, tables_dir))


COMPANY_MONTHLY_METRICS_SQL = (
    f"WITH {CLEAN_CTE}, b AS (SELECT hvfhs_license_num, MIN(dba) AS dba FROM bases GROUP BY ALL) "
    "SELECT c.pickup_month, c.hvfhs_license_num, b.dba, COUNT(*) AS trips, "
    f"{money_sum('total_revenue')} AS total_revenue, {money_sum('driver_pay')} AS total_driver_pay, "
    f"{money_sum('tips')} AS total_tips FROM clean c LEFT JOIN b USING (hvfhs_license_num) "
    "GROUP BY ALL ORDER BY 1 NULLS FIRST, 2"
)


def base_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips and revenue per month and base, registered or not."""
    return companies.base_monthly_metrics(clean(spark, tables_dir), bases(spark, tables_dir))


BASE_MONTHLY_METRICS_SQL = (
    f"WITH {CLEAN_CTE}, k AS (SELECT *, {BASE_KEY_SQL} AS base_key FROM clean) "
    "SELECT k.pickup_month, k.base_key, b.base_name, b.status, COUNT(*) AS trips, "
    f"{money_sum('total_revenue')} AS total_revenue FROM k LEFT JOIN bases b ON b.base_num = k.base_key "
    "GROUP BY ALL ORDER BY 1 NULLS FIRST, 2"
)


def company_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each licence's share of the month's valid trips and revenue."""
    return companies.company_market_share(clean(spark, tables_dir))


COMPANY_MARKET_SHARE_SQL = (
    f"WITH {CLEAN_CTE}, s AS (SELECT pickup_month, hvfhs_license_num, COUNT(*) AS trips, "
    "SUM(CAST(ROUND(total_revenue * 100) AS BIGINT)) AS cents FROM clean GROUP BY ALL) "
    "SELECT pickup_month, hvfhs_license_num, trips, trips / SUM(trips) OVER (PARTITION BY pickup_month) AS trip_share, "
    "CASE WHEN SUM(cents) OVER (PARTITION BY pickup_month) <> 0 THEN (CAST(cents AS DOUBLE) / 100.0) / "
    "(CAST(SUM(cents) OVER (PARTITION BY pickup_month) AS DOUBLE) / 100.0) END AS revenue_share "
    "FROM s ORDER BY 1 NULLS FIRST, 2"
)


def driver_pay_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver pay relative to fares per month and licence."""
    return companies.driver_pay_share(clean(spark, tables_dir))


DRIVER_PAY_SHARE_SQL = (
    f"WITH {CLEAN_CTE}, s AS (SELECT pickup_month, hvfhs_license_num, {money_sum('base_passenger_fare')} AS total_fare, "
    f"{money_sum('driver_pay')} AS total_driver_pay, {miles_sum('trip_miles')} AS total_miles FROM clean GROUP BY ALL) "
    "SELECT pickup_month, hvfhs_license_num, total_fare, total_driver_pay, "
    "CASE WHEN total_fare <> 0 THEN total_driver_pay / total_fare END AS pay_ratio, "
    "CASE WHEN total_miles <> 0 THEN total_driver_pay / total_miles END AS avg_driver_pay_per_mile "
    "FROM s ORDER BY 1 NULLS FIRST, 2"
)


def inactive_base_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per month for bases marked inactive."""
    return companies.inactive_base_trips(clean(spark, tables_dir), bases(spark, tables_dir))


INACTIVE_BASE_TRIPS_SQL = (
    f"WITH {CLEAN_CTE}, k AS (SELECT pickup_month, {BASE_KEY_SQL} AS base_key FROM clean) "
    "SELECT k.pickup_month, k.base_key, b.base_name, COUNT(*) AS trips FROM k JOIN bases b "
    "ON b.base_num = k.base_key AND b.status = 'INACTIVE' GROUP BY ALL ORDER BY 1 NULLS FIRST, 2"
)


def unknown_base_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base keys named by trips but missing from the registry."""
    return companies.unknown_base_trips(trips(spark, tables_dir), bases(spark, tables_dir))


UNKNOWN_BASE_TRIPS_SQL = (
    f"SELECT {BASE_KEY_SQL} AS base_key, COUNT(*) AS trips, COUNT(DISTINCT dispatching_base_num) AS raw_variants, "
    "MIN(file_month) AS first_file_month, MAX(file_month) AS last_file_month FROM trips "
    f"WHERE {BASE_KEY_SQL} NOT IN (SELECT base_num FROM bases) GROUP BY 1 ORDER BY 1"
)


def shared_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-ride requests matched, per month and licence."""
    return companies.shared_match_rate(clean(spark, tables_dir))


SHARED_MATCH_RATE_SQL = (
    f"WITH {CLEAN_CTE}, s AS (SELECT pickup_month, hvfhs_license_num, COUNT(*) AS trips, "
    "COUNT(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_requests, "
    "COUNT(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS shared_matches "
    "FROM clean GROUP BY ALL) SELECT *, CASE WHEN shared_requests > 0 THEN shared_matches / shared_requests END "
    "AS match_rate FROM s ORDER BY 1 NULLS FIRST, 2"
)


def wav_fulfilment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wheelchair-accessible requests served, per month and licence."""
    return companies.wav_fulfilment_rate(clean(spark, tables_dir))


WAV_FULFILMENT_RATE_SQL = (
    f"WITH {CLEAN_CTE}, s AS (SELECT pickup_month, hvfhs_license_num, "
    "COUNT(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_requests, "
    "COUNT(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS wav_fulfilled, "
    "COUNT(*) FILTER (WHERE wav_request_flag IS DISTINCT FROM 'Y' AND wav_match_flag = 'Y') AS unrequested_wav_trips "
    "FROM clean GROUP BY ALL) SELECT pickup_month, hvfhs_license_num, wav_requests, wav_fulfilled, "
    "CASE WHEN wav_requests > 0 THEN wav_fulfilled / wav_requests END AS fulfilment_rate, unrequested_wav_trips "
    "FROM s ORDER BY 1 NULLS FIRST, 2"
)


def wait_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and 90th percentile passenger wait per month and licence."""
    return companies.wait_time_percentiles(clean(spark, tables_dir))


def nearest_rank_sql(table: str, keys: str, value: str, named: dict[str, float]) -> tuple[str, str]:
    """Ranked-rows SQL and percentile picks for exact nearest-rank percentiles of ``value`` per ``keys``."""
    picks = ", ".join(
        f"MIN({value}) FILTER (WHERE cum >= CEIL(n * {p})) AS {name}" for name, p in named.items()
    )
    return (
        f"SELECT {keys}, {value}, COUNT(*) OVER (PARTITION BY {keys}) AS n, "
        f"COUNT(*) OVER (PARTITION BY {keys} ORDER BY {value} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum "
        f"FROM {table}",
        picks,
    )


_W_RANKED, _W_PICKS = nearest_rank_sql("w", "pickup_month, hvfhs_license_num", "wait_s", {"median_wait_s": 0.5, "p90_wait_s": 0.9})

WAIT_TIME_PERCENTILES_SQL = (
    f"WITH {CLEAN_CTE}, w AS (SELECT pickup_month, hvfhs_license_num, "
    "CAST(epoch(pickup_datetime) - epoch(request_datetime) AS BIGINT) AS wait_s FROM clean "
    "WHERE pickup_datetime IS NOT NULL AND epoch(pickup_datetime) - epoch(request_datetime) >= 0), "
    f"r AS ({_W_RANKED}) SELECT pickup_month, hvfhs_license_num, COUNT(*) AS trips, AVG(wait_s) AS mean_wait_s, "
    f"{_W_PICKS} FROM r GROUP BY ALL ORDER BY 1 NULLS FIRST, 2"
)


def active_bases_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bases and licences with valid trips per pickup date."""
    return companies.active_bases_per_day(clean(spark, tables_dir))


ACTIVE_BASES_PER_DAY_SQL = (
    f"WITH {CLEAN_CTE} SELECT pickup_date, COUNT(DISTINCT {BASE_KEY_SQL}) AS active_bases, "
    "COUNT(DISTINCT hvfhs_license_num) AS active_licences FROM clean WHERE pickup_datetime IS NOT NULL "
    "GROUP BY ALL ORDER BY 1"
)


def driver_pay_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver pay per hour of recorded trip time, per pickup month and licence."""
    return companies.driver_pay_per_hour(clean(spark, tables_dir))


DRIVER_PAY_PER_HOUR_SQL = (
    f"WITH {CLEAN_CTE}, s AS (SELECT pickup_month, hvfhs_license_num, COUNT(*) AS trips, "
    f"{money_sum('driver_pay')} AS total_driver_pay, SUM(trip_time) / 3600.0 AS driver_hours FROM clean "
    "WHERE trip_time > 0 GROUP BY ALL) SELECT pickup_month, hvfhs_license_num, trips, total_driver_pay, driver_hours, "
    "CASE WHEN driver_hours <> 0 THEN total_driver_pay / driver_hours END AS pay_per_hour FROM s ORDER BY 1 NULLS FIRST, 2"
)
