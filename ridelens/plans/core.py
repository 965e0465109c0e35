"""Core trip queries: cleaned trips and the monthly, hourly and overall metrics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridelens.functions.trips import distance_ok, fare_ok, total_revenue as revenue_expr
from ridelens.operators import cleaning, metrics, versions
from ridelens.plans.sql_fragments import CLEAN_CTE, REVENUE, VALID, miles_avg, miles_sum, money_avg, money_sum
from ridelens.schema import TRIP_COLUMNS
from ridelens.session import fresh_work_dir
from ridelens.sources.trips import harmonize_layout, read_legacy_trips, read_trips, table_path


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-layout trip table of a folder of tables."""
    return read_trips(spark, table_path(tables_dir, "trips"))


def legacy_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older-layout trip table of a folder of tables."""
    return read_legacy_trips(spark, table_path(tables_dir, "legacy_trips"))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current-layout trips with the derived columns."""
    return cleaning.clean_trips(trips(spark, tables_dir))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips with every input column plus revenue, month, date and hour."""
    return clean(spark, tables_dir)


CLEAN_TRIPS_SQL = (
    f"WITH {CLEAN_CTE} SELECT {', '.join(TRIP_COLUMNS)}, total_revenue, pickup_month, pickup_date, pickup_hour "
    "FROM clean"
)


def monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: trips and sum and mean of revenue, miles and tips."""
    return metrics.monthly_metrics(clean(spark, tables_dir))


MONTHLY_METRICS_SQL = (
    f"WITH {CLEAN_CTE} SELECT pickup_month, COUNT(*) AS trips, "
    f"{money_sum('total_revenue')} AS total_revenue, {money_avg('total_revenue')} AS avg_revenue_per_trip, "
    f"{miles_sum('trip_miles')} AS total_miles, {miles_avg('trip_miles')} AS avg_trip_miles, "
    f"{money_sum('tips')} AS total_tips, {money_avg('tips')} AS avg_tip "
    "FROM clean GROUP BY pickup_month ORDER BY pickup_month NULLS FIRST"
)


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup month and hour of day."""
    return metrics.hourly_volume(clean(spark, tables_dir))


HOURLY_VOLUME_SQL = (
    f"WITH {CLEAN_CTE} SELECT pickup_month, pickup_hour, COUNT(*) AS trips FROM clean "
    "GROUP BY pickup_month, pickup_hour ORDER BY pickup_month NULLS FIRST, pickup_hour NULLS FIRST"
)


def overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row summarising all valid trips."""
    return metrics.overall_summary(clean(spark, tables_dir))


OVERALL_SUMMARY_SQL = (
    f"WITH {CLEAN_CTE} SELECT COUNT(*) AS total_trips, {money_sum('total_revenue')} AS total_revenue, "
    f"{miles_sum('trip_miles')} AS total_miles, {miles_avg('trip_miles')} AS avg_trip_miles, "
    f"{money_avg('total_revenue')} AS avg_revenue_per_trip, {money_sum('tips')} AS total_tips FROM clean"
)


def hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day, the mean monthly trip count over the months having that hour."""
    return metrics.hour_profile(hourly_volume(spark, tables_dir))


HOUR_PROFILE_SQL = (
    f"WITH {CLEAN_CTE}, hv AS (SELECT pickup_month, pickup_hour, COUNT(*) AS trips FROM clean "
    "GROUP BY ALL) SELECT pickup_hour, AVG(CAST(trips AS DOUBLE)) AS avg_trips FROM hv "
    "WHERE pickup_hour IS NOT NULL GROUP BY pickup_hour ORDER BY pickup_hour"
)


def grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue and trips summed from the monthly metrics rows."""
    return metrics.grand_totals(monthly_metrics(spark, tables_dir))


GRAND_TOTALS_SQL = (
    f"WITH {CLEAN_CTE}, m AS (SELECT pickup_month, COUNT(*) AS trips, {money_sum('total_revenue')} AS total_revenue "
    f"FROM clean GROUP BY ALL) SELECT COALESCE({money_sum('total_revenue')}, 0.0) AS total_revenue, "
    "CAST(COALESCE(SUM(trips), 0) AS BIGINT) AS total_trips FROM m"
)


def dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with exact repeated rows removed."""
    return cleaning.dedup_trips(trips(spark, tables_dir))


DEDUP_TRIPS_SQL = f"SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM trips"


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid trip row with the reason it was rejected, from the quarantine table written beside the cleaned trips."""
    work = fresh_work_dir(spark, "quarantine")
    return store_validated(trips(spark, tables_dir), os.path.join(work, "cleaned"), os.path.join(work, "quarantined"))


def store_validated(delivered: DataFrame, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Write valid rows to one folder and the others, with their reason, to another; returns the latter read back.

    Together the two tables hold every delivered row once.
    """
    cleaning.clean_trips(delivered).write.mode("overwrite").parquet(clean_dir)
    rejected = cleaning.quarantine_trips(delivered)
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return delivered.sparkSession.read.schema(rejected.schema).parquet(quarantine_dir)


QUARANTINE_INVALID_TRIPS_SQL = (
    f"SELECT {', '.join(TRIP_COLUMNS)}, CASE WHEN NOT COALESCE(trip_miles > 0 AND trip_miles < 200, FALSE) "
    "THEN 'distance' ELSE 'fare' END AS reject_reason "
    f"FROM trips WHERE NOT COALESCE({VALID}, FALSE)"
)


def layout_harmonized_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both delivery layouts as one table in the current schema."""
    return harmonize_layout(trips(spark, tables_dir), legacy_trips(spark, tables_dir))


def _legacy_time_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END"
    )


def _harmonized_sql() -> str:
    legacy_cols = []
    for c in TRIP_COLUMNS:
        if c in ("on_scene_datetime",):
            legacy_cols.append(f"CAST(NULL AS TIMESTAMP) AS {c}")
        elif c == "cbd_congestion_fee":
            legacy_cols.append(f"CAST(NULL AS DOUBLE) AS {c}")
        elif c in ("request_datetime", "pickup_datetime", "dropoff_datetime"):
            legacy_cols.append(f"{_legacy_time_sql(c)} AS {c}")
        elif c in ("PULocationID", "DOLocationID"):
            legacy_cols.append(f"CAST({c} AS INTEGER) AS {c}")
        else:
            legacy_cols.append(c)
    return (
        f"SELECT {', '.join(TRIP_COLUMNS)} FROM trips UNION ALL "
        f"SELECT {', '.join(legacy_cols)} FROM legacy_trips"
    )


LAYOUT_HARMONIZED_TRIPS_SQL = _harmonized_sql()


def full_year_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics over both layouts together."""
    both = layout_harmonized_trips(spark, tables_dir)
    return metrics.monthly_metrics(cleaning.clean_trips(both))


FULL_YEAR_MONTHLY_METRICS_SQL = (
    f"WITH trips_all AS ({LAYOUT_HARMONIZED_TRIPS_SQL}), "
    + CLEAN_CTE.replace("FROM trips", "FROM trips_all")
    + f" SELECT pickup_month, COUNT(*) AS trips, "
    f"{money_sum('total_revenue')} AS total_revenue, {money_avg('total_revenue')} AS avg_revenue_per_trip, "
    f"{miles_sum('trip_miles')} AS total_miles, {miles_avg('trip_miles')} AS avg_trip_miles, "
    f"{money_sum('tips')} AS total_tips, {money_avg('tips')} AS avg_tip "
    "FROM clean GROUP BY pickup_month ORDER BY pickup_month NULLS FIRST"
)



def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and valid trips of the trip table, in one pass."""
    return metrics.row_counts(trips(spark, tables_dir))


ROW_COUNTS_SQL = f"SELECT COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE {VALID}) AS clean_rows FROM trips"


def filter_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows passing the distance test alone (0 < trip_miles < 200)."""
    return trips(spark, tables_dir).filter(distance_ok())


FILTER_DISTANCE_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM trips WHERE trip_miles > 0 AND trip_miles < 200"


def filter_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows passing the fare test alone (base_passenger_fare > 0)."""
    return trips(spark, tables_dir).filter(fare_ok())


FILTER_FARE_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM trips WHERE base_passenger_fare > 0"


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with its total revenue (the eight charges, NULL as 0), valid or not."""
    raw = trips(spark, tables_dir)
    return raw.withColumn("total_revenue", revenue_expr(raw.columns))


TOTAL_REVENUE_SQL = f"SELECT {', '.join(TRIP_COLUMNS)}, {REVENUE} AS total_revenue FROM trips"


def trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with a stable identifier, and exact repeats numbered."""
    return versions.with_row_keys(trips(spark, tables_dir))
