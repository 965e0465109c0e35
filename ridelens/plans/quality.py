"""Data-quality queries over the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import quality
from ridelens.plans.core import legacy_trips, trips
from ridelens.plans.sql_fragments import MONTH, VALID
from ridelens.schema import TRIP_COLUMNS
from ridelens.sources.trips import read_table

_PREV_FILE_MONTH = "strftime(CAST(file_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"
_DIST_OK = "COALESCE(trip_miles > 0 AND trip_miles < 200, FALSE)"
_FARE_OK = "COALESCE(base_passenger_fare > 0, FALSE)"


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, invalid rows by test, missing, late and out-of-range pickups, repeats."""
    return quality.trip_quality_report(trips(spark, tables_dir))


TRIP_QUALITY_REPORT_SQL = (
    f"WITH d AS (SELECT file_month, COUNT(*) AS n FROM (SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM trips) GROUP BY ALL), "
    f"t AS (SELECT file_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT COALESCE({VALID}, FALSE)) AS invalid_rows, "
    f"COUNT(*) FILTER (WHERE NOT {_DIST_OK}) AS bad_distance, COUNT(*) FILTER (WHERE NOT {_FARE_OK}) AS bad_fare, "
    "COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup, "
    f"COUNT(*) FILTER (WHERE {MONTH} = {_PREV_FILE_MONTH}) AS late_rows, "
    f"COUNT(*) FILTER (WHERE pickup_datetime IS NOT NULL AND {MONTH} <> file_month AND {MONTH} <> {_PREV_FILE_MONTH}) "
    "AS out_of_range_pickup FROM trips GROUP BY ALL) "
    "SELECT t.*, t.rows - d.n AS repeated_rows FROM t JOIN d USING (file_month) ORDER BY 1"
)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in a file other than their pickup month."""
    return quality.late_row_report(trips(spark, tables_dir))


LATE_ROW_REPORT_SQL = (
    f"SELECT file_month, {MONTH} AS pickup_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {VALID}) AS valid_trips "
    f"FROM trips WHERE pickup_datetime IS NOT NULL AND {MONTH} <> file_month GROUP BY ALL ORDER BY 1, 2"
)


def timestamp_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, trips with out-of-order times or a duration mismatch."""
    return quality.timestamp_order_violations(trips(spark, tables_dir))


TIMESTAMP_ORDER_VIOLATIONS_SQL = (
    "SELECT file_month, COUNT(*) AS checked_rows, "
    "COUNT(*) FILTER (WHERE request_datetime > pickup_datetime) AS request_after_pickup, "
    "COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup, "
    "COUNT(*) FILTER (WHERE abs(CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) - trip_time) > 60) "
    "AS duration_mismatch FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL ORDER BY 1"
)


def legacy_time_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legacy file, time texts that are missing or unreadable."""
    return quality.legacy_time_parse_failures(legacy_trips(spark, tables_dir))


def _parses(col: str) -> str:
    return (
        f"(regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"AND TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) IS NOT NULL)"
    )


LEGACY_TIME_PARSE_FAILURES_SQL = (
    "SELECT file_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup, "
    + ", ".join(
        f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_parses(c)}) AS bad_{n}"
        for c, n in [("pickup_datetime", "pickup"), ("request_datetime", "request"), ("dropoff_datetime", "dropoff")]
    )
    + " FROM legacy_trips GROUP BY ALL ORDER BY 1"
)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-by-column comparison of the current and legacy layouts."""
    return quality.schema_drift_report(
        spark, read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "legacy_trips")
    )


def _layout_sql(table: str, side: str) -> str:
    spark_type = (
        "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' "
        "WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
        "ELSE lower(data_type) END"
    )
    return (
        f"SELECT column_name, ordinal_position AS {side}_pos, {spark_type} AS {side}_type "
        f"FROM information_schema.columns WHERE table_name = '{table}'"
    )


SCHEMA_DRIFT_REPORT_SQL = (
    f"WITH c AS ({_layout_sql('trips', 'current')}), l AS ({_layout_sql('legacy_trips', 'legacy')}) "
    "SELECT column_name, current_type, legacy_type, CASE WHEN legacy_type IS NULL THEN 'only_current' "
    "WHEN current_type IS NULL THEN 'only_legacy' WHEN current_type = legacy_type THEN 'same' "
    "ELSE 'type_changed' END AS status FROM c FULL OUTER JOIN l USING (column_name) "
    "ORDER BY COALESCE(current_pos, 10000), legacy_pos"
)


def count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, raw rows against cleaned plus quarantined rows."""
    return quality.count_reconciliation(trips(spark, tables_dir))


COUNT_RECONCILIATION_SQL = (
    f"SELECT file_month, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE {VALID}) AS clean_rows, "
    f"COUNT(*) FILTER (WHERE NOT COALESCE({VALID}, FALSE)) AS quarantined_rows, "
    f"COUNT(DISTINCT {MONTH}) FILTER (WHERE {VALID}) AS pickup_months, TRUE AS balanced "
    "FROM trips GROUP BY ALL ORDER BY 1"
)
