"""Tables made for others to read: the reporting warehouse and the public release of trips."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import release, warehouse
from ridelens.operators.cleaning import clean_trips
from ridelens.plans.companies import bases
from ridelens.plans.core import LAYOUT_HARMONIZED_TRIPS_SQL, clean, layout_harmonized_trips
from ridelens.plans.sql_fragments import CLEAN_CTE, VALID
from ridelens.plans.zones import zones
from ridelens.session import fresh_work_dir
from ridelens.sinks.files import write_cleaned_partitioned, write_parquet


def store_star_schema(delivered: DataFrame, zone_table: DataFrame, base_table: DataFrame, folder: str) -> DataFrame:
    """Write the valid trips of ``delivered`` as a star schema under ``folder``; returns the fact table read back.

    ``trips`` is partitioned by delivered month; ``dates``, ``zones``, ``bases`` and ``companies`` are its dimensions.  A rerun
    replaces all five tables.  Dates and companies are taken from the stored facts, so every key has its row.
    """
    facts = warehouse.trip_facts(clean_trips(delivered), zone_table, base_table)
    fact_path = os.path.join(folder, "trips")
    write_cleaned_partitioned(facts, fact_path, partition_by="file_month")
    stored = delivered.sparkSession.read.schema(facts.schema).parquet(fact_path).select(facts.columns)
    dimensions = {
        "dates": warehouse.date_dimension(stored),
        "zones": warehouse.zone_dimension(zone_table),
        "bases": warehouse.base_dimension(base_table),
        "companies": warehouse.company_dimension(stored, base_table),
    }
    for name, table in dimensions.items():
        write_parquet(table.coalesce(1), os.path.join(folder, name))
    return stored


def trip_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table of the reporting warehouse over all delivered months."""
    everything = layout_harmonized_trips(spark, tables_dir)
    return store_star_schema(everything, zones(spark, tables_dir), bases(spark, tables_dir), fresh_work_dir(spark, "star-schema"))


TRIP_STAR_SCHEMA_SQL = (
    f"WITH trips_all AS ({LAYOUT_HARMONIZED_TRIPS_SQL}), {CLEAN_CTE.replace('FROM trips', 'FROM trips_all')} "
    "SELECT COALESCE(CAST(strftime(pickup_datetime, '%Y%m%d') AS INTEGER), -1) AS date_key, COALESCE(pickup_hour, -1) AS pickup_hour, "
    "COALESCE(p.location_id, -1) AS pickup_zone_key, COALESCE(d.location_id, -1) AS dropoff_zone_key, "
    "COALESCE(b.base_num, 'UNKNOWN') AS base_key, c.hvfhs_license_num AS company_key, trip_miles, trip_time, total_revenue, "
    "tips, driver_pay, file_month FROM clean c LEFT JOIN zones p ON p.location_id = c.PULocationID "
    "LEFT JOIN zones d ON d.location_id = c.DOLocationID "
    "LEFT JOIN bases b ON b.base_num = upper(trim(c.dispatching_base_num, e' \\t\\n\\r\\f\\v'))"
)


def store_public_release(clean_rows: DataFrame, zone_table: DataFrame, path: str) -> DataFrame:
    """Write the trips that are safe to publish to ``path``, replacing an earlier release; returns them read back."""
    published = release.public_trips(clean_rows, zone_table)
    write_parquet(published, path)
    return clean_rows.sparkSession.read.schema(published.schema).parquet(path)


def public_trip_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with time and place only as fine as at least five trips share, and rounded amounts."""
    return store_public_release(clean(spark, tables_dir), zones(spark, tables_dir), fresh_work_dir(spark, "public-release"))


PUBLIC_TRIP_RELEASE_SQL = (
    "WITH t AS (SELECT d.*, d.pickup_datetime::DATE AS day, date_trunc('hour', d.pickup_datetime) AS hour, p.borough AS pb, q.borough AS db "
    f"FROM (SELECT DISTINCT * FROM trips WHERE {VALID} AND pickup_datetime IS NOT NULL) d "
    "LEFT JOIN zones p ON p.location_id = d.PULocationID LEFT JOIN zones q ON q.location_id = d.DOLocationID), "
    "a AS (SELECT *, COUNT(*) OVER (PARTITION BY hour, PULocationID, DOLocationID) >= 5 AS by_zone FROM t), "
    "b AS (SELECT *, NOT by_zone AND COUNT(*) FILTER (WHERE NOT by_zone) OVER (PARTITION BY hour, pb, db) >= 5 AS by_borough FROM a), "
    "c AS (SELECT *, NOT by_zone AND NOT by_borough AND COUNT(*) FILTER (WHERE NOT by_zone AND NOT by_borough) "
    "OVER (PARTITION BY day, pb, db) >= 5 AS by_day FROM b) "
    "SELECT CASE WHEN by_zone THEN 'zone' WHEN by_borough THEN 'borough' ELSE 'day' END AS detail, "
    "CASE WHEN by_day THEN day::TIMESTAMP ELSE hour::TIMESTAMP END AS pickup_time, "
    "CASE WHEN by_zone THEN PULocationID END AS pickup_zone, CASE WHEN by_zone THEN DOLocationID END AS dropoff_zone, "
    "pb AS pickup_borough, db AS dropoff_borough, CAST(floor(trip_miles) AS INTEGER) AS miles, "
    "floor(base_passenger_fare / 2.5::DOUBLE + 0.5) * 2.5::DOUBLE AS fare, floor(tips + 0.5) AS tip "
    "FROM c WHERE by_zone OR by_borough OR by_day"
)
