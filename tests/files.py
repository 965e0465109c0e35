"""Small monthly delivery files built for the tests from made-up trip rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ridelens.schema import TRIP_COLUMNS, TRIP_SCHEMA


def trip(pickup: str | None, miles: float | None, fare: float | None, file_month: str, **extra) -> dict:
    """One made-up trip row in the current layout; unspecified columns are NULL."""
    row = {c: None for c in TRIP_COLUMNS}
    row.update(
        pickup_datetime=None if pickup is None else dt.datetime.fromisoformat(pickup),
        trip_miles=miles,
        base_passenger_fare=fare,
        file_month=file_month,
        hvfhs_license_num="HX0201",
        dispatching_base_num="D00001",
        PULocationID=1,
        DOLocationID=2,
        trip_time=600,
        request_datetime=dt.datetime(2025, 1, 1),
        dropoff_datetime=dt.datetime(2025, 1, 1),
    )
    row.update(extra)
    return row


def trips_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in TRIP_COLUMNS) for r in rows], TRIP_SCHEMA)


def write_deliveries(spark: SparkSession, raw_dir: str, rows: list[dict], months: list[str] | None = None) -> None:
    """Write one ``trips_<month>.parquet`` delivery per file month, in month order."""
    df = trips_frame(spark, rows)
    for month in months or sorted({r["file_month"] for r in rows}):
        df.filter(df.file_month == month).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(raw_dir, f"trips_{month}.parquet")
        )


def sample_rows() -> list[dict]:
    """Made-up deliveries for three months, with a late row, a repeat, a NULL pickup and invalid rows."""
    return [
        trip("2025-01-03 08:15:00", 2.0, 10.0, "2025-01", tips=1.0, tolls=0.5),
        trip("2025-01-03 08:15:00", 2.0, 10.0, "2025-01", tips=1.0, tolls=0.5),
        trip("2025-01-20 23:10:00", 5.5, 22.25, "2025-01", tips=None),
        trip("2025-01-31 23:50:00", 1.0, 7.0, "2025-02", tips=0.0),  # late row
        trip("2025-02-14 12:00:00", 3.0, 15.0, "2025-02", tips=2.0, airport_fee=2.5),
        trip(None, 4.0, 18.0, "2025-02", tips=0.0),
        trip("2025-02-15 09:00:00", 0.0, 15.0, "2025-02"),  # invalid distance
        trip("2025-03-01 00:00:00", 10.0, 0.0, "2025-03"),  # invalid fare
        trip("2025-03-02 17:45:00", 8.25, 31.0, "2025-03", tips=5.0, cbd_congestion_fee=1.5),
    ]
