"""Trip rows in the current layout, made up for the tests."""

from __future__ import annotations

import datetime as dt

from ridelens.schema import TRIP_COLUMNS, TRIP_SCHEMA


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trip(month: str = "2025-01", **values) -> tuple:
    """One trip row, valid unless told otherwise."""
    base = {"trip_miles": 2.0, "base_passenger_fare": 10.0, "hvfhs_license_num": "HX0201", "file_month": month}
    return tuple((base | values).get(c) for c in TRIP_COLUMNS)


def trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)
