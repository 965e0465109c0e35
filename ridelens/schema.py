"""Schemas of the trip tables and of every stored output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def struct(ddl: str) -> T.StructType:
    """Build a ``StructType`` from a flat ``"name type, name type"`` list."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Current delivery layout, in file order.
TRIP_COLUMNS_DDL = (
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
    "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, trip_miles double, trip_time bigint, "
    "base_passenger_fare double, tolls double, bcf double, sales_tax double, "
    "congestion_surcharge double, airport_fee double, tips double, driver_pay double, "
    "shared_request_flag string, shared_match_flag string, access_a_ride_flag string, "
    "wav_request_flag string, wav_match_flag string, cbd_congestion_fee double, "
    "file_month string"
)
TRIP_SCHEMA = struct(TRIP_COLUMNS_DDL)
TRIP_COLUMNS: list[str] = TRIP_SCHEMA.fieldNames()

# Older delivery layout: text times, bigint zones, no on-scene time or CBD fee.
LEGACY_TRIP_COLUMNS_DDL = (
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
    "request_datetime string, pickup_datetime string, dropoff_datetime string, "
    "PULocationID bigint, DOLocationID bigint, trip_miles double, trip_time bigint, "
    "base_passenger_fare double, tolls double, bcf double, sales_tax double, "
    "congestion_surcharge double, airport_fee double, tips double, driver_pay double, "
    "shared_request_flag string, shared_match_flag string, access_a_ride_flag string, "
    "wav_request_flag string, wav_match_flag string, file_month string"
)
LEGACY_TRIP_SCHEMA = struct(LEGACY_TRIP_COLUMNS_DDL)

# Columns the cleaning step appends to every valid trip.
DERIVED_COLUMNS = ["total_revenue", "pickup_month", "pickup_date", "pickup_hour"]
CLEAN_TRIP_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("pickup_month", T.StringType()),
        T.StructField("pickup_date", T.DateType()),
        T.StructField("pickup_hour", T.IntegerType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())])

MONTHLY_METRICS_DDL = (
    "pickup_month string, trips bigint, total_revenue double, avg_revenue_per_trip double, "
    "total_miles double, avg_trip_miles double, total_tips double, avg_tip double"
)
HOURLY_VOLUME_DDL = "pickup_month string, pickup_hour int, trips bigint"
SUMMARY_DDL = (
    "total_trips bigint, total_revenue double, total_miles double, avg_trip_miles double, "
    "avg_revenue_per_trip double, total_tips double"
)

# The eight charges that make up what a passenger paid, in the order they are added.
REVENUE_TERMS = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "tips",
)


@dataclass(frozen=True)
class CleaningRules:
    """What makes a trip record valid, and how revenue is formed.

    A valid trip has ``min_miles < trip_miles < max_miles`` and
    ``base_passenger_fare > min_fare``; both bounds are strict and NULL fails.
    """

    min_miles: float = 0.0
    max_miles: float = 200.0
    min_fare: float = 0.0
    revenue_terms: tuple[str, ...] = REVENUE_TERMS


DEFAULT_RULES = CleaningRules()
