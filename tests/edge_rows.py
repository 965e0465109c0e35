"""Hand-written trip rows covering the validation and revenue edge cases.

All rows are made up for the tests; they are not real trip records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

EDGE_DDL = (
    "id int, pickup_datetime timestamp_ntz, trip_miles double, base_passenger_fare double, tolls double, "
    "bcf double, sales_tax double, congestion_surcharge double, airport_fee double, cbd_congestion_fee double, "
    "tips double"
)


def _ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


NAN = float("nan")

# id, pickup, miles, fare, tolls, bcf, tax, congestion, airport, cbd, tips
EDGE_VALUES = [
    (1, "2025-01-01 00:00:00", 2.0, 10.0, 1.0, 0.25, 0.75, 2.75, 2.5, 1.5, 2.0),  # every term
    (2, "2025-01-15 00:30:00", 4.0, 20.0, None, None, None, None, None, None, None),  # NULL fees
    (2, "2025-01-15 00:30:00", 4.0, 20.0, None, None, None, None, None, None, None),  # exact repeat
    (3, "2025-01-31 23:59:59", 199.75, 300.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),  # just inside the bound
    (4, "2025-02-01 00:00:00", 0.25, 5.0, -8.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),  # negative revenue
    (5, None, 3.0, 12.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0),  # no pickup time
    (6, "2025-01-02 08:00:00", 0.0, 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),  # 6..13 are invalid
    (7, "2025-01-02 08:00:00", 200.0, 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (8, "2025-01-02 08:00:00", -1.0, 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (9, "2025-01-02 08:00:00", None, 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (10, "2025-01-02 08:00:00", NAN, 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (11, "2025-01-02 08:00:00", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (12, "2025-01-02 08:00:00", 1.0, -5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (13, "2025-01-02 08:00:00", 1.0, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
]


def edge_rows(spark: SparkSession, ids: set[int] | None = None) -> DataFrame:
    rows = [(v[0], _ts(v[1]), *v[2:]) for v in EDGE_VALUES if ids is None or v[0] in ids]
    return spark.createDataFrame(rows, EDGE_DDL)
