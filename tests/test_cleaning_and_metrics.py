"""Golden results on hand-written edge rows: validation, revenue, calendar keys and metrics."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens.operators import cleaning, metrics
from tests.edge_rows import edge_rows


def test_clean_keeps_six_rows_with_revenue(spark):
    clean = cleaning.clean_trips(edge_rows(spark))
    got = sorted((r["id"], r["total_revenue"]) for r in clean.collect())
    assert got == [(1, 20.75), (2, 20.0), (2, 20.0), (3, 300.0), (4, -3.0), (5, 16.0)]
    assert clean.columns[-4:] == ["total_revenue", "pickup_month", "pickup_date", "pickup_hour"]
    assert clean.columns[:-4] == edge_rows(spark).columns


def test_cleaning_twice_equals_once(spark):
    once = cleaning.clean_trips(edge_rows(spark))
    twice = cleaning.clean_trips(once)
    assert twice.columns == once.columns
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_quarantine_and_clean_partition_the_input(spark):
    rows = edge_rows(spark)
    clean = cleaning.clean_trips(rows)
    rejected = cleaning.quarantine_trips(rows)
    assert clean.count() + rejected.count() == rows.count()
    reasons = {r["id"]: r["reject_reason"] for r in rejected.collect()}
    assert reasons == {6: "distance", 7: "distance", 8: "distance", 9: "distance", 10: "distance",
                       11: "fare", 12: "fare", 13: "fare"}


def test_monthly_metrics_golden(spark):
    got = [tuple(r) for r in metrics.monthly_metrics(cleaning.clean_trips(edge_rows(spark))).collect()]
    assert got == [
        (None, 1, 16.0, 16.0, 3.0, 3.0, 4.0, 4.0),
        ("2025-01", 4, 360.75, 90.1875, 209.75, 52.4375, 2.0, 1.0),
        ("2025-02", 1, -3.0, -3.0, 0.25, 0.25, None, None),
    ]


def test_hourly_volume_golden(spark):
    got = [tuple(r) for r in metrics.hourly_volume(cleaning.clean_trips(edge_rows(spark))).collect()]
    assert got == [(None, None, 1), ("2025-01", 0, 3), ("2025-01", 23, 1), ("2025-02", 0, 1)]


def test_summary_hour_profile_and_grand_totals(spark):
    clean = cleaning.clean_trips(edge_rows(spark))
    summary = metrics.overall_summary(clean).first()
    assert tuple(summary) == (6, 373.75, 213.0, 35.5, 373.75 / 6, 6.0)
    profile = [tuple(r) for r in metrics.hour_profile(metrics.hourly_volume(clean)).collect()]
    assert profile == [(0, 2.0), (23, 1.0)]
    totals = metrics.grand_totals(metrics.monthly_metrics(clean)).first()
    assert tuple(totals) == (373.75, 6)


def test_only_invalid_rows(spark):
    clean = cleaning.clean_trips(edge_rows(spark, set(range(6, 14))))
    assert metrics.monthly_metrics(clean).count() == 0
    assert metrics.hourly_volume(clean).count() == 0
    assert tuple(metrics.overall_summary(clean).first()) == (0, None, None, None, None, None)
    assert tuple(metrics.grand_totals(metrics.monthly_metrics(clean)).first()) == (0.0, 0)


def test_text_pickup_time_junk_is_kept_as_null(spark):
    df = spark.createDataFrame(
        [("junk", 1.0, 5.0), ("2025-03-09 02:30:00", 1.0, 5.0), ("2025-03-09T02:30:00", 1.0, 5.0)],
        "pickup_datetime string, trip_miles double, base_passenger_fare double",
    )
    rows = cleaning.clean_trips(df).collect()
    assert len(rows) == 3
    junk = rows[0]
    assert (junk["pickup_datetime"], junk["pickup_month"], junk["pickup_date"], junk["pickup_hour"]) == (
        None, None, None, None)
    assert rows[1]["pickup_datetime"] == dt.datetime(2025, 3, 9, 2, 30)
    assert rows[2]["pickup_hour"] == 2


def test_daylight_saving_gap_does_not_shift_the_hour(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 9, 2, 30), 1.0, 5.0)],
            "pickup_datetime timestamp_ntz, trip_miles double, base_passenger_fare double",
        )
        row = cleaning.clean_trips(df).first()
        assert (row["pickup_hour"], row["pickup_month"], row["pickup_date"]) == (2, "2025-03", dt.date(2025, 3, 9))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_nan_fare_is_kept_and_makes_revenue_nan(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1), 1.0, float("nan"), 1.0), (dt.datetime(2025, 1, 2), 1.0, 2.0, 1.0)],
        "pickup_datetime timestamp_ntz, trip_miles double, base_passenger_fare double, tips double",
    )
    clean = cleaning.clean_trips(df)
    assert clean.count() == 2
    month = metrics.monthly_metrics(clean).first()
    assert math.isnan(month["total_revenue"]) and math.isnan(month["avg_revenue_per_trip"])
    assert month["total_tips"] == 2.0


def test_revenue_terms_missing_from_a_layout_count_as_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1), 1.0, 10.0, 2.0)],
                               "pickup_datetime timestamp_ntz, trip_miles double, base_passenger_fare double, tolls double")
    assert cleaning.clean_trips(df).select("total_revenue").first()[0] == 12.0


def test_dedup_treats_null_and_nan_as_equal(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, float("nan")), (1, 1.0)], "a int, b double")
    assert cleaning.dedup_trips(df).count() == 2
    assert cleaning.dedup_trips(cleaning.dedup_trips(df)).count() == 2


def test_row_counts(spark):
    counts = metrics.row_counts(edge_rows(spark)).first()
    assert (counts["raw_rows"], counts["clean_rows"]) == (14, 6)


def test_hour_is_from_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 59, 59), 1.0, 1.0)],
                               "pickup_datetime timestamp_ntz, trip_miles double, base_passenger_fare double")
    row = cleaning.clean_trips(df).select(F.col("pickup_hour")).first()
    assert row[0] == 23


def test_sums_take_values_as_they_are(spark):
    made = [("small", 0.004)] * 1000 + [("huge", 9e14)] * 200 + [("nan", 1.0), ("nan", float("nan")), ("null", None)]
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1), 1.0, v, k) for k, v in made],
                               "pickup_datetime timestamp_ntz, trip_miles double, base_passenger_fare double, k string")
    totals = {}
    for kind in ("small", "huge", "nan", "null"):
        rows = cleaning.with_trip_columns(df.where(F.col("k") == kind).withColumn("tips", F.lit(None).cast("double")))
        totals[kind] = metrics.monthly_metrics(rows).first()["total_revenue"]
    assert math.isclose(totals["small"], 4.0) and math.isclose(totals["huge"], 1.8e17)
    assert math.isnan(totals["nan"]) and totals["null"] == 0.0
