"""Deliveries as they come: other columns, other time zones, and loads stopped half way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridelens.functions.clock import seconds_between
from ridelens.operators import cleaning
from ridelens.plans import core, quality
from ridelens.sources.trips import read_trips
from ridelens.streaming.common import in_span, instant_wall_clock, wall_clock_instant


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_knows_no_daylight_saving_gap(spark, new_york):
    times = [(dt.datetime(2025, 3, 9, 1, 50), dt.datetime(2025, 3, 9, 2, 10, 0, 7)), (dt.datetime(2025, 3, 9, 2, 30), None)]
    df = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
    back = df.select(seconds_between(F.col("a"), F.col("b")), *[instant_wall_clock(wall_clock_instant(F.col(c))) for c in "ab"])
    assert [tuple(r) for r in back.collect()] == [(1200, *times[0]), (None, *times[1])]


def test_span_is_the_callers(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 3),), (None,)], "pickup_datetime timestamp_ntz")
    assert df.where(in_span(None, None)).count() == df.where(in_span("2025-06-01", None)).count() == 1
    assert df.where(in_span(None, "2025-06-03")).count() == 0


def test_added_column_is_kept_and_missing_one_is_an_error(spark, small_tables, scratch):
    trips = core.trips(spark, small_tables).limit(5)
    added = trips.crossJoin(spark.range(2).select(F.col("id").alias("new_column")))
    added.write.parquet(os.path.join(scratch, "trips.parquet"))
    core.legacy_trips(spark, small_tables).limit(1).write.parquet(os.path.join(scratch, "legacy_trips.parquet"))
    read = core.trips(spark, scratch)
    assert "new_column" in cleaning.clean_trips(read).columns
    assert cleaning.dedup_trips(read).count() == 2 * trips.distinct().count()
    status = {r["column_name"]: r["status"] for r in quality.schema_drift_report(spark, scratch).collect()}
    assert status["new_column"] == "only_current" and status["tolls"] == "same"
    trips.drop("tolls").write.parquet(os.path.join(scratch, "short.parquet"))
    with pytest.raises(ValueError, match="tolls"):
        read_trips(spark, os.path.join(scratch, "short.parquet"))


def test_quarantine_and_cleaned_tables_hold_every_row(spark, small_tables, scratch):
    trips = core.trips(spark, small_tables)
    clean, rejected = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    back = core.store_validated(trips, clean, rejected)
    assert back.count() + spark.read.parquet(clean).count() == trips.count()
