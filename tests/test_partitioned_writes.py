"""Writes by pickup month: files are kept open per month, so that no task sorts all its rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridelens.plans import incremental
from ridelens.sinks import files
from ridelens.streaming import jobs as streams
from tests.files import sample_rows, trips_frame


@pytest.fixture
def open_files(spark, monkeypatch):
    """The limit of open files at the start of every write."""
    seen = []
    for writer, start in ((DataFrameWriter, "parquet"), (DataStreamWriter, "start")):

        def noted(self, *args, _start=getattr(writer, start), **options):
            seen.append(int(spark.conf.get(files.OPEN_FILES_KEY)))
            return _start(self, *args, **options)

        monkeypatch.setattr(writer, start, noted)
    return seen


def _months(spark, rows: int):
    return spark.range(rows, numPartitions=1).withColumn("pickup_month", F.concat(F.lit("2025-0"), F.col("id") % 6 + 1))


def test_a_task_writes_one_file_per_month_without_a_sort(spark, scratch, open_files):
    files.write_cleaned_partitioned(_months(spark, 600), scratch)
    assert open_files == [files.OPEN_FILES] and spark.conf.get(files.OPEN_FILES_KEY) == "0"
    stored = spark.read.schema("id long, pickup_month string").parquet(scratch)
    assert len(stored.inputFiles()) == 6
    assert stored.select("id", "pickup_month").exceptAll(_months(spark, 600)).isEmpty() and stored.count() == 600


def test_more_months_than_open_files_lose_no_row(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "OPEN_FILES", 2)
    files.write_cleaned_partitioned(_months(spark, 600), scratch)
    assert _months(spark, 600).exceptAll(spark.read.schema("id long, pickup_month string").parquet(scratch).select("id", "pickup_month")).isEmpty()


def test_a_limit_set_by_the_session_stays(spark, scratch, open_files):
    spark.conf.set(files.OPEN_FILES_KEY, "5")
    try:
        files.write_cleaned_partitioned(_months(spark, 60), scratch)
        assert open_files == [5] and spark.conf.get(files.OPEN_FILES_KEY) == "5"
    finally:
        spark.conf.unset(files.OPEN_FILES_KEY)


@pytest.fixture
def delivery(spark, scratch):
    """A folder with one monthly delivery."""
    raw = os.path.join(scratch, "raw")
    trips_frame(spark, sample_rows()).write.parquet(os.path.join(raw, "trips_2025-01.parquet"))
    return raw


def test_streamed_trips_are_not_sorted_either(spark, scratch, delivery, open_files):
    folders = (os.path.join(scratch, name) for name in ("cleaned", "quarantine", "checkpoint"))
    streams.ingest_trips(spark, os.path.join(delivery, "*", "*.parquet"), *folders)
    assert open_files == [files.OPEN_FILES] * 2


def test_loaded_deliveries_are_not_sorted_either(spark, scratch, delivery, open_files):
    incremental.load_delivery(spark, delivery, os.path.join(scratch, "store"), "2025-01")
    assert open_files == [files.OPEN_FILES]
