"""Invariants that tie the metrics together, and reruns of the ETL job, over the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridelens.operators import metrics
from ridelens.plans import core
from ridelens.plans.etl import EtlLayout, read_cleaned, run_pipeline
from tests.conftest import normalise
from tests.files import write_deliveries


def test_trip_counts_and_revenue_agree_across_metrics(spark, small_tables):
    counts = core.row_counts(spark, small_tables).first()
    monthly = core.monthly_metrics(spark, small_tables)
    hourly = core.hourly_volume(spark, small_tables)
    summary = core.overall_summary(spark, small_tables).first()
    totals = core.grand_totals(spark, small_tables).first()
    n = counts.clean_rows
    assert monthly.agg(F.sum("trips")).first()[0] == n
    assert hourly.agg(F.sum("trips")).first()[0] == n
    assert summary.total_trips == n == totals.total_trips
    assert summary.total_revenue == pytest.approx(totals.total_revenue, rel=1e-12)
    assert core.clean_trips(spark, small_tables).count() + core.quarantine_invalid_trips(spark, small_tables).count() == (
        counts.raw_rows
    )


def test_monthly_metrics_from_any_partial_grain_agree(spark, small_tables):
    clean = core.clean(spark, small_tables)
    direct = metrics.monthly_metrics(clean).collect()
    via_hours = metrics.monthly_from_partials(metrics.partial_trip_aggregate(clean, ["pickup_month", "pickup_hour"]))
    via_zones = metrics.monthly_from_partials(metrics.partial_trip_aggregate(clean, ["pickup_month", "PULocationID"]))
    assert normalise(via_hours.collect()) == normalise(direct) == normalise(via_zones.collect())


def test_etl_run_twice_gives_the_same_tables(spark, small_tables, scratch):
    raw = os.path.join(scratch, "raw")
    trips = core.trips(spark, small_tables)
    rows = [r.asDict() for r in trips.collect()]
    write_deliveries(spark, raw, rows)
    warehouse = os.path.join(scratch, "warehouse")
    first = run_pipeline(spark, raw, warehouse).first()
    layout = EtlLayout(warehouse)
    cleaned_once = sorted(map(repr, read_cleaned(spark, layout.cleaned).collect()))
    monthly_once = spark.read.parquet(layout.monthly_parquet).collect()
    second = run_pipeline(spark, raw, warehouse).first()
    assert first == second
    assert sorted(map(repr, read_cleaned(spark, layout.cleaned).collect())) == cleaned_once
    assert spark.read.parquet(layout.monthly_parquet).collect() == monthly_once
    assert (first.raw_rows, first.clean_rows) == tuple(core.row_counts(spark, small_tables).first())
