"""Physical plan checks: filters reach the scan, only needed columns are read, lookups are broadcast."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from ridelens.operators import cleaning
from ridelens.plans import core, zones
from ridelens.sinks.files import write_cleaned_partitioned


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_validity_filter_is_pushed_to_the_scan(spark, small_tables):
    plan = _plan(core.clean_trips(spark, small_tables))
    assert "PushedFilters" in plan
    assert "GreaterThan(trip_miles,0.0)" in plan
    assert "LessThan(trip_miles,200.0)" in plan
    assert "GreaterThan(base_passenger_fare,0.0)" in plan


def test_hourly_volume_reads_only_three_columns(spark, small_tables):
    plan = _plan(core.hourly_volume(spark, small_tables))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    for col in ("trip_miles", "base_passenger_fare", "pickup_datetime"):
        assert col in schema
    assert "tips" not in schema and "hvfhs_license_num" not in schema


def test_monthly_metrics_uses_partial_aggregation(spark, small_tables):
    plan = _plan(core.monthly_metrics(spark, small_tables))
    assert "partial_sum" in plan or "partial_count" in plan


def test_zone_lookup_is_broadcast_onto_the_aggregate(spark, small_tables):
    plan = _plan(zones.borough_monthly_metrics(spark, small_tables))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_read_back_prunes_month_partitions(spark, scratch):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 5), 1.0, 5.0, None), (dt.datetime(2025, 2, 5), 1.0, 5.0, None)],
        "pickup_datetime timestamp_ntz, trip_miles double, base_passenger_fare double, tips double",
    )
    path = os.path.join(scratch, "cleaned")
    write_cleaned_partitioned(cleaning.clean_trips(df), path)
    stored = spark.read.parquet(path).filter("pickup_month = '2025-02'")
    plan = _plan(stored)
    assert "PartitionFilters" in plan and "2025-02" in plan
    assert stored.count() == 1



SINGLE_SCAN_QUERIES = [
    ("calendar", "weekday_hour_heatmap"),
    ("calendar", "rolling_7day_trips"),
    ("calendar", "month_over_month_growth"),
    ("zones", "revenue_rollup_borough_month"),
    ("zones", "airport_trip_metrics"),
    ("zones", "zone_reference_check"),
    ("quality", "trip_quality_report"),
    ("distributions", "fare_percentiles_exact"),
]


def test_multi_branch_queries_scan_trips_once(spark, small_tables):
    import importlib
    import re

    for module_name, query in SINGLE_SCAN_QUERIES:
        df = getattr(importlib.import_module(f"ridelens.plans.{module_name}"), query)(spark, small_tables)
        df.collect()
        plan = _final_plan(df)
        scans = re.findall(r"FileScan parquet .*?\[file:[^\]]*/trips\.parquet\]", plan)
        assert len(scans) == 1, query


def _final_plan(df) -> str:
    """The executed plan after adaptive re-planning (simple format)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    if "== Final Plan ==" in plan:
        plan = plan[plan.index("== Final Plan ==") : plan.index("== Initial Plan ==")]
    return plan
