"""Approximate queries: quantile and distinct sketches, frequent pairs, sampled estimates.

Their results are fixed only within stated error bounds, so they carry no
reference SQL; the test suite checks the bounds against exact answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import sketches
from ridelens.plans.core import clean, trips


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile base fare per month, within 1% of rank."""
    return sketches.approx_fare_quantiles(clean(spark, tables_dir))


def approx_trip_time_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile trip duration per pickup zone."""
    return sketches.approx_trip_time_quantiles_by_zone(clean(spark, tables_dir))


def approx_distinct_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct zone pairs and pickup zones per month, within 5%."""
    return sketches.approx_distinct_zone_pairs(clean(spark, tables_dir))


def heavy_hitter_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone pairs carrying at least 0.2% of valid trips, with counts."""
    return sketches.heavy_hitter_od_pairs(clean(spark, tables_dir))


def sampled_monthly_revenue(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Trips and revenue per month estimated from a 1% row sample."""
    return sketches.sampled_monthly_revenue(trips(spark, tables_dir), fraction, seed)
