"""Data-quality reports per delivered monthly file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.clock import seconds_between
from ridelens.functions.trips import distance_ok, fare_ok, is_valid, parse_time_text, pickup_month
from ridelens.operators.calendar import previous_month
from ridelens.schema import DEFAULT_RULES, CleaningRules


def _count(cond: F.Column, weight: F.Column | None = None) -> F.Column:
    if weight is None:
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")
    return F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), weight)), F.lit(0)).cast("bigint")


def trip_quality_report(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per file: rows, invalid rows by test, missing, late and out-of-range pickups, exact repeats.

    Rows are first grouped on every column (NULL equal to NULL), which both
    finds repeats and collapses them: identical rows share every flag, so the
    per-file counts are weighted sums over distinct rows.  One full-row
    shuffle, with map-side combining of copies.
    """
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    month = pickup_month()
    has_pickup = F.col("pickup_datetime").isNotNull()
    late = has_pickup & (month == previous_month(F.col("file_month")))
    out_of_range = has_pickup & (month != F.col("file_month")) & ~late
    w = F.col("_copies")
    return (
        copies.groupBy("file_month")
        .agg(
            F.sum(w).cast("bigint").alias("rows"),
            _count(~is_valid(rules), w).alias("invalid_rows"),
            _count(~F.coalesce(distance_ok(rules), F.lit(False)), w).alias("bad_distance"),
            _count(~F.coalesce(fare_ok(rules), F.lit(False)), w).alias("bad_fare"),
            _count(~has_pickup, w).alias("null_pickup"),
            _count(late, w).alias("late_rows"),
            _count(out_of_range, w).alias("out_of_range_pickup"),
            F.sum(w - F.lit(1)).cast("bigint").alias("repeated_rows"),
        )
        .orderBy("file_month")
    )


def late_row_report(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose pickup month differs from their delivery file, per (file, pickup month)."""
    month = pickup_month()
    return (
        trips.filter(F.col("pickup_datetime").isNotNull())
        .withColumn("pickup_month", month)
        .filter(F.col("pickup_month") != F.col("file_month"))
        .groupBy("file_month", "pickup_month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), _count(is_valid(rules)).alias("valid_trips"))
        .orderBy("file_month", "pickup_month")
    )


def timestamp_order_violations(trips: DataFrame, max_gap_s: int = 60) -> DataFrame:
    """Per file: rows with a pickup, and those with request after pickup, dropoff before pickup,
    or a pickup-to-dropoff time differing from ``trip_time`` by more than ``max_gap_s``."""
    checked = trips.filter(F.col("pickup_datetime").isNotNull())
    elapsed = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return (
        checked.groupBy("file_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("checked_rows"),
            _count(F.col("request_datetime") > F.col("pickup_datetime")).alias("request_after_pickup"),
            _count(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("dropoff_before_pickup"),
            _count(F.abs(elapsed - F.col("trip_time")) > F.lit(max_gap_s)).alias("duration_mismatch"),
        )
        .orderBy("file_month")
    )


def legacy_time_parse_failures(legacy: DataFrame) -> DataFrame:
    """Per legacy file: rows, missing pickups, and time texts that do not parse, per column."""

    def bad(col: str) -> F.Column:
        return _count(F.col(col).isNotNull() & parse_time_text(F.col(col)).isNull())

    return (
        legacy.groupBy("file_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            _count(F.col("pickup_datetime").isNull()).alias("null_pickup"),
            bad("pickup_datetime").alias("bad_pickup"),
            bad("request_datetime").alias("bad_request"),
            bad("dropoff_datetime").alias("bad_dropoff"),
        )
        .orderBy("file_month")
    )


def schema_drift_report(spark: SparkSession, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Column-by-column comparison of two layouts: same, type_changed, only_current, only_legacy.

    Only the two schemas are compared; no rows are read.
    """
    cur = spark.createDataFrame(
        [(i, n, t) for i, (n, t) in enumerate(current.dtypes)], "cur_pos int, column_name string, current_type string"
    )
    leg = spark.createDataFrame(
        [(i, n, t) for i, (n, t) in enumerate(legacy.dtypes)], "leg_pos int, column_name string, legacy_type string"
    )
    status = (
        F.when(F.col("legacy_type").isNull(), "only_current")
        .when(F.col("current_type").isNull(), "only_legacy")
        .when(F.col("current_type") == F.col("legacy_type"), "same")
        .otherwise("type_changed")
    )
    return (
        cur.join(leg, "column_name", "full_outer")
        .select("column_name", "current_type", "legacy_type", status.alias("status"), "cur_pos", "leg_pos")
        .orderBy(F.coalesce("cur_pos", F.lit(10_000)), "leg_pos")
        .drop("cur_pos", "leg_pos")
    )


def count_reconciliation(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per file: raw, clean and quarantined rows (counted independently), pickup months of its
    valid trips, and whether raw = clean + quarantined."""
    valid = is_valid(rules)
    per_month = trips.groupBy("file_month", pickup_month().alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(valid).alias("clean"),
        F.count_if(~valid).alias("quarantined"),
    )
    out = per_month.groupBy("file_month").agg(
        F.sum("raw").cast("bigint").alias("raw_rows"),
        F.sum("clean").cast("bigint").alias("clean_rows"),
        F.sum("quarantined").cast("bigint").alias("quarantined_rows"),
        F.count_if((F.col("clean") > 0) & F.col("pickup_month").isNotNull()).cast("bigint").alias("pickup_months"),
    )
    return out.withColumn(
        "balanced", F.col("raw_rows") == F.col("clean_rows") + F.col("quarantined_rows")
    ).orderBy("file_month")
