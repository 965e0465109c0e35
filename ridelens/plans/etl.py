"""The monthly trip ETL job and the report built from its stored aggregates."""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.trips import is_valid
from ridelens.operators import metrics
from ridelens.operators.cleaning import clean_trips
from ridelens.operators.report import build_report
from ridelens.schema import CLEAN_TRIP_SCHEMA, DEFAULT_RULES, TRIP_SCHEMA, CleaningRules
from ridelens.sinks.files import write_cleaned_partitioned, write_csv, write_parquet, write_summary_json
from ridelens.sources.aggregates import read_hourly_csv, read_monthly_csv
from ridelens.sources.trips import DEFAULT_MONTH_PATTERN, scan_mixed_layouts, scan_months


@dataclass(frozen=True)
class EtlLayout:
    """Where the ETL job writes, under one warehouse folder."""

    root: str

    @property
    def cleaned(self) -> str:
        return os.path.join(self.root, "cleaned", "trips")

    @property
    def monthly_parquet(self) -> str:
        return os.path.join(self.root, "aggregates", "monthly_metrics_parquet")

    @property
    def monthly_csv(self) -> str:
        return os.path.join(self.root, "aggregates", "monthly_metrics_csv")

    @property
    def hourly_csv(self) -> str:
        return os.path.join(self.root, "aggregates", "hourly_volume_csv")

    @property
    def summary_json(self) -> str:
        return os.path.join(self.root, "json_reports", "summary_json")


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned trips stored partitioned by month, in the cleaned column order."""
    stored = spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(path)
    return stored.select(CLEAN_TRIP_SCHEMA.fieldNames())


def run_pipeline(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    months: Iterable[str] | None = None,
    pattern: str = DEFAULT_MONTH_PATTERN,
    rules: CleaningRules = DEFAULT_RULES,
    compression: str | None = None,
) -> DataFrame:
    """Load monthly trip files, clean them and write cleaned trips plus every aggregate.

    Outputs (see :class:`EtlLayout`): cleaned trips as Parquet partitioned by
    pickup month; monthly metrics as Parquet and as CSV with a header; hourly
    volume as CSV; the overall summary as a JSON array of one object.  Every
    output is replaced, so running twice equals running once.

    The raw files are scanned once: raw and valid row counts are observed
    while the cleaned trips are written.  The aggregates are then derived from
    one partial aggregate per (month, hour) of the stored cleaned data,
    a calendar-bounded table, instead of rescanning the raw input per output;
    the four aggregate outputs are written concurrently from that cached table.

    Returns one row: ``raw_rows`` and ``clean_rows``.  Errors propagate.
    """
    layout = EtlLayout(warehouse_dir)
    raw = scan_months(spark, raw_dir, months, pattern, schema=TRIP_SCHEMA)

    counts = Observation("etl_row_counts")
    observed = raw.observe(
        counts,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_valid(rules)).alias("clean_rows"),
    )
    write_cleaned_partitioned(clean_trips(observed, rules), layout.cleaned, compression=compression)
    observed_counts = counts.get

    cleaned = read_cleaned(spark, layout.cleaned)
    partials = metrics.partial_trip_aggregate(cleaned, ["pickup_month", "pickup_hour"]).cache()
    try:
        partials.count()
        monthly = metrics.monthly_from_partials(partials)
        hourly = (
            partials.groupBy("pickup_month", "pickup_hour")
            .agg(F.sum("trips").cast("bigint").alias("trips"))
            .orderBy(F.col("pickup_month").asc_nulls_first(), F.col("pickup_hour").asc_nulls_first())
        )
        writes = [
            lambda: write_parquet(monthly, layout.monthly_parquet, compression),
            lambda: write_csv(monthly, layout.monthly_csv, compression, single_file=True),
            lambda: write_csv(hourly, layout.hourly_csv, compression, single_file=True),
            lambda: write_summary_json(metrics.summary_from_partials(partials), layout.summary_json),
        ]
        # The four outputs are independent small jobs over the cached aggregate;
        # submitting them together overlaps their scheduling and commit time.
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            for done in [pool.submit(w) for w in writes]:
                done.result()
    finally:
        partials.unpersist()

    return spark.createDataFrame(
        [(int(observed_counts["raw_rows"]), int(observed_counts["clean_rows"]))],
        "raw_rows bigint, clean_rows bigint",
    )


def clean_mixed_deliveries(
    spark: SparkSession,
    raw_dir: str,
    cleaned_dir: str,
    months: Iterable[str] | None = None,
    pattern: str = DEFAULT_MONTH_PATTERN,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean monthly files with drifting layouts and store the trips by pickup month, replacing an earlier output.

    See :func:`~ridelens.sources.trips.scan_mixed_layouts` for how layouts are matched.  Returns the stored trips: every
    delivered column, then the derived ones.
    """
    cleaned = clean_trips(scan_mixed_layouts(spark, raw_dir, months, pattern), rules)
    write_cleaned_partitioned(cleaned, cleaned_dir)
    return spark.read.schema(cleaned.schema).parquet(cleaned_dir).select(cleaned.columns)


def stored_report(spark: SparkSession, warehouse_dir: str, unit: float = 1e6, suffix: str = "M") -> dict[str, DataFrame]:
    """The report tables built from the CSV aggregates the ETL job stored under ``warehouse_dir``."""
    layout = EtlLayout(warehouse_dir)
    return build_report(
        read_monthly_csv(spark, layout.monthly_csv), read_hourly_csv(spark, layout.hourly_csv), unit, suffix
    )
