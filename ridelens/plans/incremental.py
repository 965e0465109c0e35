"""Incremental loads: deliveries into the cleaned store, and a monthly table kept current by merge.

Both jobs process one monthly delivery at a time in ascending order.  A
delivery's rows live in their own folder, ``file_month=<delivery>/``, split
inside by ``pickup_month`` (late rows sit under their earlier pickup month).
Loading a delivery is one static overwrite of that folder, so reloading it
replaces exactly its rows and touches no other delivery.

A ledger (a small Parquet table) records ``started`` before and
``committed`` after each load.  A restart skips deliveries whose latest
entry is ``committed`` and redoes the rest, including one that stopped
halfway: Spark stages the files of an unfinished job outside the visible
folder, and the redo overwrites the delivery's folder again.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.cleaning import clean_trips
from ridelens.operators.metrics import merge_trip_partials, monthly_columns, partial_trip_aggregate
from ridelens.schema import CLEAN_TRIP_SCHEMA, MONTHLY_METRICS_DDL, TRIP_SCHEMA
from ridelens.sinks.files import write_cleaned_partitioned
from ridelens.sources.files import deliveries
from ridelens.sources.trips import DEFAULT_MONTH_PATTERN, scan_months

LEDGER_DDL = "file_month string, job string, status string, rows bigint, seq bigint"


def discover_months(spark: SparkSession, raw_dir: str, pattern: str = DEFAULT_MONTH_PATTERN) -> list[str]:
    """Months of the delivery files present in ``raw_dir``, ascending."""
    return sorted(deliveries(spark, raw_dir, pattern))


def delivery_states(spark: SparkSession, ledger_dir: str, job: str) -> dict[str, str]:
    """Each delivery's latest status in the ledger for ``job``."""
    try:
        ledger = spark.read.schema(LEDGER_DDL).parquet(ledger_dir)
        latest = ledger.filter(F.col("job") == job).groupBy("file_month").agg(F.max_by("status", "seq").alias("status"))
        return {r["file_month"]: r["status"] for r in latest.collect()}
    except AnalysisException:
        return {}


def committed_deliveries(spark: SparkSession, ledger_dir: str, job: str) -> set[str]:
    """Deliveries whose latest ledger entry for ``job`` is ``committed``."""
    return {month for month, status in delivery_states(spark, ledger_dir, job).items() if status == "committed"}


def record_states(
    spark: SparkSession, ledger_dir: str, job: str, months: list[str], status: str, rows: int | None = None
) -> None:
    """Append one ledger entry for each of ``months``, all in one file."""
    entries = [(month, job, status, rows, time.time_ns() // 1000) for month in months]
    if entries:
        spark.createDataFrame(entries, LEDGER_DDL).coalesce(1).write.mode("append").parquet(ledger_dir)


def delivery_folder(root: str, month: str) -> str:
    """The folder holding one delivery's rows under a store or state root."""
    return os.path.join(root, f"file_month={month}")


def load_delivery(
    spark: SparkSession, raw_dir: str, store_dir: str, month: str, pattern: str = DEFAULT_MONTH_PATTERN
) -> int:
    """Clean one delivery and replace its folder in the store; returns the rows written."""
    raw = scan_months(spark, raw_dir, [month], pattern, schema=TRIP_SCHEMA)
    seen = Observation(f"delivery_{month}")
    cleaned = clean_trips(raw).observe(seen, F.count(F.lit(1)).alias("rows")).drop("file_month")
    write_cleaned_partitioned(cleaned, delivery_folder(store_dir, month))
    return int(seen.get["rows"])


def incremental_load(
    spark: SparkSession,
    raw_dir: str,
    store_dir: str,
    ledger_dir: str,
    months: Iterable[str] | None = None,
    reload: Iterable[str] = (),
    pattern: str = DEFAULT_MONTH_PATTERN,
) -> list[str]:
    """Load every delivery not yet committed (plus those in ``reload``); returns the months loaded."""
    todo = sorted(set(months) if months is not None else discover_months(spark, raw_dir, pattern))
    done = committed_deliveries(spark, ledger_dir, "cleaned_store")
    forced = set(reload)
    loaded = []
    for month in todo:
        if month in done and month not in forced:
            continue
        record_states(spark, ledger_dir, "cleaned_store", [month], "started")
        rows = load_delivery(spark, raw_dir, store_dir, month, pattern)
        record_states(spark, ledger_dir, "cleaned_store", [month], "committed", rows)
        loaded.append(month)
    return loaded


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The cleaned store of :func:`incremental_load`, in cleaned column order."""
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(store_dir).select(CLEAN_TRIP_SCHEMA.fieldNames())


STATE_DDL = (
    "pickup_month string, file_month string, trips bigint, "
    + ", ".join(f"{m}__sum double, {m}__n bigint" for m in ("revenue", "miles", "tips"))
)


def apply_delivery(
    spark: SparkSession, raw_dir: str, state_dir: str, table_dir: str, month: str, pattern: str = DEFAULT_MONTH_PATTERN
) -> None:
    """Merge one delivery into the stored monthly table.

    1. The delivery's partial aggregate per pickup month replaces its
       own folder of the state (applying it twice writes the same state).
    2. The table is compared with the state of all deliveries, and only the partitions of months
       that differ are overwritten.  Deliveries are added in their order, so months that this one doesn't reach keep every digit.  A stop between the two steps loses nothing: the
       next run compares again.  A month left without trips keeps a row with 0 trips, which readers skip.
    """
    raw = scan_months(spark, raw_dir, [month], pattern, schema=TRIP_SCHEMA)
    partial = partial_trip_aggregate(clean_trips(raw), ["pickup_month"])
    (
        partial.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("pickup_month")
        .parquet(delivery_folder(state_dir, month))
    )
    state = spark.read.schema(STATE_DDL).parquet(state_dir)
    current = monthly_columns(state.groupBy("pickup_month").agg(*merge_trip_partials("file_month")))
    if _exists(spark, table_dir):
        held = spark.read.schema(MONTHLY_METRICS_DDL).parquet(table_dir).select(current.columns)
        gone = held.where("trips > 0").join(
            current.select(F.col("pickup_month").alias("now")), F.col("pickup_month").eqNullSafe(F.col("now")), "left_anti"
        )
        emptied = gone.select(
            "pickup_month", F.lit(0).cast("bigint").alias("trips"),
            *[F.lit(None).cast(t).alias(c) for c, t in current.dtypes if c not in ("pickup_month", "trips")],
        )
        current = current.exceptAll(held).unionByName(emptied)
    changed = spark.createDataFrame(current.collect(), current.schema)
    (
        changed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_month")
        .parquet(table_dir)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles())
    except AnalysisException:
        return False


def upsert_monthly_metrics(
    spark: SparkSession,
    raw_dir: str,
    state_dir: str,
    table_dir: str,
    ledger_dir: str,
    months: Iterable[str] | None = None,
    reload: Iterable[str] = (),
    pattern: str = DEFAULT_MONTH_PATTERN,
) -> list[str]:
    """Apply every delivery not yet applied (plus those in ``reload``), in ascending order."""
    todo = sorted(set(months) if months is not None else discover_months(spark, raw_dir, pattern))
    done = committed_deliveries(spark, ledger_dir, "monthly_metrics")
    forced = set(reload)
    applied = []
    for month in todo:
        if month in done and month not in forced:
            continue
        record_states(spark, ledger_dir, "monthly_metrics", [month], "started")
        apply_delivery(spark, raw_dir, state_dir, table_dir, month, pattern)
        record_states(spark, ledger_dir, "monthly_metrics", [month], "committed")
        applied.append(month)
    return applied


def read_monthly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored monthly metrics table (months with trips), in its column order, by month."""
    cols = [c.split()[0] for c in MONTHLY_METRICS_DDL.split(",")]
    return (
        spark.read.schema(MONTHLY_METRICS_DDL)
        .parquet(table_dir)
        .filter(F.col("trips") > 0)
        .select(cols)
        .orderBy(F.col("pickup_month").asc_nulls_first())
    )
