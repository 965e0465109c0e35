"""Streaming jobs: ingest with quarantine, event-time windows, dedup, running monthly metrics.

Every job reads delivery files as they appear, keeps its progress in a
checkpoint folder (restart continues where it stopped) and writes through an
exactly-once path: Spark's file sink with its commit log, or a batch log
whose folders are keyed by batch id.  ``availableNow`` triggers process what
has arrived and stop, which suits scheduled runs; other triggers keep running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.sums import SumSpec, final_sum, partial_sums
from ridelens.operators.cleaning import clean_trips, quarantine_trips, with_trip_columns
from ridelens.operators.metrics import monthly_columns, trip_partials
from ridelens.schema import CLEAN_TRIP_SCHEMA, MONTHLY_METRICS_DDL, QUARANTINE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from ridelens.functions.trips import valid_filter
from ridelens.sinks.files import open_partitions
from ridelens.streaming.common import (
    batch_log_sink,
    in_span,
    instant_wall_clock,
    latest_per_key,
    latest_snapshot,
    run_to_end,
    trip_file_stream,
    wall_clock_instant,
)

WATERMARK_DELAY = "62 days"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def ingest_trips(
    spark: SparkSession,
    source: str,
    store_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Stream deliveries into a cleaned store (partitioned by pickup month) and a quarantine.

    Two queries share the source: valid rows, with the derived columns, go to
    ``store_dir``; invalid rows, with their reason, go to ``quarantine_dir``.
    Both use Spark's file sink, whose commit log makes each file's rows land
    exactly once across stops and restarts.  Returns the two queries (already
    finished when ``available_now``).
    """
    stream = trip_file_stream(spark, source, files_per_trigger)
    with open_partitions(spark):
        valid = (
            _trigger(
                clean_trips(stream)
                .writeStream.format("parquet")
                .partitionBy("pickup_month")
                .option("checkpointLocation", os.path.join(checkpoint_dir, "cleaned"))
                .option("path", store_dir),
                available_now,
                interval,
            ).start()
        )
        rejected = (
            _trigger(
                quarantine_trips(stream)
                .writeStream.format("parquet")
                .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
                .option("path", quarantine_dir),
                available_now,
                interval,
            ).start()
        )
        if available_now:
            run_to_end(valid)
            run_to_end(rejected)
    return valid, rejected


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The cleaned store written by :func:`ingest_trips`, committed files only, in cleaned column order."""
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(store_dir).select(CLEAN_TRIP_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantine written by :func:`ingest_trips`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_dir)


def _windowed_counts(
    stream: DataFrame, duration: str, keys: list[str], with_revenue: bool, start: str | None, end: str | None
) -> DataFrame:
    events = (
        with_trip_columns(stream.filter(valid_filter() & in_span(start, end)))
        .withColumn("event_time", wall_clock_instant(F.col("pickup_datetime")))
        .withWatermark("event_time", WATERMARK_DELAY)
    )
    aggs = [F.count(F.lit(1)).alias("trips")]
    if with_revenue:
        aggs += partial_sums(SumSpec("revenue", F.col("total_revenue")))
    values = ["trips"] + (["revenue__sum", "revenue__n"] if with_revenue else [])
    return events.groupBy(F.window("event_time", duration).alias("w"), *keys).agg(*aggs).select(
        instant_wall_clock(F.col("w.start")).alias("window_start"), *keys, *values
    )


def windowed_trip_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    duration: str = "1 hour",
    keys: tuple[str, ...] = (),
    with_revenue: bool = False,
    files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
    start: str | None = None,
    end: str | None = None,
):
    """Valid trips per tumbling event-time window (and ``keys``), with a 62-day watermark.

    Only pickups from ``start`` up to ``end`` (wall clock, exclusive) count, if given; a clock fault in the
    far future would otherwise move the watermark past real trips.

    Update mode: each micro-batch emits the windows it changed, appended to a
    batch log; state for windows older than the watermark is dropped, so
    state stays bounded by the watermark span.  Read the result with
    :func:`read_windowed_counts`.
    """
    stream = trip_file_stream(spark, source, files_per_trigger)
    counts = _windowed_counts(stream, duration, list(keys), with_revenue, start, end)
    query = _trigger(
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_log_sink(out_dir))
        .option("checkpointLocation", checkpoint_dir),
        available_now,
        interval,
    ).start()
    if available_now:
        run_to_end(query)
    return query


def read_windowed_counts(
    spark: SparkSession, out_dir: str, keys: tuple[str, ...] = (), key_ddl: str = "", with_revenue: bool = False
) -> DataFrame:
    """Final per-window counts (and revenue) from the batch log of :func:`windowed_trip_counts`."""
    value_ddl = "trips bigint"
    if with_revenue:
        value_ddl += ", revenue__sum double, revenue__n bigint"
    ddl = "window_start timestamp_ntz" + (f", {key_ddl}" if key_ddl else "") + f", {value_ddl}"
    latest = latest_per_key(spark, out_dir, ["window_start", *keys], ddl)
    cols = [F.col("window_start"), *[F.col(k) for k in keys], F.col("trips").cast("bigint")]
    if with_revenue:
        cols.append(final_sum("revenue").alias("total_revenue"))
    return latest.select(cols)


def dedup_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
    start: str | None = None,
    end: str | None = None,
):
    """Drop exact repeated rows (every column, NULL equal to NULL) from the delivery stream.

    The dedup is a streaming aggregation keyed by the whole row and its event
    time, with a 62-day watermark: state holds each distinct row only until
    the watermark passes it, and copies of a row are combined inside each
    task before the state shuffle, so even a row repeated millions of times
    costs one state entry and one shuffled record per task.  Each micro-batch
    writes the rows it first saw or saw again to a batch log (keyed by batch
    id, so a replay after a restart overwrites itself); read the result with
    :func:`read_dedup_stream`.
    """
    stream = trip_file_stream(spark, source, files_per_trigger)
    distinct = (
        stream.filter(in_span(start, end))
        .withColumn("event_time", wall_clock_instant(F.col("pickup_datetime")))
        .withWatermark("event_time", WATERMARK_DELAY)
        .groupBy("event_time", *TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(*TRIP_COLUMNS)
    )
    query = _trigger(
        distinct.writeStream.outputMode("update")
        .foreachBatch(batch_log_sink(out_dir))
        .option("checkpointLocation", checkpoint_dir),
        available_now,
        interval,
    ).start()
    if available_now:
        run_to_end(query)
    return query


def read_dedup_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct rows written by :func:`dedup_stream` (a row seen in several batches counts once)."""
    log = spark.read.schema(T.StructType(TRIP_SCHEMA.fields + [T.StructField("batch", T.LongType())])).parquet(out_dir)
    return log.select(*TRIP_COLUMNS).distinct()


def running_monthly_metrics(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Monthly metrics maintained from the stream; after every batch the full table is written.

    No rows are dropped for lateness: the state is the mergeable partial
    aggregate per month (calendar-bounded), output in complete mode to a batch
    log, so each batch folder is a complete, current table.
    """
    stream = trip_file_stream(spark, source, files_per_trigger)
    keys, aggs = trip_partials(["pickup_month"])
    state = clean_trips(stream).groupBy(*keys).agg(*aggs)
    table = monthly_columns(state)
    query = _trigger(
        table.writeStream.outputMode("complete")
        .foreachBatch(batch_log_sink(out_dir))
        .option("checkpointLocation", checkpoint_dir),
        available_now,
        interval,
    ).start()
    if available_now:
        run_to_end(query)
    return query


def read_running_monthly_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete monthly table written by :func:`running_monthly_metrics`."""
    return latest_snapshot(spark, out_dir, MONTHLY_METRICS_DDL).orderBy(F.col("pickup_month").asc_nulls_first())
