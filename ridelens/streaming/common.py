"""Stream sources, event-time helpers and idempotent batch sinks."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions.clock import micros_between, plus_micros
from ridelens.schema import TRIP_SCHEMA


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_instant(ts: Column) -> Column:
    """A zone-less wall-clock time as the UTC instant with the same digits.

    Event-time watermarks and windows need an instant; this encoding is
    independent of the session time zone, so no daylight-saving gap or repeat
    can move a row to another window.
    """
    return F.timestamp_micros(micros_between(_epoch(), ts))


def instant_wall_clock(ts: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    return plus_micros(_epoch(), F.unix_micros(ts))


def trip_file_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of trip rows from delivery files under ``source`` (a folder or a glob).

    Files are taken oldest first, ``files_per_trigger`` per micro-batch, and
    read with the declared trip schema.
    """
    return (
        spark.readStream.schema(TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def in_span(start: str | None, end: str | None) -> Column:
    """Non-NULL pickup in ``[start, end)`` (wall clock); a bound that is ``None`` is open."""
    ts = F.col("pickup_datetime")
    inside = ts.isNotNull()
    if start is not None:
        inside &= ts >= F.lit(start).cast("timestamp_ntz")
    if end is not None:
        inside &= ts < F.lit(end).cast("timestamp_ntz")
    return inside


def batch_log_sink(out_dir: str):
    """``foreachBatch`` function writing each micro-batch to ``out_dir/batch=<id>``.

    A replayed batch overwrites its own folder, so the log holds every batch
    exactly once even after a restart; readers take, per key, the row of the
    latest batch (see :func:`latest_per_key`).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    return write


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str], value_schema_ddl: str) -> DataFrame:
    """Latest row per key across the batches of a batch log (update-mode result)."""
    log = spark.read.schema(f"{value_schema_ddl}, batch bigint").parquet(out_dir)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def latest_snapshot(spark: SparkSession, out_dir: str, schema_ddl: str) -> DataFrame:
    """The table of the last batch of a batch log (complete-mode result)."""
    log = spark.read.schema(f"{schema_ddl}, batch bigint").parquet(out_dir)
    last = log.agg(F.max("batch").alias("batch"))
    return log.join(last, "batch", "left_semi").drop("batch")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
