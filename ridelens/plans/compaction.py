"""Few large files instead of many small ones in a store of cleaned trips."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.schema import CLEAN_TRIP_SCHEMA
from ridelens.sources.files import data_files, remove_folder

FILE_BYTES = 128 << 20
JOURNAL_DDL = "pickup_month string, copy string, done boolean, seq bigint"
COUNTS_DDL = "pickup_month string, rows bigint, files bigint, bytes bigint"


def file_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows, files that hold rows, and their bytes per pickup month of a store partitioned by it."""
    stored = spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(store_dir)
    files = stored.groupBy("pickup_month", "_metadata.file_path", "_metadata.file_size").count()
    return files.groupBy("pickup_month").agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def _month_folder(store_dir: str, month: str | None) -> str:
    return os.path.join(store_dir, f"pickup_month={month or '__HIVE_DEFAULT_PARTITION__'}")


def _open_copies(spark: SparkSession, journal: str) -> dict[str | None, str]:
    """Months whose copy is whole while their folder in the store may not be."""
    try:
        latest = spark.read.schema(JOURNAL_DDL).parquet(journal).groupBy("pickup_month").agg(
            F.max_by(F.struct("copy", "done"), "seq").alias("last")
        )
        return {r["pickup_month"]: r["last"]["copy"] for r in latest.where("NOT last.done").collect()}
    except AnalysisException:
        return {}


def compact_store(spark: SparkSession, store_dir: str, journal_dir: str) -> DataFrame:
    """Rewrite each pickup month that has more than one file and one more per full 128 MB.

    Returns ``pickup_month, rows, files_before, files_after``.  Rows keep their columns, copies and month; a
    second run finds nothing to do.

    A month is first copied to ``journal_dir`` and the copy noted there; only then is its folder replaced from the copy.
    After a stop, the same call first replaces the months noted but not finished, so every row is there exactly
    once again.  Nothing else may write to the store in between.  Months are rewritten without a shuffle.
    """
    journal, copies = os.path.join(journal_dir, "journal"), os.path.join(journal_dir, "copies")

    def note(month: str | None, copy: str, done: bool) -> None:
        entry = spark.createDataFrame([(month, copy, done, time.time_ns() // 1000)], JOURNAL_DDL)
        entry.coalesce(1).write.mode("append").parquet(journal)

    def replace(month: str | None, copy: str) -> None:
        path = os.path.join(copies, copy)
        files = max(1, sum(f.size for f in data_files(spark, path)) // FILE_BYTES)
        spark.read.parquet(path).coalesce(files).write.mode("overwrite").parquet(_month_folder(store_dir, month))
        note(month, copy, True)

    for month, copy in _open_copies(spark, journal).items():
        replace(month, copy)

    before = file_counts(spark, store_dir).collect()
    for month, _, files, size in before:
        if files <= 1 + size // FILE_BYTES:
            continue
        copy = uuid.uuid4().hex
        rows = spark.read.option("mergeSchema", "true").parquet(_month_folder(store_dir, month))
        rows.coalesce(1 + size // FILE_BYTES).write.parquet(os.path.join(copies, copy))
        note(month, copy, False)
        replace(month, copy)
        remove_folder(spark, copies, copy)

    was = spark.createDataFrame(before, COUNTS_DDL).select(F.col("pickup_month").alias("month"), F.col("files").alias("files_before"))
    now = file_counts(spark, store_dir).withColumnRenamed("files", "files_after")
    return (
        now.join(was, F.col("pickup_month").eqNullSafe(F.col("month")))
        .select("pickup_month", "rows", "files_before", "files_after")
        .orderBy(F.col("pickup_month").asc_nulls_first())
    )
