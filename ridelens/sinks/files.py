"""File sinks.  Every writer replaces its whole output, so a rerun leaves nothing behind."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes started inside keep a file open per partition instead of sorting all rows of a task first.

    A task that meets more than ``OPEN_FILES`` partitions sorts what is left.  A session that sets its own limit keeps it.
    """
    before = spark.conf.get(OPEN_FILES_KEY)
    if int(before):
        yield
        return
    spark.conf.set(OPEN_FILES_KEY, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_KEY, before)


def _writer(df: DataFrame, compression: str | None):
    w = df.write.mode("overwrite")
    if compression is not None:
        w = w.option("compression", compression)
    return w


def write_cleaned_partitioned(
    df: DataFrame, path: str, partition_by: str = "pickup_month", compression: str | None = None
) -> None:
    """Cleaned trips as Parquet, one folder per ``partition_by`` value.

    The overwrite is static: the whole earlier dataset is replaced, so a month
    present before but absent now does not linger.  Each task writes one file
    per month it meets; rows without a month go to Spark's default partition
    folder and read back as NULL.
    """
    with open_partitions(df.sparkSession):
        _writer(df, compression).option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(path)


def write_parquet(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Unpartitioned Parquet."""
    _writer(df, compression).parquet(path)


def write_csv(df: DataFrame, path: str, compression: str | None = None, single_file: bool = False) -> None:
    """CSV parts with a header line.

    ``single_file`` collapses the output to one ordered part; use it only for
    results whose size is bounded, such as per-month aggregates.
    """
    out = df.coalesce(1) if single_file else df
    _writer(out, compression).option("header", "true").csv(path)


def summary_json_text(summary: DataFrame) -> DataFrame:
    """The rows of ``summary`` as one indented JSON array, NULL fields written as ``null``."""
    return summary.select(
        F.to_json(
            F.collect_list(F.struct(*summary.columns)),
            {"pretty": "true", "ignoreNullFields": "false"},
        ).alias("value")
    )


def write_summary_json(summary: DataFrame, path: str) -> None:
    """A small summary table as a JSON array of objects, in one text part under ``path``.

    Meant for results of bounded size (here one row): the array is built in a
    single task.
    """
    summary_json_text(summary).coalesce(1).write.mode("overwrite").text(path)
