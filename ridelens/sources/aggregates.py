"""Reading stored CSV aggregates back with their known schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.schema import HOURLY_VOLUME_DDL, MONTHLY_METRICS_DDL, struct
from ridelens.sources.files import data_files
from ridelens.sources.trips import union_parts


def read_csv_parts(spark: SparkSession, folder: str, ddl: str) -> DataFrame | None:
    """All ``*.csv`` parts of a folder written with headers, as one table.

    Marker files such as ``_SUCCESS`` are ignored.  The schema is given, so
    text keys like ``2025-01`` stay text.  Returns ``None`` when the folder is
    absent or holds no parts, so callers can leave that table out.
    """
    try:
        df = spark.read.schema(ddl).option("header", "true").option("pathGlobFilter", "*.csv").csv(folder)
    except AnalysisException:
        return None
    if not df.inputFiles():
        return None
    return df


def read_monthly_csv(spark: SparkSession, folder: str) -> DataFrame | None:
    """Stored monthly metrics, or ``None`` when there are none."""
    return read_csv_parts(spark, folder, MONTHLY_METRICS_DDL)


def read_hourly_csv(spark: SparkSession, folder: str) -> DataFrame | None:
    """Stored hourly volume, or ``None`` when there is none."""
    return read_csv_parts(spark, folder, HOURLY_VOLUME_DDL)


def read_monthly_runs(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Monthly metrics that several runs stored as CSV with differing columns, as one table.

    Every run is read by its own header and columns are matched by name; those that a run didn't store are NULL.  Marker
    files are ignored; folders that are absent or hold no parts add no rows.
    """
    declared = struct(MONTHLY_METRICS_DDL)
    parts = [spark.createDataFrame([], declared)]
    for folder in folders:
        if any(f.name.endswith(".csv") for f in data_files(spark, folder)):
            run = spark.read.option("header", "true").option("pathGlobFilter", "*.csv").csv(folder)
            parts.append(run.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared if f.name in run.columns]))
    return union_parts(parts)
