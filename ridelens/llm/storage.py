"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import fresh_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then start from the files, also after the loss of an executor.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, name: str = "terms", most_rows: int = 200_000) -> DataFrame:
    """``df``, stored; marked for broadcast if it has at most ``most_rows`` rows, else left to a shuffled join."""
    kept = stored(df, name)
    return F.broadcast(kept) if kept.count() <= most_rows else kept
