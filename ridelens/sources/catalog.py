"""Catalog of the Parquet files in a raw folder: row and column counts, column types.

Spark's own readers either fail the whole job on a corrupt file or skip it
silently, and they drop zero-row files from per-file groupings.  The catalog
therefore lists the folder itself, spreads the file paths over tasks and
reads only each file's footer on the executors with pyarrow, turning a read
error into a row instead of a failure.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.sources.files import data_files, list_folder

INSPECTION_DDL = (
    "file_name string, path string, n_columns int, n_rows bigint, error string, "
    "columns array<struct<column_name:string,data_type:string>>"
)


def _arrow_type_name(t) -> str:
    """Spark SQL name of the type an Arrow (Parquet) column reads as."""
    import pyarrow as pa
    import pyarrow.types as pt

    if pt.is_string(t) or pt.is_large_string(t):
        return "string"
    if pt.is_boolean(t):
        return "boolean"
    if pt.is_int8(t):
        return "tinyint"
    if pt.is_int16(t) or pt.is_uint8(t):
        return "smallint"
    if pt.is_int32(t) or pt.is_uint16(t):
        return "int"
    if pt.is_int64(t) or pt.is_uint32(t):
        return "bigint"
    if pt.is_uint64(t):
        return "decimal(20,0)"
    if pt.is_float32(t):
        return "float"
    if pt.is_float64(t):
        return "double"
    if pt.is_date(t):
        return "date"
    if pt.is_timestamp(t):
        return "timestamp_ntz" if t.tz is None else "timestamp"
    if pt.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pt.is_binary(t) or pt.is_large_binary(t) or pt.is_fixed_size_binary(t):
        return "binary"
    if pt.is_list(t) or pt.is_large_list(t):
        return f"array<{_arrow_type_name(t.value_type)}>"
    if pt.is_map(t):
        return f"map<{_arrow_type_name(t.key_type)},{_arrow_type_name(t.item_type)}>"
    if pt.is_struct(t):
        inner = ",".join(f"{t.field(i).name}:{_arrow_type_name(t.field(i).type)}" for i in range(t.num_fields))
        return f"struct<{inner}>"
    if isinstance(t, pa.DataType):
        return str(t)
    return str(t)


def _open(uri: str):
    """A pyarrow file system and path for a Spark file URI (Hadoop ``s3a``/``s3n`` become ``s3``)."""
    import pyarrow.fs as pafs

    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parsed.path)
    if parsed.scheme in ("s3a", "s3n"):
        uri = "s3" + uri[len(parsed.scheme) :]
    return pafs.FileSystem.from_uri(uri)


def _inspect_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        rows = []
        for entry, uri in zip(batch["entry"], batch["path"]):
            try:
                fs, path = _open(uri)
                with fs.open_input_file(path) as handle:
                    meta = pq.ParquetFile(handle)
                    schema = meta.schema_arrow
                    columns = [
                        {"column_name": f.name, "data_type": _arrow_type_name(f.type)} for f in schema
                    ]
                    rows.append((entry, uri, len(schema), int(meta.metadata.num_rows), None, columns))
            except Exception as err:  # any unreadable file becomes a reported row
                message = f"{type(err).__name__}: {err}".strip() or type(err).__name__
                rows.append((entry, uri, None, None, message, None))
        yield pd.DataFrame(rows, columns=["file_name", "path", "n_columns", "n_rows", "error", "columns"]).astype(
            {"n_columns": "Int32", "n_rows": "Int64"}
        )


def list_parquet_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[tuple[str, str]]:
    """``(entry, uri)`` for every Parquet file of the entries directly in ``folder`` named ``*suffix``.

    An entry is a file, also one that Spark's readers would hide, or a folder written as one dataset (its part files
    are listed under the entry's name).  Other subfolders are left out.  An absent or empty folder gives an empty list.
    """
    found = []
    for entry in list_folder(spark, folder):
        if entry.name.endswith(suffix):
            found += [(entry.name, f.uri) for f in (data_files(spark, entry.uri) if entry.is_folder else [entry])]
    return found


def inspect_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per Parquet entry: name, column and row counts, error, and its columns.

    Footers are read on the executors, one task per group of files; a
    dataset folder's parts are then combined by entry (rows summed, the
    first readable part's columns, an error if any part is unreadable).
    """
    files = list_parquet_files(spark, folder)
    paths = spark.createDataFrame(files, "entry string, path string")
    if files:
        paths = paths.repartition(min(len(files), spark.sparkContext.defaultParallelism))
    per_file = paths.mapInPandas(_inspect_files, INSPECTION_DDL)
    return per_file.groupBy("file_name").agg(
        F.when(F.count("error") == 0, F.max("n_columns")).alias("n_columns"),
        F.when(F.count("error") == 0, F.sum("n_rows")).cast("bigint").alias("n_rows"),
        F.min("error").alias("error"),
        F.min_by("columns", F.when(F.col("error").isNull(), F.col("path"))).alias("columns"),
    )


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of every ``*.parquet`` entry directly in ``folder`` (a file or a dataset folder).

    Unreadable files (corrupt, truncated, zero-byte) get NULL counts and an
    error message; an absent or empty folder gives no rows.  Ordered by name.
    """
    return inspect_folder(spark, folder).select("file_name", "n_columns", "n_rows", "error").orderBy("file_name")


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """1-based position, name and Spark type name of each column of each readable file."""
    return (
        inspect_folder(spark, folder)
        .filter(F.col("error").isNull())
        .select("file_name", F.posexplode("columns").alias("pos", "col"))
        .select(
            "file_name",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("col.column_name").alias("column_name"),
            F.col("col.data_type").alias("data_type"),
        )
        .orderBy("file_name", "position")
    )


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog rows of files that could not be read."""
    return file_catalog(spark, folder).filter(F.col("error").isNotNull())
