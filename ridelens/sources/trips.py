"""Reading trip deliveries in either layout, and the lookup tables."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.trips import parse_time_text, read_time_text
from ridelens.schema import LEGACY_TRIP_SCHEMA, REVENUE_TERMS, TRIP_COLUMNS, TRIP_SCHEMA
from ridelens.sources.files import deliveries

# File name of one monthly delivery in a raw folder; ``{month}`` is ``yyyy-MM``.
DEFAULT_MONTH_PATTERN = "trips_{month}.parquet"

# What cleaning needs; each must be in at least one of the files read.
REQUIRED_COLUMNS = ("pickup_datetime", "trip_miles", *REVENUE_TERMS)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables, schema taken from the file."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trips in the current layout with all columns they were delivered with, declared ones first.

    Columns that the layout doesn't declare are kept; a declared one that is absent is an error.
    """
    df = spark.read.parquet(path)
    missing = [c for c in TRIP_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields]
    return df.select(*declared, *[c for c in df.columns if c not in TRIP_COLUMNS])


def read_legacy_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trips in the older layout (text times, bigint zones)."""
    return spark.read.schema(LEGACY_TRIP_SCHEMA).parquet(path)


def month_glob(raw_dir: str, months: Iterable[str] | None, pattern: str = DEFAULT_MONTH_PATTERN) -> str:
    """One path glob naming the monthly files of ``months`` (all months when ``None``)."""
    if months is None:
        return os.path.join(raw_dir, pattern.format(month="*"))
    names = [pattern.format(month=m) for m in sorted(set(months))]
    if not names:
        raise FileNotFoundError(f"no months requested for {os.path.join(raw_dir, pattern)}")
    return os.path.join(raw_dir, names[0] if len(names) == 1 else "{" + ",".join(names) + "}")


def scan_months(
    spark: SparkSession,
    raw_dir: str,
    months: Iterable[str] | None = None,
    pattern: str = DEFAULT_MONTH_PATTERN,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read the monthly files of ``months`` (default: every month present) as one table.

    Requested months without a file are skipped; when none exists a
    ``FileNotFoundError`` naming the pattern is raised.  All members are
    listed by one brace glob, so Spark's own listing decides what exists and
    the files form one relation scanned in parallel.  With ``schema`` the
    files are read with it (a column missing from a file reads as NULL);
    otherwise their layouts are merged by column name.
    """
    glob = month_glob(raw_dir, months, pattern)
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
    try:
        df = reader.parquet(glob)
        if schema is not None and not df.inputFiles():
            raise FileNotFoundError(f"none of the requested monthly files exists: {glob}")
        return df
    except AnalysisException as err:
        if any(tag in str(err) for tag in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            raise FileNotFoundError(f"none of the requested monthly files exists: {glob}") from err
        raise


def harmonize_layout(current: DataFrame | None, legacy: DataFrame | None) -> DataFrame:
    """Both delivery layouts as one table with the current columns and types.

    Legacy rows get NULL for the columns they lack, their zone ids become
    ``int`` and their time texts become wall-clock timestamps (unreadable
    texts become NULL).  Columns are matched by name; rows are kept as they
    are, with no validation.
    """
    parts = []
    if current is not None:
        parts.append(current.select([F.col(c).cast(TRIP_SCHEMA[c].dataType).alias(c) for c in TRIP_COLUMNS]))
    if legacy is not None:
        have = set(legacy.columns)
        cols = []
        for field in TRIP_SCHEMA.fields:
            name = field.name
            if name not in have:
                cols.append(F.lit(None).cast(field.dataType).alias(name))
            elif name.endswith("_datetime") and dict(legacy.dtypes)[name] == "string":
                cols.append(parse_time_text(F.col(name)).alias(name))
            else:
                cols.append(F.col(name).cast(field.dataType).alias(name))
        parts.append(legacy.select(cols))
    if not parts:
        raise ValueError("no trip table given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def union_parts(parts: list[DataFrame]) -> DataFrame:
    """UNION ALL of table parts matched by column name; a column missing from a part reads as NULL.

    Duplicates are kept.  Parts written by one job are better read as one
    multi-file scan; this is for parts whose layouts differ.
    """
    if not parts:
        raise ValueError("no parts to union")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def scan_mixed_layouts(
    spark: SparkSession, raw_dir: str, months: Iterable[str] | None = None, pattern: str = DEFAULT_MONTH_PATTERN
) -> DataFrame:
    """Monthly deliveries whose layouts drift, as one table: the declared trip columns, then all others.

    Spark can't merge files in which a column changes its type.  So deliveries are grouped by their physical schema,
    every group is one scan with its own casts, and the groups are united by column name; a column that a file lacks is NULL
    there.  Declared columns get their declared type, with unreadable values NULL; time texts may be any that
    :func:`~ridelens.functions.trips.read_time_text` reads.  Other columns that change their type become text.

    Raises ``FileNotFoundError`` without deliveries, ``ValueError`` if all lack a column of ``REQUIRED_COLUMNS``.
    """
    found = deliveries(spark, raw_dir, pattern)
    wanted = sorted(found) if months is None else [m for m in sorted(set(months)) if m in found]
    if not wanted:
        raise FileNotFoundError(f"none of the requested monthly files exists: {os.path.join(raw_dir, pattern)}")
    layouts: dict[str, tuple[T.StructType, list[str]]] = {}
    for month in wanted:
        schema = spark.read.parquet(found[month]).schema
        layouts.setdefault(schema.json(), (schema, []))[1].append(found[month])

    types: dict[str, set[str]] = {}
    for schema, _ in layouts.values():
        for field in schema:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    missing = [c for c in REQUIRED_COLUMNS if c not in types]
    if missing:
        raise ValueError(f"no file in {raw_dir} has the columns {', '.join(missing)}")

    def column(field: T.StructField) -> Column:
        col = F.col(f"`{field.name}`")
        if field.name in TRIP_COLUMNS:
            to = TRIP_SCHEMA[field.name].dataType
            text_time = isinstance(to, T.TimestampNTZType) and isinstance(field.dataType, T.StringType)
            col = read_time_text(col) if text_time else col.try_cast(to)
        elif len(types[field.name]) > 1:
            col = col.cast("string")
        return col.alias(field.name)

    parts = [spark.read.schema(schema).parquet(*paths).select(*map(column, schema)) for schema, paths in layouts.values()]
    return union_parts([spark.createDataFrame([], TRIP_SCHEMA), *parts])
