"""Keys for rows that have none, and the difference between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources.trips import union_parts


def row_key(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 of the values of ``columns`` (default: all), in hex.

    Two rows have the same key exactly when all their values are equal, with NULL equal to NULL, NaN to
    NaN and 0.0 to -0.0.  Every value is written with its length, NULL as a dash, so no two rows read
    alike.  The key depends on nothing but the values.
    """

    def text(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        elif isinstance(field.dataType, T.TimestampType):
            value = F.unix_micros(value)
        elif isinstance(field.dataType, T.BinaryType):
            value = F.hex(value)
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = F.to_json(F.struct(value))
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    fields = [df.schema[c] for c in columns or df.columns]
    return F.sha2(F.concat(*map(text, fields)).cast("binary"), 256)


def with_row_keys(df: DataFrame, key: str = "trip_id", number: str = "copy_no", batch: int = 1 << 16) -> DataFrame:
    """All rows with a :func:`row_key` and the numbers 1, 2, 3 and so on for the rows that share one.

    Copies are equal in every column, so they are counted and then written out again with their numbers:
    a row repeated a billion times is one row in the exchange.  Rows with more than ``batch`` copies are dealt out in runs of
    ``batch`` numbers, so that no task writes them all.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    keyed = counted.withColumn(key, row_key(df))
    last = F.least(F.col("__copies"), F.col("__first") + F.lit(batch - 1))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = keyed.where(F.col("__copies") <= batch).withColumn("__first", F.lit(1).cast("long"))
    many = (
        keyed.where(F.col("__copies") > batch)
        .withColumn("__first", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"), F.lit(batch).cast("long"))))
        .repartition(partitions, key, "__first")
    )
    numbered = few.unionByName(many).withColumn(number, F.explode(F.sequence(F.col("__first"), last)))
    return numbered.select(*df.columns, key, number)


def version_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row whose number of copies differs between two versions of a table.

    Adds ``old_copies``, ``new_copies`` and ``change`` (``added``, ``removed`` or ``recounted``).  Rows are equal when every
    column is, NULL and NaN included; a column that one version lacks is NULL there.  Both versions are
    counted in one aggregation, which combines copies before the exchange, so there is no join.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = union_parts(
        [
            old.withColumns({"old_copies": one, "new_copies": none}),
            new.withColumns({"old_copies": none, "new_copies": one}),
        ]
    )
    columns = [c for c in both.columns if c not in ("old_copies", "new_copies")]
    counts = both.groupBy(*columns).agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
    change = F.when(F.col("new_copies") == 0, "removed").when(F.col("old_copies") == 0, "added").otherwise("recounted")
    return counts.where("old_copies <> new_copies").withColumn("change", change)
