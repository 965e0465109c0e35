"""Joining small reference tables (zones, bases) onto aggregated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.trips import WHITESPACE

def lookup(table: DataFrame) -> DataFrame:
    """A reference table prepared for joining onto aggregated trips.

    No broadcast hint is given and no action is run: Spark's planner
    broadcasts the table when its estimated size is below
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle
    join, and adaptive execution re-checks the choice with measured sizes.
    The lookups here (zones, bases) are a few kilobytes, so they are
    broadcast; a lookup that grew past the threshold would fall back to the
    shuffle join instead of overflowing executor memory.
    """
    return table


def zone_attributes(zones: DataFrame, prefix: str, attrs: dict[str, F.Column] | None = None) -> DataFrame:
    """Zone id and selected attributes, renamed with ``prefix``, ready to join.

    Default attributes: borough, trimmed zone name, service zone, and whether
    the zone is an airport (service zone ``Airports`` or ``EWR``).
    """
    attrs = attrs or {
        "borough": F.col("borough"),
        "zone_name": F.trim(F.col("zone_name"), F.lit(WHITESPACE)),
        "service_zone": F.col("service_zone"),
        "is_airport": F.coalesce(F.col("service_zone").isin("Airports", "EWR"), F.lit(False)),
    }
    cols = [F.col("location_id").cast("int").alias(f"{prefix}location_id")]
    cols += [expr.alias(f"{prefix}{name}") for name, expr in attrs.items()]
    return lookup(zones.select(cols))


def join_zone(df: DataFrame, zones: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Left-join zone attributes on ``id_col``; trips whose zone is unknown keep NULLs."""
    z = zone_attributes(zones, prefix)
    return df.join(z, df[id_col] == z[f"{prefix}location_id"], "left").drop(f"{prefix}location_id")
