"""Differences of wall-clock times, the same in every session time zone.

Subtracting zone-less times gives an interval that knows no daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one zone-less time to another."""
    return (end - start).cast("interval second").cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-less time to another."""
    return ((end - start).cast("interval second").cast("decimal(18,6)") * F.lit(1_000_000)).cast("bigint")


def plus_micros(start: Column, micros: Column) -> Column:
    """The zone-less time so many microseconds after another."""
    return start + F.make_dt_interval(secs=(micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))
