"""Validation, derived columns, quarantine and de-duplication of trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.trips import (
    is_valid,
    pickup_date,
    pickup_hour,
    pickup_month,
    pickup_timestamp,
    reject_reason,
    total_revenue,
    valid_filter,
)
from ridelens.schema import DEFAULT_RULES, DERIVED_COLUMNS, CleaningRules


def with_trip_columns(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Append ``total_revenue``, ``pickup_month``, ``pickup_date`` and ``pickup_hour``.

    ``pickup_datetime`` is coerced to a zone-less timestamp in place; rows are
    neither filtered nor reordered.  Running it on an already derived frame
    recomputes the same four columns.
    """
    ts = pickup_timestamp(df.schema["pickup_datetime"].dataType)
    staged = df.select(
        [ts.alias(c) if c == "pickup_datetime" else F.col(c) for c in df.columns if c not in DERIVED_COLUMNS]
    )
    return staged.withColumns(
        {
            "total_revenue": total_revenue(staged.columns, rules),
            "pickup_month": pickup_month(),
            "pickup_date": pickup_date(),
            "pickup_hour": pickup_hour(),
        }
    )


def clean_trips(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Valid trips with every input column, then the four derived columns.

    The validity predicate is applied to the uncast raw columns first, so it
    is pushed into the Parquet scan; duplicates, NULL pickups and negative
    fees are kept.
    """
    return with_trip_columns(df.filter(valid_filter(rules)), rules)


def quarantine_trips(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every row that is not a valid trip, with all its columns and ``reject_reason``.

    Together with :func:`clean_trips` it accounts for every input row once.
    """
    return df.filter(~is_valid(rules)).withColumn("reject_reason", reject_reason(rules))


def dedup_trips(df: DataFrame) -> DataFrame:
    """Distinct rows, comparing every column with NULL equal to NULL and NaN equal to NaN.

    One shuffle on the full row; map-side partial aggregation collapses copies
    before they are sent, so heavily repeated rows do not pile onto one task.
    """
    return df.dropDuplicates()
