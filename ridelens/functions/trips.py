"""Trip-level column expressions: validity, revenue and calendar keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and filters on raw columns reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.schema import DEFAULT_RULES, CleaningRules

# A time text is accepted only in one of these two shapes.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
# Characters removed from both ends of a base number.
WHITESPACE = " \t\n\r\f\u000b"


def distance_ok(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """``min < trip_miles < max``; NULL yields NULL and NaN fails (NaN sorts above all)."""
    miles = F.col("trip_miles")
    return (miles > F.lit(rules.min_miles)) & (miles < F.lit(rules.max_miles))


def fare_ok(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """``base_passenger_fare > min``; NULL yields NULL and a NaN fare passes."""
    return F.col("base_passenger_fare") > F.lit(rules.min_fare)


def valid_filter(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Predicate for ``filter``: written on the raw columns so Parquet can push it down."""
    return distance_ok(rules) & fare_ok(rules)


def is_valid(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Two-valued validity flag (NULL counts as invalid), for counting and splitting."""
    return F.coalesce(valid_filter(rules), F.lit(False))


def reject_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Why a row is invalid: ``distance`` first, then ``fare``; NULL for a valid row."""
    return (
        F.when(~F.coalesce(distance_ok(rules), F.lit(False)), F.lit("distance"))
        .when(~F.coalesce(fare_ok(rules), F.lit(False)), F.lit("fare"))
        .otherwise(F.lit(None).cast("string"))
    )


def total_revenue(columns: list[str] | None = None, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Sum of the revenue terms, each NULL taken as 0, added left to right.

    ``columns`` lists the columns the frame has; a term missing from it counts as 0.
    """
    terms = [
        F.coalesce(F.col(name), F.lit(0.0)) if columns is None or name in columns else F.lit(0.0)
        for name in rules.revenue_terms
    ]
    return reduce(lambda acc, term: acc + term, terms)


def parse_time_text(text: Column) -> Column:
    """Wall-clock timestamp of ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``.

    Anything else, including impossible calendar times, becomes NULL instead of
    failing the job.
    """
    shaped = text.rlike(TIME_TEXT_PATTERN)
    return F.when(shaped, F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def read_time_text(text: Column) -> Column:
    """Wall-clock timestamp of any readable text that begins with a date; a date alone is midnight.

    Fractions of a second are kept to the microsecond.  Unreadable texts become NULL.
    """
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), text.try_cast("timestamp_ntz"))


def pickup_timestamp(data_type: T.DataType) -> Column:
    """``pickup_datetime`` as a zone-less timestamp, whatever type it was delivered as."""
    col = F.col("pickup_datetime")
    if isinstance(data_type, T.TimestampNTZType):
        return col
    if isinstance(data_type, T.StringType):
        return read_time_text(col)
    return col.try_cast("timestamp_ntz")


def pickup_date(ts: Column | None = None) -> Column:
    """Calendar date of the wall-clock pickup time."""
    ts = F.col("pickup_datetime") if ts is None else ts
    return ts.cast("date")


def pickup_month(ts: Column | None = None) -> Column:
    """``yyyy-MM`` of the pickup, formatted from the date so no zone shift applies."""
    return F.date_format(pickup_date(ts), "yyyy-MM")


def pickup_hour(ts: Column | None = None) -> Column:
    """Hour of day 0..23 of the wall-clock pickup time."""
    ts = F.col("pickup_datetime") if ts is None else ts
    return F.hour(ts)


def base_key(col: str = "dispatching_base_num") -> Column:
    """Base number with surrounding white space removed and letters upper-cased."""
    return F.upper(F.trim(F.col(col), F.lit(WHITESPACE)))
