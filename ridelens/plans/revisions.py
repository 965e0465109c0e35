"""Republished deliveries: what changed against the stored ones, and bringing these up to date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.versions import version_difference
from ridelens.plans.incremental import delivery_states, record_states
from ridelens.schema import TRIP_SCHEMA
from ridelens.sources.files import deliveries
from ridelens.sources.trips import DEFAULT_MONTH_PATTERN, scan_months

JOB = "revision"


def delivery_difference(spark: SparkSession, stored_dir: str, revised_dir: str, pattern: str = DEFAULT_MONTH_PATTERN) -> DataFrame:
    """Rows of republished months whose number of copies differs from the stored files; see ``version_difference``.

    Months that were not published again are not compared.
    """
    months = sorted(deliveries(spark, revised_dir, pattern))
    revised = scan_months(spark, revised_dir, months, pattern, schema=TRIP_SCHEMA)
    held = [m for m in months if m in deliveries(spark, stored_dir, pattern)]
    if held:
        stored = scan_months(spark, stored_dir, held, pattern, schema=TRIP_SCHEMA)
    else:
        stored = spark.createDataFrame([], TRIP_SCHEMA)
    return version_difference(stored, revised)


def apply_revision(
    spark: SparkSession, stored_dir: str, revised_dir: str, journal_dir: str, pattern: str = DEFAULT_MONTH_PATTERN
) -> DataFrame:
    """Replace the stored files of exactly the months that differ; returns the rows that differed.

    ``file_month`` names the delivery that a row belongs to.  The difference is written to ``journal_dir`` before any file is
    touched.  After a stop, the same call replaces the months still open and returns the same rows; once a revision
    is through, the next call compares anew.
    """
    ledger, listing = os.path.join(journal_dir, "ledger"), os.path.join(journal_dir, "difference")
    states = delivery_states(spark, ledger, JOB)
    todo = sorted(m for m, status in states.items() if status == "compared")
    if not todo:
        difference = delivery_difference(spark, stored_dir, revised_dir, pattern)
        difference.write.mode("overwrite").parquet(listing)
        todo = sorted(r[0] for r in spark.read.parquet(listing).select("file_month").distinct().collect())
        record_states(spark, ledger, JOB, todo, "compared")
    for month in todo:
        revised = scan_months(spark, revised_dir, [month], pattern, schema=TRIP_SCHEMA)
        revised.write.mode("overwrite").parquet(os.path.join(stored_dir, pattern.format(month=month)))
        record_states(spark, ledger, JOB, [month], "replaced")
    return spark.read.parquet(listing)
