"""Spark-native analytics for ride-hail trip records.

The library turns monthly deliveries of for-hire-vehicle trip records into
validated trips, calendar and zone metrics, data-quality reports, streaming
tables and trained models.  Every public function is a lazy
``DataFrame -> DataFrame`` transform or a job that takes a ``SparkSession``
and paths; the caller owns the session and its configuration.

Layout:

* ``ridelens.functions``  column expressions shared by every job
  (validity, revenue, calendar keys, mergeable sums, time-text parsing).
* ``ridelens.sources``    readers: monthly trip files, both delivery layouts,
  lookups, stored CSV aggregates and the Parquet file catalog.
* ``ridelens.sinks``      writers: partitioned Parquet, CSV, JSON summary.
* ``ridelens.operators``  relational building blocks (cleaning, metrics,
  calendar series, zone and company breakdowns, quality checks, sketches,
  graph ranking, models).
* ``ridelens.plans``      whole jobs over a folder of tables, each a function
  of ``(spark, tables_dir)``, plus the ETL, report and incremental loads.
* ``ridelens.streaming``  Structured Streaming ingest, windows, dedup and
  continuously maintained metrics.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
