"""Whole jobs over a folder of tables.

Each query function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one ``<name>.parquet`` per table (``trips``, ``legacy_trips``, ``zones``,
``bases``), and returns a lazy DataFrame.  Next to a query, a ``*_SQL``
constant states the same result in plain SQL over views of those tables; the
test suite runs it in DuckDB and compares.
"""
