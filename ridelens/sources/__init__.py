"""Readers for trip deliveries, lookups, stored aggregates and file catalogs."""

from ridelens.sources.aggregates import read_hourly_csv, read_monthly_csv
from ridelens.sources.catalog import column_catalog, file_catalog, unreadable_files
from ridelens.sources.trips import (
    harmonize_layout,
    read_legacy_trips,
    read_table,
    read_trips,
    scan_months,
    union_parts,
)

__all__ = [
    "column_catalog",
    "file_catalog",
    "harmonize_layout",
    "read_hourly_csv",
    "read_legacy_trips",
    "read_monthly_csv",
    "read_table",
    "read_trips",
    "scan_months",
    "union_parts",
    "unreadable_files",
]
