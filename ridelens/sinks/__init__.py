"""Writers for cleaned trips and aggregates."""

from ridelens.sinks.files import (
    write_cleaned_partitioned,
    write_csv,
    write_parquet,
    write_summary_json,
)

__all__ = ["write_cleaned_partitioned", "write_csv", "write_parquet", "write_summary_json"]
