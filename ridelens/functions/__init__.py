"""Column expressions shared by every job."""

from ridelens.functions.sums import (
    SumSpec,
    final_avg,
    final_sum,
    merge_partials,
    partial_sums,
)
from ridelens.functions.trips import (
    base_key,
    distance_ok,
    fare_ok,
    is_valid,
    parse_time_text,
    pickup_date,
    pickup_hour,
    pickup_month,
    pickup_timestamp,
    read_time_text,
    reject_reason,
    total_revenue,
    valid_filter,
)

__all__ = [
    "SumSpec",
    "base_key",
    "distance_ok",
    "fare_ok",
    "final_avg",
    "final_sum",
    "is_valid",
    "merge_partials",
    "parse_time_text",
    "partial_sums",
    "pickup_date",
    "pickup_hour",
    "pickup_month",
    "pickup_timestamp",
    "read_time_text",
    "reject_reason",
    "total_revenue",
    "valid_filter",
]
