"""Column expressions for hour labels, months and exact volume sums."""

from meterflow.functions.hours import (
    EXACT_TYPE,
    beyond_exact,
    exact,
    exact_mean,
    exact_sum,
    floor_hour_label,
    hour_label,
    hour_labels_between,
    is_finite,
    month_end_label,
    month_of,
    month_start_label,
    next_month_start,
    parse_hour_label,
    utc,
)

__all__ = [
    "EXACT_TYPE",
    "beyond_exact",
    "exact",
    "exact_mean",
    "exact_sum",
    "floor_hour_label",
    "hour_label",
    "hour_labels_between",
    "is_finite",
    "month_end_label",
    "month_of",
    "month_start_label",
    "next_month_start",
    "parse_hour_label",
    "utc",
]
