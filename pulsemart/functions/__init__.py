"""Column-level helpers: calendar buckets, exact rounding, money and guarded arithmetic."""

from pulsemart.functions.columns import (
    count_where,
    exact_mean,
    fixed,
    key_uuid,
    money_from_double,
    money_sum,
    python_round,
    safe_ratio,
    ts_in_dates,
    utc_date,
    year_of,
    yyyymm,
)

__all__ = [
    "count_where",
    "exact_mean",
    "fixed",
    "key_uuid",
    "money_from_double",
    "money_sum",
    "python_round",
    "safe_ratio",
    "ts_in_dates",
    "utc_date",
    "year_of",
    "yyyymm",
]
