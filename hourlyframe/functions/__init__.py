"""Column expressions shared by the operators."""

from hourlyframe.functions.columns import (
    day_of,
    day_start,
    epoch_millis,
    exact_total,
    missing_as_null,
    month_start,
    parse_local_time,
    round_stat,
)

__all__ = [
    "day_of",
    "day_start",
    "epoch_millis",
    "exact_total",
    "missing_as_null",
    "month_start",
    "parse_local_time",
    "round_stat",
]
