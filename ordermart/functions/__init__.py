"""Scalar column expressions shared by the operators; all are built-in Spark functions."""

from ordermart.functions.money import exact_sum, rounded_mean, rounded_sum
from ordermart.functions.parsing import (
    month_start,
    parse_integer,
    parse_mdy_date,
    parse_number,
    trim_spaces,
)

__all__ = [
    "exact_sum",
    "month_start",
    "parse_integer",
    "parse_mdy_date",
    "parse_number",
    "rounded_mean",
    "rounded_sum",
    "trim_spaces",
]
