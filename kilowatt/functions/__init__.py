"""Column expressions shared by all jobs; all run inside Spark's generated code."""

from kilowatt.functions.exprs import (
    clip,
    day_order,
    flag,
    gmt_timestamp,
    nan_to_null,
    round_half_up,
    safe_div,
    time_of_day,
    unit_draw,
    util_bin,
)
from kilowatt.functions.histogram import equal_width_histogram

__all__ = [
    "clip",
    "day_order",
    "equal_width_histogram",
    "flag",
    "gmt_timestamp",
    "nan_to_null",
    "round_half_up",
    "safe_div",
    "time_of_day",
    "unit_draw",
    "util_bin",
]
