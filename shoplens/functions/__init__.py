"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shoplens.functions.rates import pct, ratio, round_half_up, round_scaled_mean
from shoplens.functions.timecols import (
    epoch_micros,
    hour_label,
    longer_than,
    micros_between,
    minutes_between,
    month_start,
    week_start,
)
from shoplens.functions.stats import normal_cdf, normal_two_sided_p

__all__ = [
    "epoch_micros",
    "hour_label",
    "longer_than",
    "micros_between",
    "minutes_between",
    "month_start",
    "normal_cdf",
    "normal_two_sided_p",
    "pct",
    "ratio",
    "round_half_up",
    "round_scaled_mean",
    "week_start",
]
