"""Column expressions shared by the operators: labels, exact means and rounding."""

from emberlens.functions.labels import binary_label, binary_target, display_name, month_label, threshold_label
from emberlens.functions.numeric import (
    exact_mean,
    exact_mean_rounded,
    ratio_rounded,
    safe_corr,
)

__all__ = [
    "binary_label",
    "binary_target",
    "display_name",
    "exact_mean",
    "exact_mean_rounded",
    "month_label",
    "ratio_rounded",
    "safe_corr",
    "threshold_label",
]
