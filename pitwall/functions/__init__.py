"""Column expressions and distributed order statistics used by the operators."""

from pitwall.functions.durations import DURATION_PATTERN, duration_interval, duration_seconds, interval_seconds
from pitwall.functions.numeric import (
    COMPARE_DECIMALS,
    best_label,
    integral,
    lenient_number,
    round6,
    snapped,
)
from pitwall.functions.order_stats import count_below, exact_quantile, rank_by

__all__ = [
    "COMPARE_DECIMALS",
    "DURATION_PATTERN",
    "best_label",
    "count_below",
    "duration_interval",
    "duration_seconds",
    "exact_quantile",
    "integral",
    "interval_seconds",
    "lenient_number",
    "rank_by",
    "round6",
    "snapped",
]
