"""Reusable DataFrame operators: ordered dedup, sized broadcast, interval joins, runs."""

from rollcall.operators.first import keep_first
from rollcall.operators.intervals import (
    covered_points,
    covering_values,
    first_cover,
    merge_spans,
    overlapping_pairs,
)
from rollcall.operators.runs import working_day_streaks

__all__ = [
    "covered_points", "covering_values", "first_cover", "keep_first", "merge_spans", "overlapping_pairs",
    "working_day_streaks",
]
