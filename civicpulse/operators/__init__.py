"""Reusable DataFrame steps: filters, counts and orderings.

Each step returns a lazy DataFrame, so Catalyst sees the whole plan: filters
reach the scans, unused columns are pruned, and counts use the partial and
final hash aggregate pair that absorbs hot keys before the shuffle.
"""

from civicpulse.operators.filters import (
    not_null,
    status_prefix,
    in_day_range,
    equals,
    at_least,
    feeds_in,
)
from civicpulse.operators.aggregates import count_column, count_rows, merge_counts
from civicpulse.operators.ordering import order_by, top_k, sort_key

__all__ = [
    "not_null", "status_prefix", "in_day_range", "equals", "at_least", "feeds_in",
    "count_column", "count_rows", "merge_counts", "order_by", "top_k", "sort_key",
]
