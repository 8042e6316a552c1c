"""Lookups over the reports, fresh or stored.

Each lookup takes a report DataFrame and keeps its columns.  Arguments are
checked in Python while the plan is built: an absent argument (``None``,
empty or white-space-only text) picks another branch, arguments override
each other and are never combined, and an unreadable day raises
``ValueError``.  Filters are literals, so they reach the Parquet scan of a
stored report; top-k lookups are planned as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicpulse.functions.parsing import parse_day_argument
from civicpulse.operators.filters import at_least, equals, in_day_range
from civicpulse.operators.ordering import order_by, top_k
from civicpulse.plans.reports import COMPLETED_DAY, PLATES, SSA_DAY
from civicpulse.schema import DEFAULT_RANGE_END, DEFAULT_RANGE_START

DEFAULT_TOP = 5


def _is_absent(text) -> bool:
    return text is None or (isinstance(text, str) and not text.strip())


# -- completion timeline ----------------------------------------------------

def completed_in_range(completed: DataFrame, start, end) -> DataFrame:
    """Completed-per-day rows with ``start <= completed_date <= end``; newest first.

    The null-day row never matches; a start after the end gives no rows.
    """
    lo = parse_day_argument(start, "start")
    hi = parse_day_argument(end, "end")
    if lo is None or hi is None:
        raise ValueError("a day range needs both start and end")
    return order_by(completed.where(in_day_range("completed_date", lo, hi)), COMPLETED_DAY.order)


def completed_default_range(completed: DataFrame) -> DataFrame:
    """Completed-per-day rows of the service's default range, 2011-01-01 to 2018-11-06."""
    return completed_in_range(completed, DEFAULT_RANGE_START, DEFAULT_RANGE_END)


def completed_lookup(completed: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Entry point of the completion timeline.

    Neither day given: the default range.  Both given: that range.  Exactly
    one given, or a day that is not ``yyyy-MM-dd``: ``ValueError``.
    """
    if _is_absent(start) and _is_absent(end):
        return completed_default_range(completed)
    if _is_absent(start) or _is_absent(end):
        raise ValueError("give both start and end, or neither")
    return completed_in_range(completed, start, end)


# -- request types of a day -------------------------------------------------

def types_on_day(type_day: DataFrame, day) -> DataFrame:
    """Every type created on ``day`` with its count, largest first, no limit."""
    d = parse_day_argument(day, "day")
    if d is None:
        raise ValueError("types_on_day needs a day")
    return order_by(type_day.where(equals("created_date", d)),
                    (("total_requests", "desc"), ("request_type", "asc")))


# -- busiest service areas --------------------------------------------------

def top_ssa_overall(ssa_day: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` busiest (day, SSA) pairs in report order; a day or an SSA may repeat."""
    return top_k(ssa_day, SSA_DAY.order, k)


def top_ssa_on_day(ssa_day: DataFrame, day, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` busiest SSAs of one creation day, ties broken by smaller SSA."""
    d = parse_day_argument(day, "day")
    if d is None:
        raise ValueError("top_ssa_on_day needs a day")
    return top_k(ssa_day.where(equals("created_date", d)), (("request_count", "desc"), ("ssa", "asc")), k)


def top_days_for_ssa(ssa_day: DataFrame, ssa: int, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` busiest creation days of one SSA, ties broken by earlier day, null day last."""
    if ssa is None:
        raise ValueError("top_days_for_ssa needs an ssa")
    return top_k(ssa_day.where(equals("ssa", int(ssa))),
                 (("request_count", "desc"), ("created_date", "asc")), k)


def top_ssa_lookup(ssa_day: DataFrame, day: str | None = None, ssa: int | None = None,
                   k: int = DEFAULT_TOP) -> DataFrame:
    """Entry point of the busiest-area lookups.

    An SSA (0 included) overrides the day; otherwise a day gives that day's
    top SSAs; neither gives the overall top pairs.  A day that is not
    ``yyyy-MM-dd`` raises ``ValueError`` even when an SSA is given.
    """
    d = parse_day_argument(day, "day")
    if ssa is not None and not (isinstance(ssa, str) and not ssa.strip()):
        return top_days_for_ssa(ssa_day, int(ssa), k)
    if d is not None:
        return top_ssa_on_day(ssa_day, d, k)
    return top_ssa_overall(ssa_day, k)


# -- plates -----------------------------------------------------------------

def plates_min_complaints(plates: DataFrame, min_complaints: int) -> DataFrame:
    """Plates with at least ``min_complaints`` complaints, largest first, no limit."""
    return order_by(plates.where(at_least("complaints", int(min_complaints))), PLATES.order)


def plate_lookup(plates: DataFrame, plate: str) -> DataFrame:
    """The row of one exact plate text (case and white space must match); 0 or 1 row."""
    return plates.where(equals("license_plate", plate))


def plates_lookup(plates: DataFrame, plate: str | None = None, min_complaints: int | None = None) -> DataFrame:
    """Entry point of the plate lookups: an exact plate overrides the threshold.

    A white-space-only plate counts as absent; neither argument raises
    ``ValueError``.
    """
    if not _is_absent(plate):
        return plate_lookup(plates, plate)
    if min_complaints is not None:
        return plates_min_complaints(plates, min_complaints)
    raise ValueError("give a plate or a minimum number of complaints")
