"""Row predicates used by the reports and lookups.

They are plain ``Column`` expressions, so Catalyst places them: a test on a
raw column (such as the feed of the stacked table) reaches the Parquet scan
as a pushed filter, a test on a literal feed name drops whole union
branches, and tests on parsed columns run in the scan's code-generated stage
before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(*cols: Column | str) -> Column:
    """True when every given column is non-null."""
    out = F.lit(True)
    for c in cols:
        out = out & _col(c).isNotNull()
    return out


def status_prefix(c: Column | str, prefix: str) -> Column:
    """Case-sensitive prefix test; null text fails."""
    return _col(c).startswith(prefix)


def in_day_range(c: Column | str, start: _dt.date, end: _dt.date) -> Column:
    """Day between ``start`` and ``end``, both included; a null day fails."""
    return _col(c).between(F.lit(start), F.lit(end))


def equals(c: Column | str, value) -> Column:
    """Exact match with a literal; text must match in every character."""
    return _col(c) == F.lit(value)


def at_least(c: Column | str, n: int) -> Column:
    """Value at least ``n`` (a HAVING-style test on a count)."""
    return _col(c) >= F.lit(n)


def feeds_in(feeds: Iterable[str], c: Column | str = "feed") -> Column:
    """Row belongs to one of a fixed list of feeds."""
    feeds = list(feeds)
    return _col(c) == F.lit(feeds[0]) if len(feeds) == 1 else _col(c).isin(feeds)
