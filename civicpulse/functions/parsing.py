"""Parsing raw feed text into typed values.

All parsing stays in built-in Spark expressions (regular expressions and
``try_`` casts), so it runs inside whole-stage code generation and never
raises under ANSI mode: text that does not follow a rule becomes null.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it: ASCII blanks, every space separator
# (the no-break space included), line and paragraph separators, NEL and the
# information separators U+001C to U+001F.
WHITE_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"

# Accepted day texts.  ISO days may carry a time after a "T"; US days have a
# one- or two-digit month and day.  A US day followed by a time is rejected,
# and so is year 0000, which no calendar day has.  "\z" ends the whole text,
# where "$" would let a final line break pass.
ISO_DAY_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"
US_DAY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

SSA_PATTERN = rf"^{WHITE_SPACE}*([0-9]+){WHITE_SPACE}*$"
BLANK_PATTERN = rf"^{WHITE_SPACE}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null; everything else, white space included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def parse_day(c: Column | str) -> Column:
    """The calendar day a raw date text names, or null.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd`` followed by ``T`` and a time, and
    ``M/d/yyyy``; the day must exist (``02/30/2018`` and ``2018-13-01`` give
    null).  The whole text must match, so padded or suffixed text gives null.
    """
    c = _col(c)
    # The pattern has already fixed the shape yyyy-MM-dd, so a cast of the
    # first ten characters only has to reject days that do not exist.
    iso = F.when(c.rlike(ISO_DAY_PATTERN), F.substring(c, 1, 10).try_cast("date"))
    us = F.when(c.rlike(US_DAY_PATTERN), F.try_to_date(c, "M/d/yyyy"))
    return F.coalesce(iso, us)


def parse_ssa(c: Column | str) -> Column:
    """The service-area integer of a raw SSA text, or null.

    The text, without surrounding white space, must be only decimal digits;
    leading zeros are allowed.  ``3.0``, ``1e1``, ``SSA 4`` and values beyond
    the integer range give null.
    """
    c = _col(c)
    digits = F.regexp_extract(c, SSA_PATTERN, 1)
    return F.when(c.rlike(SSA_PATTERN), digits.try_cast("int"))


_DAY_ARGUMENT = re.compile(r"\d{4}-\d{2}-\d{2}", re.ASCII)


def parse_day_argument(text: str | None, name: str = "day") -> _dt.date | None:
    """Reads a lookup's day argument.

    ``None``, empty and white-space-only text mean "absent" and give ``None``.
    Anything else must be a real ``yyyy-MM-dd`` day without padding, else ``ValueError``.
    """
    if text is None or not str(text).strip():
        return None
    if isinstance(text, _dt.date):
        return text
    value = str(text)
    if not _DAY_ARGUMENT.fullmatch(value):
        raise ValueError(f"{name} must be a yyyy-MM-dd day, got {text!r}")
    try:
        return _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a calendar day: {text!r}") from exc
