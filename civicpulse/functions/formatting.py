"""Formatting days, labels and variant forms for reports, exports and charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.parsing import WHITE_SPACE

MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_text(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text (null stays null)."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def day_label(c: Column | str) -> Column:
    """A date as ``dd-MM-yyyy`` text, the day format of the chart labels."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def flip_day_text(c: Column | str) -> Column:
    """Turns ``dd-MM-yyyy`` text into ``yyyy-MM-dd`` and back, without validation."""
    return F.array_join(F.reverse(F.split(_col(c), "-")), "-")


def epoch_ms(c: Column | str) -> Column:
    """Milliseconds from the epoch to the UTC midnight that starts a date.

    Independent of the session time zone; the day number is widened to
    ``bigint`` before multiplying so late days cannot overflow.
    """
    return F.unix_date(_col(c)).cast("long") * F.lit(MILLIS_PER_DAY)


def label_concat(prefix: str, c: Column | str) -> Column:
    """``prefix`` followed by the value as text, e.g. ``SSA 3``."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def ssa_label(c: Column | str) -> Column:
    """An SSA code as decimal text without leading zeros."""
    return _col(c).cast("string")


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def plate_form(c: Column | str) -> Column:
    """A plate's comparison form: surrounding white space removed, Unicode upper case."""
    return F.upper(_strip(_col(c)))


def text_form(c: Column | str) -> Column:
    """The comparison form of texts that people type, such as addresses and request types.

    Surrounding white space removed, each inner run of white space (the
    no-break space included) made one ordinary space, Unicode upper case.
    """
    return F.upper(_strip(F.regexp_replace(_col(c), rf"{WHITE_SPACE}+", " ")))


def type_form(c: Column | str) -> Column:
    """A request type's comparison form."""
    return text_form(c)
