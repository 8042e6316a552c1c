"""Parsing raw feed text and formatting days and labels."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicpulse.functions import (
    blank_to_null,
    day_label,
    epoch_ms,
    flip_day_text,
    is_blank,
    label_concat,
    parse_day,
    parse_day_argument,
    parse_ssa,
    plate_form,
    type_form,
)

DAY = dt.date(2018, 11, 6)

# Raw day texts made up for the test, including deliberately broken ones.
DAY_CASES = [
    ("2018-11-06", DAY),
    ("2018-11-06T23:59:59.000", DAY),
    ("2018-11-06T23:59:59", DAY),
    ("2018-11-06T23:59", DAY),
    ("11/06/2018", DAY),
    ("11/6/2018", DAY),
    ("1/2/2018", dt.date(2018, 1, 2)),
    ("", None),
    (" ", None),
    ("junk", None),
    ("N/A", None),
    ("02/30/2018", None),
    ("2018-13-01", None),
    ("0000-00-00", None),
    ("11/06/2018 01:00:00 PM", None),
    (" 2018-11-06", None),
    ("2018-11-06 ", None),
    ("2018-11-06T25:00:00", None),
    ("2018-11-06X", None),
    ("2018/11/06", None),
    ("111/06/2018", None),
    ("0000-01-01", None),
    ("1/1/0000", None),
    ("0001-01-01", dt.date(1, 1, 1)),
    (None, None),
]


def test_parse_day(spark):
    df = spark.createDataFrame([(t,) for t, _ in DAY_CASES], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [d for _, d in DAY_CASES]


# Raw SSA texts made up for the test, including deliberately broken ones.
SSA_CASES = [
    ("01", 1), (" 2 ", 2), ("33", 33), ("028", 28), ("0", 0), ("\t7 ", 7),
    ("x", None), ("3.0", None), ("1e1", None), ("SSA 4", None), ("-", None), ("N/A", None),
    ("", None), (" ", None), ("-3", None), ("+3", None), ("99999999999", None), (None, None),
]


def test_parse_ssa(spark):
    df = spark.createDataFrame([(t,) for t, _ in SSA_CASES], "t string")
    got = [r[0] for r in df.select(parse_ssa("t")).collect()]
    assert got == [v for _, v in SSA_CASES]


def test_blank_handling(spark):
    # Made-up texts: empty, blank, digit-only and null.
    df = spark.createDataFrame([("",), (" ",), ("007",), (None,), (" ",)], "t string")
    rows = df.select(blank_to_null("t"), is_blank("t")).collect()
    assert [r[0] for r in rows] == [None, " ", "007", None, " "]
    assert [r[1] for r in rows] == [True, True, False, True, True]


def test_epoch_ms_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.createDataFrame([(DAY,), (dt.date(9999, 12, 31),)], "d date").select(epoch_ms("d")).collect()
            assert got[0][0] == 1541462400000
            assert got[1][0] == 253402214400000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_day_labels(spark):
    df = spark.createDataFrame([(DAY, "06-11-2018", 3), (None, None, None)], "d date, t string, s int")
    rows = df.select(day_label("d"), flip_day_text("t"), label_concat("SSA ", "s")).collect()
    assert tuple(rows[0]) == ("06-11-2018", "2018-11-06", "SSA 3")
    assert tuple(rows[1]) == (None, None, None)


def test_variant_forms(spark):
    # Plate and type texts made up for the test, written in several ways.
    df = spark.createDataFrame(
        [(" ab123 ", "Pot Hole  in Street "), ("AB123", "pot hole in street"), (" ", "\t")],
        "p string, t string",
    )
    rows = df.select(plate_form("p"), type_form("t")).collect()
    assert [tuple(r) for r in rows] == [("AB123", "POT HOLE IN STREET"), ("AB123", "POT HOLE IN STREET"), ("", "")]


def test_day_arguments():
    assert parse_day_argument(None) is None
    assert parse_day_argument("  ") is None
    assert parse_day_argument("2018-11-01") == dt.date(2018, 11, 1)
    for bad in ("11/01/2018", "2018-02-30", "20181101", "2018-1-1"):
        with pytest.raises(ValueError):
            parse_day_argument(bad)


def test_parsing_stays_in_built_in_functions(spark):
    df = spark.createDataFrame([("2018-11-06", "1")], "d string, s string")
    plan = df.select(parse_day("d"), parse_ssa("s"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def python_day(text):
    """The day rules read independently in plain Python."""
    if text is None:
        return None
    iso = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(T.*)?", text, re.ASCII)
    if iso:
        if iso.group(4):
            if not re.fullmatch(r"T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?", iso.group(4), re.ASCII):
                return None
        try:
            return dt.date(int(iso.group(1)), int(iso.group(2)), int(iso.group(3)))
        except ValueError:
            return None
    us = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text, re.ASCII)
    if us:
        try:
            return dt.date(int(us.group(3)), int(us.group(1)), int(us.group(2)))
        except ValueError:
            return None
    return None


def python_ssa(text):
    if text is None:
        return None
    stripped = text.strip()
    if re.fullmatch(r"[0-9]+", stripped, re.ASCII) and int(stripped) < 2**31:
        return int(stripped)
    return None


# Generated near-miss texts: digits, separators, optional times and padding.
day_texts = st.one_of(
    st.from_regex(r"\A[0-9]{1,5}[-/][0-9]{1,3}[-/][0-9]{1,5}(T[0-9]{1,2}:[0-9]{1,2}(:[0-9]{2}(\.[0-9]{1,4})?)?)?\Z"),
    st.from_regex(r"\A ?[0-9]{4}-[01][0-9]-[0-3][0-9](T[0-2][0-9]:[0-6][0-9]:[0-6][0-9]\.[0-9]{3})? ?\Z"),
    st.from_regex(r"\A[01]?[0-9]/[0-3]?[0-9]/(19|20)[0-9]{2}( [0-9]{2}:[0-9]{2})?\Z"),
    st.from_regex(r"\A(0000|000[0-9])-0[0-9]-[0-3][0-9]\Z"),
)
ssa_texts = st.from_regex(r"\A[ \t]{0,2}[-+x]?[0-9]{0,12}(\.0|e1)?[ \t]{0,2}\Z")


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(day_texts, min_size=1, max_size=60), st.lists(ssa_texts, min_size=1, max_size=60))
def test_parsing_matches_a_plain_reading_of_the_rules(spark, days, ssas):
    got_days = [r[0] for r in spark.createDataFrame([(t,) for t in days], "t string").select(parse_day("t")).collect()]
    assert got_days == [python_day(t) for t in days]
    got_ssa = [r[0] for r in spark.createDataFrame([(t,) for t in ssas], "t string").select(parse_ssa("t")).collect()]
    assert got_ssa == [python_ssa(t) for t in ssas]


def test_days_end_with_the_text(spark):
    ends = ["", "\n", "\r\n", "\u0085", "\u2028", " "]
    rows = [(day + end, not end) for day in ("2018-11-06", "2018-11-06T01:00:00", "11/6/2018") for end in ends]
    df = spark.createDataFrame(rows, "raw string, readable boolean")
    assert df.where(parse_day("raw").isNotNull() != df.readable).count() == 0


def test_day_arguments_are_not_trimmed():
    import pytest

    assert parse_day_argument("  ") is None
    for text in (" 2018-11-01", "2018-11-01 ", "2018-11-01\n"):
        with pytest.raises(ValueError):
            parse_day_argument(text)
