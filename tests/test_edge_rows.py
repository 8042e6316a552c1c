"""Reports and lookups on 21 hand-made rows that exercise every counting rule.

The rows are made up for the test.  They cover repeated request numbers, a
null request number, null days and types, lower-case statuses, statuses that
start with "Compl" without being "Completed", plates that differ only in
case, digit-only plates, an SSA in a feed outside the SSA list, and an SSA
group whose rows all lack a request number.  Expected rows are in order.
"""

from __future__ import annotations

import pytest

from civicpulse.plans import lookups, rankings, reports
from civicpulse.schema import RAW_REQUEST_SCHEMA
from civicpulse.sources.feeds import to_request_rows

# feed, request_number, request_type, status, creation_date, completion_date, ssa, license_plate
EDGE_ROWS = [
    ("abandoned-vehicles", "N01", "Vehicle", "Completed", "2018-11-01T00:00:00", "2018-11-06T23:59:59", "1", "AB123"),
    ("abandoned-vehicles", "N01", "Vehicle", "Completed - Dup", "2018-11-01T09:30:00", "2018-11-06", "1", "AB123"),
    ("abandoned-vehicles", None, "Vehicle", "Completed", "2018-11-01", "2018-11-06", "7", "AB123"),
    ("abandoned-vehicles", "N04", "Vehicle", "Open", "2018-11-02", None, "1", "ab123"),
    ("abandoned-vehicles", "N05", "Vehicle", "Open - Dup", "2018-11-02", "2018-11-03", None, "007"),
    ("abandoned-vehicles", "N06", "Vehicle", "Open", "2018-11-02", None, None, None),
    ("garbage-carts", "N07", "Cart", "Completed", "2018-11-01", "2018-11-07", "2", None),
    ("garbage-carts", "N08", "Cart", "Completed", "2018-11-01", None, "2", None),
    ("graffiti-removal", "N09", "Graffiti", "completed", "2018-11-01", "2018-11-03", "1", None),
    ("graffiti-removal", "N10", "Graffiti", None, "2018-11-01", None, "3", None),
    ("graffiti-removal", "N11", "Graffiti", "Open", "2018-11-01", None, "10", None),
    ("pot-holes-reported", "N12", "Pothole", "Open", "2018-11-01", None, "4", None),
    ("pot-holes-reported", "N13", "Pot Hole", "Open", "2018-11-01", None, "5", None),
    ("pot-holes-reported", "N14", "Pothole", "Open", None, None, "1", None),
    ("alley-lights-out", "N15", "Alley Light", "Completed", "2010-12-30", "2010-12-31", None, None),
    ("rodent-baiting", "N16", "Rodent", "Completed", "2010-12-30", "2011-01-01", None, None),
    ("sanitation-code", "N17", "Sanitation", "Complaint Filed", "2018-11-02", "2018-11-03", None, None),
    ("street-lights-all-out", "N18", "Street Light", "Open", "2018-11-02", None, None, None),
    ("street-lights-one-out", "N19", "Street Light", "Open", "2018-11-02", None, None, None),
    ("tree-debris", "N20", None, "Open", "2018-11-02", None, None, None),
    ("tree-trims", "N21", "Tree Trim", "Open", "2018-11-01", None, "9", "ZZ999"),
]


def parse(text: str) -> list[tuple]:
    out = []
    for row in text.split(";"):
        out.append(tuple(None if v.strip() == "null" else v.strip() for v in row.split(",")))
    return out


def as_text(df) -> list[tuple]:
    return [tuple(None if v is None else str(v) for v in r) for r in df.collect()]


@pytest.fixture(scope="module")
def rows(spark):
    return to_request_rows(spark.createDataFrame(EDGE_ROWS, RAW_REQUEST_SCHEMA))


@pytest.fixture(scope="module")
def q1(rows):
    return reports.report_counts(rows, reports.TYPE_DAY)


@pytest.fixture(scope="module")
def q2(rows):
    return reports.report_counts(rows, reports.COMPLETED_DAY)


@pytest.fixture(scope="module")
def q3(rows):
    return reports.report_counts(rows, reports.PLATES)


@pytest.fixture(scope="module")
def q4(rows):
    return reports.report_counts(rows, reports.SSA_DAY)


def test_requests_per_type_day(rows):
    assert as_text(reports.requests_per_type_day(rows)) == parse(
        "2018-11-01,Graffiti,3; 2018-11-02,Vehicle,3; 2018-11-01,Cart,2; 2018-11-01,Vehicle,2; "
        "2018-11-02,Street Light,2; 2010-12-30,Alley Light,1; 2010-12-30,Rodent,1; 2018-11-01,Pot Hole,1; "
        "2018-11-01,Pothole,1; 2018-11-01,Tree Trim,1; 2018-11-02,Sanitation,1; 2018-11-02,null,1; null,Pothole,1")


def test_completed_per_day(rows):
    assert as_text(reports.completed_per_day(rows)) == parse(
        "2018-11-07,1; 2018-11-06,2; 2018-11-03,1; 2011-01-01,1; 2010-12-31,1; null,1")


def test_complaints_per_plate(rows):
    assert as_text(reports.complaints_per_plate(rows)) == parse("AB123,3; 007,1; ab123,1")


def test_requests_per_ssa_day(rows):
    assert as_text(reports.requests_per_ssa_day(rows)) == parse(
        "2018-11-01,1,3; 2018-11-01,2,2; 2018-11-01,3,1; 2018-11-01,4,1; 2018-11-01,5,1; 2018-11-01,10,1; "
        "2018-11-02,1,1; null,1,1; 2018-11-01,7,0")


def test_one_pass_counts_equal_single_reports(rows):
    combined = reports.all_report_counts(rows)
    for d in reports.DEFINITIONS:
        single = sorted(as_text(reports.report_counts(rows, d)), key=str)
        split = sorted(as_text(reports.split_report(combined, d)), key=str)
        assert single == split, d.name


def test_lookups(q1, q2, q3, q4):
    assert as_text(lookups.completed_default_range(q2)) == parse("2018-11-06,2; 2018-11-03,1; 2011-01-01,1")
    assert as_text(lookups.completed_in_range(q2, "2018-11-06", "2018-11-07")) == parse("2018-11-07,1; 2018-11-06,2")
    assert as_text(lookups.types_on_day(q1, "2018-11-02")) == parse(
        "2018-11-02,Vehicle,3; 2018-11-02,Street Light,2; 2018-11-02,Sanitation,1; 2018-11-02,null,1")
    assert as_text(lookups.top_ssa_overall(q4)) == parse(
        "2018-11-01,1,3; 2018-11-01,2,2; 2018-11-01,3,1; 2018-11-01,4,1; 2018-11-01,5,1")
    assert as_text(lookups.top_ssa_on_day(q4, "2018-11-02")) == parse("2018-11-02,1,1")
    assert as_text(lookups.top_days_for_ssa(q4, 1)) == parse("2018-11-01,1,3; 2018-11-02,1,1; null,1,1")
    assert as_text(lookups.plates_min_complaints(q3, 3)) == parse("AB123,3")
    assert as_text(lookups.plate_lookup(q3, "ab123")) == parse("ab123,1")


def test_arguments_override_and_are_never_combined(q2, q3, q4):
    assert as_text(lookups.top_ssa_lookup(q4, day="2018-11-02", ssa=1)) == as_text(lookups.top_days_for_ssa(q4, 1))
    assert as_text(lookups.plates_lookup(q3, plate="ab123", min_complaints=3)) == parse("ab123,1")
    assert as_text(lookups.top_ssa_lookup(q4, day=" ")) == as_text(lookups.top_ssa_overall(q4))
    assert as_text(lookups.top_ssa_lookup(q4, day="2018-11-02")) == parse("2018-11-02,1,1")
    assert as_text(lookups.completed_lookup(q2, " ", None)) == as_text(lookups.completed_default_range(q2))
    assert as_text(lookups.plates_lookup(q3, plate=" ", min_complaints=3)) == parse("AB123,3")


def test_empty_answers(q2, q3, q4):
    assert lookups.top_ssa_lookup(q4, ssa=0).count() == 0
    assert lookups.plate_lookup(q3, "AB123 ").count() == 0
    assert lookups.plate_lookup(q3, "nope").count() == 0
    assert lookups.completed_in_range(q2, "2018-11-07", "2018-11-06").count() == 0


def test_argument_errors(q2, q3, q4):
    with pytest.raises(ValueError):
        lookups.completed_lookup(q2, "2018-11-01", None)
    with pytest.raises(ValueError):
        lookups.completed_lookup(q2, None, "2018-11-01")
    with pytest.raises(ValueError):
        lookups.completed_lookup(q2, "11/01/2018", "2018-11-02")
    with pytest.raises(ValueError):
        lookups.plates_lookup(q3, None, None)
    with pytest.raises(ValueError):
        lookups.top_ssa_lookup(q4, day="junk", ssa=1)


def test_feed_membership_is_a_parameter(rows):
    # With garbage carts left out of the area report, its SSA 2 groups disappear.
    _, _, plates, ssa_day = reports.report_definitions(
        ssa_feeds=["abandoned-vehicles", "graffiti-removal", "pot-holes-reported"], plate_feed="tree-trims")
    assert ("2018-11-01", "2", "2") not in as_text(reports.report_counts(rows, ssa_day))
    assert as_text(reports.report_counts(rows, plates)) == parse("ZZ999,1")


def test_rankings_for_every_group(q1, q4):
    by_day = sorted(as_text(rankings.top_ssa_each_day(q4)), key=lambda r: (r[0], int(r[3])))
    assert by_day == parse("2018-11-01,1,3,1; 2018-11-01,2,2,2; 2018-11-01,3,1,3; 2018-11-01,4,1,4; "
                           "2018-11-01,5,1,5; 2018-11-02,1,1,1")
    ssa_one = [r for r in as_text(rankings.top_days_each_ssa(q4)) if r[0] == "1"]
    assert sorted(ssa_one, key=lambda r: int(r[3])) == parse("1,2018-11-01,3,1; 1,2018-11-02,1,2; 1,null,1,3")
    day_two = [r for r in as_text(rankings.types_ranked_each_day(q1)) if r[0] == "2018-11-02"]
    assert sorted(day_two, key=lambda r: int(r[3])) == parse(
        "2018-11-02,Vehicle,3,1; 2018-11-02,Street Light,2,2; 2018-11-02,Sanitation,1,3; 2018-11-02,null,1,4")
