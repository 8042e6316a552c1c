"""Stored reports brought to an extract that was issued again."""

from __future__ import annotations

import datetime as dt

from civicpulse.plans.refresh import read_report, refresh_reports, revise_reports
from civicpulse.plans.reports import DEFINITIONS
from civicpulse.schema import REQUEST_SCHEMA
from civicpulse.sources.store import ReportStore
from tests.conftest import assert_same_rows, rows_of

DAY, NEXT = dt.date(2018, 3, 1), dt.date(2018, 3, 2)


def request(number, kind, status="Open", completed=None, ssa=None, plate=None):
    return ("abandoned-vehicles", number, kind, status, DAY, completed, ssa, plate)


def contents(store):
    return {r.name: sorted(rows_of(read_report(store, r)), key=str) for r in DEFINITIONS}


def test_changes_are_listed_once_and_the_reports_follow(spark, scratch_dir):
    earlier = [request("1", "Tow", ssa=3, plate="AB 1"), request("2", "Tow", plate="ab 1"), request("3", None), request(None, "Tow", ssa=4)]
    # One request was completed, one withdrawn, one corrected; area 4 keeps its count of 0.
    reissued = [request("1", "Tow", "Completed", NEXT, 3, "AB 1"), request("3", "Sweep"), request(None, "Tow", ssa=4)]
    earlier, reissued = (spark.createDataFrame(rows, REQUEST_SCHEMA) for rows in (earlier, reissued))
    store, fresh = ReportStore(spark, f"{scratch_dir}/revised"), ReportStore(spark, f"{scratch_dir}/fresh")
    refresh_reports(earlier, store)
    refresh_reports(reissued, fresh)
    old = {(r.name, *row[:-1]): row[-1] for r in DEFINITIONS for row in rows_of(read_report(store, r))}
    new = {(r.name, *row[:-1]): row[-1] for r in DEFINITIONS for row in rows_of(read_report(fresh, r))}
    changed = {key for key in old | new if old.get(key) != new.get(key)}

    found = revise_reports(reissued, store)
    assert found.columns == ["report", "day", "item", "before", "after"]
    assert len(changed) == found.count()
    listed = {(r.report, r.day, r.item): (r.before, r.after) for r in found.collect()}
    assert listed["licensePlates", None, "ab 1"] == (1, None)
    assert listed["completedRequestsPerDay", NEXT, None] == (None, 1)
    assert not any(report == "top5Ssa" for report, *_ in listed)
    assert contents(store) == contents(fresh)

    # Again, also by a store object that doesn't know what was done.
    assert revise_reports(reissued, ReportStore(spark, store.root)).count() == 0
    assert contents(ReportStore(spark, store.root)) == contents(fresh)


def test_without_stored_reports_every_row_is_new(spark, scratch_dir):
    rows = spark.createDataFrame([request("1", "Tow", plate="X")], REQUEST_SCHEMA)
    store = ReportStore(spark, f"{scratch_dir}/first")
    assert_same_rows(rows_of(revise_reports(rows, store)), [
        ("licensePlates", None, "X", None, 1), ("totalRequestsPerTypeAndDay", DAY, "Tow", None, 1)])
    assert revise_reports(spark.createDataFrame([], REQUEST_SCHEMA), store).count() == 2
    assert all(not rows for rows in contents(store).values())
