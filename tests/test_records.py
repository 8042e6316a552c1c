"""Request records come out the same however the rows are divided and whenever they arrive."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from civicpulse.plans.records import RECORDS_TABLE, compact_records, current_records, merge_extract, records_of
from civicpulse.schema import REQUEST_SCHEMA
from civicpulse.sources.feeds import load_request_rows
from civicpulse.sources.parts import PartStore
from tests.conftest import assert_same_rows, rows_of, tables_dir

DAY = dt.date(2018, 3, 1)


def row(number, status, created=None, completed=None, kind=None, feed="tree-trims"):
    return (feed, number, kind, status, created, completed, None, None)


ROWS = [
    row("1", "Open", DAY, kind="Trim"), row("1", "Completed", DAY, DAY + dt.timedelta(3)), row("1", "Open - Dup", None),
    row("1", "Open", DAY, feed="tree-debris"), row(" 1", "completed", None, None), row("2", None), row("2", "Compl", DAY - dt.timedelta(9)),
    row(None, "Completed", DAY, DAY), row("A", "Open", kind="x"), row("a", "Completed - Dup", DAY, DAY),
]


def test_records_of_hand_made_rows(spark):
    found = {(r.feed, r.request_id): tuple(r)[2:] for r in records_of(spark.createDataFrame(ROWS, REQUEST_SCHEMA)).collect()}
    assert found == {
        ("tree-trims", "1"): ("Trim", DAY, DAY + dt.timedelta(3), True),
        ("tree-debris", "1"): (None, DAY, None, False),
        ("tree-trims", " 1"): (None, None, None, False),
        ("tree-trims", "2"): (None, DAY - dt.timedelta(9), None, True),
        ("tree-trims", "A"): ("x", None, None, False),
        ("tree-trims", "a"): (None, DAY, DAY, True),
    }


def test_any_split_order_and_repetition_gives_the_same_records(spark):
    wanted = rows_of(records_of(spark.createDataFrame(ROWS, REQUEST_SCHEMA)))
    for seed in range(3):
        rng = random.Random(seed)
        store = PartStore(spark, tempfile.mkdtemp(prefix="run-"))
        rows = rng.sample(ROWS, len(ROWS))
        extracts = {"a": rows[: seed * 3], "b": rows[seed * 3 : 7], "c": rows[7:]}
        for name in ["b", *rng.sample("abc", 3), "c"]:
            merge_extract(store, name, spark.createDataFrame(extracts[name], REQUEST_SCHEMA))
        assert_same_rows(rows_of(current_records(store)), wanted)
        compact_records(store)
        assert len(store.folders(RECORDS_TABLE)) == 1
        # The same rows under a new name change nothing either.
        merge_extract(store, "again", spark.createDataFrame(extracts["c"], REQUEST_SCHEMA))
        assert_same_rows(rows_of(current_records(store)), wanted)


def test_no_extract_gives_no_records(spark):
    assert rows_of(current_records(PartStore(spark, tempfile.mkdtemp(prefix="run-")))) == []


def test_a_failed_write_shows_nothing(spark):
    store = PartStore(spark, tempfile.mkdtemp(prefix="run-"))
    rows = load_request_rows(spark, tables_dir("odd"), ["pothole_requests"])
    merge_extract(store, "whole", rows)
    before = rows_of(current_records(store))
    store._write(RECORDS_TABLE, records_of(rows.limit(5)))  # stopped before the log names the folder
    assert_same_rows(rows_of(current_records(store)), before)
