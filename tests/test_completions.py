"""Chances of completion against a plain life table, and against one rate for all requests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicpulse.plans.completions import predict_completions
from civicpulse.plans.records import RECORD_SCHEMA, records_of
from civicpulse.sources.feeds import load_request_rows
from tests.conftest import tables_dir

CUTOFF = dt.date(2018, 9, 30)


def record(number, created, ended=None, completed=None, feed="tree-trims"):
    """A request created and ended so many days before the cut-off; negative days come after it."""
    day = lambda ago: None if ago is None else CUTOFF - dt.timedelta(ago)
    return (feed, number, None, day(created), day(ended), ended is not None if completed is None else completed)


def chances(spark, records):
    found = predict_completions(spark.createDataFrame(records, RECORD_SCHEMA), CUTOFF).collect()
    return {r.request_id: (r.ended, r.chance) for r in found}


def test_chance_follows_the_life_table(spark):
    # Of ten old requests, six ended after 20 days and one after 50; three are still open.
    old = [record(f"o{i}", 200, 180) for i in range(6)] + [record("p", 200, 150)] + [record(f"q{i}", 200) for i in range(3)]
    new = [record("new", 10, -5), record("due", 30, -31), record("quiet", 3, feed="graffiti-removal")]
    gone = [record("undated", 10, completed=True), record("later", -1), record("before", 5, 9), record("today", 4, 0)]
    found = chances(spark, old + new + gone)
    assert set(found) == {"q0", "q1", "q2", "new", "due", "quiet"}
    # 11 were open for 20 days or longer, and 5 for 50; one more stays open in each case.
    assert found["new"] == (True, pytest.approx(6 / 12)) and found["due"] == (False, pytest.approx(1 / 5))
    assert found["q0"] == (False, 0) and found["quiet"] == (False, 0)


def test_what_came_later_changes_no_chance(spark):
    known = [record(f"k{i}", 20 + i, 15 + i % 5) for i in range(40)] + [record(f"w{i}", i) for i in range(40)]
    later = [record(f"w{i}", i, -1 - i) if i % 3 else record(f"w{i}", i, completed=True) for i in range(20)]
    before = chances(spark, known)
    after = chances(spark, known[:40] + later + known[60:] + [record(f"n{i}", -2, -9) for i in range(30)])
    assert len(after) == 33 and any(ended for ended, _ in after.values())
    for number, (_, chance) in after.items():
        assert chance == pytest.approx(before[number][1])


def test_closer_than_one_rate_for_all(spark):
    records = records_of(load_request_rows(spark, tables_dir("sf0.01"))).cache()
    earlier = CUTOFF - dt.timedelta(30)
    rate = predict_completions(records, earlier).agg(F.avg(F.col("ended").cast("int"))).first()[0]
    came = F.col("ended").cast("int")
    error, plain, ended = predict_completions(records, CUTOFF).agg(
        F.sum(F.pow(F.col("chance") - came, 2)), F.sum(F.pow(F.lit(rate) - came, 2)), F.sum(came)).first()
    assert ended > 50 and error < 0.8 * plain
