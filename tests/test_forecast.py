"""Forecasts against a rhythm that is known, and against repeating the last week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicpulse.plans.forecast import forecast_requests
from civicpulse.schema import DEFAULT_RANGE_END, DEFAULT_RANGE_START, REQUEST_SCHEMA
from civicpulse.sources.feeds import load_request_rows
from tests.conftest import tables_dir

FIRST, LAST = dt.date(2016, 1, 4), dt.date(2017, 12, 31)


def daily_rows(spark, per_day, feed="tree-trims", until=LAST):
    days = [FIRST + dt.timedelta(i) for i in range((until - FIRST).days + 1)]
    rows = [(feed, str(i), None, None, day, None, None, None) for day in days for i in range(per_day(day))]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_a_weekly_rhythm_goes_on(spark):
    rows = daily_rows(spark, lambda day: [5, 4, 4, 4, 6, 0, 1][day.weekday()])
    found = forecast_requests(rows, FIRST, LAST).collect()
    assert len(found) == 28
    for r in found:
        assert abs(r.forecast - [5, 4, 4, 4, 6, 0, 1][r.day.weekday()]) < 0.5 and r.actual == 0


def test_later_rows_change_nothing_and_quiet_feeds_get_numbers(spark):
    rows = daily_rows(spark, lambda day: 3).unionByName(daily_rows(spark, lambda day: int(day == FIRST), "graffiti-removal"))
    later = daily_rows(spark, lambda day: 50 if day > LAST else 0, until=LAST + dt.timedelta(40))
    only_later = daily_rows(spark, lambda day: 50 if day > LAST else 0, "rodent-baiting", LAST + dt.timedelta(40))
    before = {(r.feed, r.day): r.forecast for r in forecast_requests(rows, FIRST, LAST).collect()}
    after = forecast_requests(rows.unionByName(later).unionByName(only_later), FIRST, LAST).collect()
    assert len(before) == len(after) == 56
    for r in after:
        assert abs(before[r.feed, r.day] - r.forecast) < 1e-9 and r.actual == (50 if r.feed == "tree-trims" else 0)


def test_closer_than_repeating_the_last_week(spark):
    rows = load_request_rows(spark, tables_dir("sf0.01"))
    first, last = dt.date.fromisoformat(DEFAULT_RANGE_START), dt.date.fromisoformat(DEFAULT_RANGE_END)
    found = forecast_requests(rows, first, last).collect()
    week = rows.where(F.col("request_id").isNotNull() & F.col("created_date").between(last - dt.timedelta(6), last))
    repeated = {(r.feed, r.created_date.weekday()): r["count"] for r in week.groupBy("feed", "created_date").count().collect()}
    error = sum((r.forecast - r.actual) ** 2 for r in found)
    assert error <= sum((repeated.get((r.feed, r.day.weekday()), 0) - r.actual) ** 2 for r in found)
