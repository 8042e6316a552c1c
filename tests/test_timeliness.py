"""Backlog and completion times checked against direct computations."""

from __future__ import annotations

import datetime as dt
import math

from civicpulse.plans import timeliness
from civicpulse.schema import REQUEST_SCHEMA
from civicpulse.sources.feeds import load_request_rows
from tests.conftest import tables_dir

D = dt.date


def test_backlog_on_made_up_requests(spark):
    # Requests made up for the test: one completed, one never completed, one
    # completed before it was created, one without a request number, one
    # completed on an unknown day, one with a mistyped year.
    data = [
        ("tree-trims", "A", "T", "Completed", D(2018, 1, 1), D(2018, 1, 3), None, None),
        ("tree-trims", "B", "T", "Open", D(2018, 1, 2), None, None, None),
        ("tree-trims", "C", "T", "Completed", D(2018, 1, 5), D(2018, 1, 4), None, None),
        ("tree-trims", None, "T", "Open", D(2018, 1, 1), None, None, None),
        ("tree-trims", "D", "T", "Completed", D(2018, 1, 5), None, None, None),
        ("tree-trims", "E", "T", "Completed", D(18, 1, 5), D(18, 1, 5), None, None),
    ]
    found = timeliness.open_backlog_per_day(spark.createDataFrame(data, REQUEST_SCHEMA)).cache()
    # No day is missing in the centuries between.
    assert found.count() == (D(2018, 1, 5) - D(18, 1, 5)).days + 1
    got = [tuple(r) for r in found.where("opened > 0 or closed > 0 or open_requests > 0").orderBy("day").collect()]
    assert got == [
        ("tree-trims", D(18, 1, 5), 1, 1, 0),
        ("tree-trims", D(2018, 1, 1), 1, 0, 1),
        ("tree-trims", D(2018, 1, 2), 1, 0, 2),
        ("tree-trims", D(2018, 1, 3), 0, 1, 1),
        ("tree-trims", D(2018, 1, 4), 0, 0, 1),
        ("tree-trims", D(2018, 1, 5), 2, 2, 1),
    ]


def test_completion_days_match_direct_computation(spark):
    rows = load_request_rows(spark, tables_dir("odd"))
    local = rows.toPandas()
    done = local[local.request_id.notna() & local.status.fillna("").str.startswith("Compl")
                 & local.created_date.notna() & local.completed_date.notna()]
    done = done[done.completed_date >= done.created_date]
    done = done.assign(days=[(b - a).days for a, b in zip(done.created_date, done.completed_date)])
    got = {r["request_type"]: r for r in timeliness.completion_days_per_type(rows).collect()}
    groups = done.groupby("request_type", dropna=False)
    assert len(got) == groups.ngroups
    for key, g in groups:
        r = got[None if not isinstance(key, str) else key]
        values = sorted(g.days)
        assert r["completed"] == len(values) and r["max_days"] == values[-1]
        assert math.isclose(r["mean_days"], sum(values) / len(values))
        for q, col in ((0.5, "median_days"), (0.9, "p90_days")):
            rank = max(1, math.ceil(q * len(values)))
            lo = values[max(0, rank - 1 - len(values) // 1000 - 1)]
            hi = values[min(len(values) - 1, rank - 1 + len(values) // 1000 + 1)]
            assert lo <= r[col] <= hi, (key, col)
