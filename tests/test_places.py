"""Map cells, incidents and filled areas on hand-made rows."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import types as T

from civicpulse.plans import places
from civicpulse.schema import PLACE_SCHEMA, REQUEST_SCHEMA
from tests.conftest import rows_of

SCHEMA = T.StructType(REQUEST_SCHEMA.fields + PLACE_SCHEMA.fields)
DAY = dt.date(2018, 3, 1)


def row(number="1", day=DAY, ssa=None, address=None, ward=None, lat=None, lon=None, feed="rodent-baiting"):
    return (feed, number, None, None, day, None, ssa, None, address, ward, lat, lon)


def test_cells_of_edges_and_negative_positions(spark):
    rows = [
        row(lat=41.9, lon=-87.6), row(lat=41.8999999, lon=-87.6), row(lat=41.8999994, lon=-87.6000004), row(lat=-0.0000005, lon=0.0),
        row(lat=0.0, lon=0.0), row(lat=90.1, lon=1.0), row(lat=float("nan"), lon=1.0), row(lat=None, lon=1.0),
        row(number=None, lat=1.0, lon=1.0), row(lat=-90.0, lon=180.0),
    ]
    cells = rows_of(places.map_cells(spark.createDataFrame(rows, SCHEMA)))
    at_size = {size: {(r[1], r[2]): r[4] for r in cells if r[0] == size} for size in places.CELL_SIZES}
    assert at_size[1000] == {(41_900_000, -87_600_000): 2, (41_899_000, -87_600_000): 1, (-1000, 0): 1, (-90_000_000, 180_000_000): 1}
    assert at_size[100_000] == {(41_900_000, -87_600_000): 2, (41_800_000, -87_600_000): 1, (-100_000, 0): 1, (-90_000_000, 180_000_000): 1}
    assert {sum(found.values()) for found in at_size.values()} == {5}
    # Sizes that aren't multiples of each other are counted from the positions themselves.
    other = rows_of(places.map_cells(spark.createDataFrame(rows, SCHEMA), [300, 1000]))
    assert {r[1:] for r in other if r[0] == 1000} == {r[1:] for r in cells if r[0] == 1000}


def test_an_incident_lasts_while_calls_keep_coming(spark):
    days = [0, 0, 7, 14, 21, 29, 60]
    rows = [row(day=DAY + dt.timedelta(d), address=" 1  n oak st " if d % 2 else "1 N OAK ST") for d in days]
    rows += [row(day=None, address="1 N Oak St"), row(number=None, address="1 N Oak St"), row(address=" "), row(), row(address="1 N Oak St", feed="tree-trims")]
    found = sorted(rows_of(places.address_incidents(spark.createDataFrame(rows, SCHEMA))))
    day = lambda d: DAY + dt.timedelta(d)
    assert found == [
        ("rodent-baiting", "1 N OAK ST", day(0), day(21), 5), ("rodent-baiting", "1 N OAK ST", day(29), day(29), 1),
        ("rodent-baiting", "1 N OAK ST", day(60), day(60), 1), ("tree-trims", "1 N OAK ST", day(0), day(0), 1),
    ]


def test_incidents_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(places, "in_tasks", partial(places.in_tasks, task_rows=2))
    rows = spark.createDataFrame([row(address=f"{i % 50} Oak") for i in range(100)], SCHEMA)
    found = places.address_incidents(rows)
    assert found.rdd.getNumPartitions() == 50
    assert [r.requests for r in found.collect()] == [2] * 50


def test_missing_areas_come_from_the_same_address(spark):
    rows = [
        row(number="1", address="9 Elm", ssa=5, ward=0), row(number="2", address="9 elm ", ssa=4), row(number="3", address="9  ELM".replace("  ", " ")),
        row(number="4"), row(number="5", address="8 Elm"), row(number=None, address="9 Elm", ssa=7, ward=3),
    ]
    filled = places.fill_missing_areas(spark.createDataFrame(rows, SCHEMA))
    found = {r.request_id: (r.address, r.ssa, r.ward, r.ssa_filled, r.ward_filled) for r in filled.collect()}
    assert found == {
        "1": ("9 ELM", 5, 0, False, False), "2": ("9 ELM", 4, 0, False, True), "3": ("9 ELM", 4, 0, True, True),
        "4": (None, None, None, False, False), "5": ("8 ELM", None, None, False, False), None: ("9 ELM", 7, 3, False, False),
    }
