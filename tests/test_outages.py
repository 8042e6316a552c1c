"""Outages against a comparison of all reports."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import types as T

from civicpulse.plans import outages
from civicpulse.plans.outages import light_outages
from civicpulse.schema import ALLEY_LIGHTS_OUT, REQUEST_SCHEMA, STREET_LIGHTS_ONE_OUT, TREE_TRIMS
from tests.conftest import assert_same_rows, rows_of

SCHEMA = T.StructType([*REQUEST_SCHEMA.fields, T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])
DAY = dt.date(2018, 5, 1)


def report(number, day, lat, lon, feed=STREET_LIGHTS_ONE_OUT):
    when = None if day is None else DAY + dt.timedelta(day)
    return (feed, number, None, None, when, None, None, None, lat, lon)


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def outages_by_comparing_all(rows):
    rows = [(r[1], r[4], r[8], r[9]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if a[0] == b[0] or abs((a[1] - b[1]).days) <= 3 and metres(a[2:], b[2:]) <= 300:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = []
    for g in set(group):
        numbers, days, lats, lons = (list(c) for c in zip(*(r for r, of in zip(rows, group, strict=True) if of == g), strict=True))
        found.append((min(numbers), min(days), max(days), len(set(numbers)), min(lats), max(lats), min(lons), max(lons)))
    return found


def test_outages_equal_those_of_comparing_all(spark):
    rng = random.Random(3)
    # A town, the date line, the equator and a pole, with reports some hundred metres apart.
    places = [(41.88, -87.63, 0.02, 0.02), (10.0, 180.0, 0.006, 0.006), (0.0, 20.0, 0.006, 0.006), (89.9999, 0.0, 0.0001, 180.0)]
    rows = []
    for lat, lon, high, wide in places:
        for _ in range(90):
            east = lon + rng.uniform(-wide, wide)
            position = lat + rng.uniform(-high, high), east - 360 if east > 180 else east
            rows.append(report(f"18-{rng.randrange(2000)}", rng.randrange(30), *position))
    found = rows_of(light_outages(spark.createDataFrame(rows + rows[:20], SCHEMA)))
    wanted = outages_by_comparing_all(rows)
    assert 4 < len(wanted) < len({r[1] for r in rows})
    assert_same_rows(found, wanted)


def test_chains_repeated_numbers_and_unusable_rows(spark):
    # Reports 250 m and 3 days apart form one outage that exceeds both limits.
    chain = [report(f"c{i}", 3 * i, 41.0 + i * 0.00225, -87.0) for i in range(12)]
    far = [report("b", 0, 42.0, -87.0), report("b", 200, 43.0, -87.0, ALLEY_LIGHTS_OUT), report("a", 201, 43.0, -87.0)]
    unusable = [report(None, 0, 41.0, -87.0), report("n", None, 41.0, -87.0), report("z", 0, 0.0, 0.0),
                report("y", 0, None, -87.0), report("x", 0, float("nan"), -87.0), report("t", 0, 41.0, -87.0, TREE_TRIMS)]
    found = {r.outage: r for r in light_outages(spark.createDataFrame(chain + far + unusable, SCHEMA)).collect()}
    assert set(found) == {"c0", "a"}
    assert found["c0"].requests == 12 and (found["c0"].last_day - found["c0"].first_day).days == 33
    assert found["a"].requests == 2 and (found["a"].south, found["a"].north) == (42.0, 43.0)
    assert rows_of(light_outages(spark.createDataFrame(unusable, SCHEMA))) == []


def test_a_crowded_place_leaves_few_links_to_follow(spark, monkeypatch):
    # Made-up reports, some metres and hours apart all over a square kilometre: one outage.
    rng = random.Random(5)
    rows = [report(f"r{i}", rng.randrange(12), 41.0 + rng.random() / 100, -87.0 + rng.random() / 100) for i in range(3000)]
    followed = []
    components = outages.connected_components
    monkeypatch.setattr(outages, "connected_components", lambda links: followed.append(links.count()) or components(links))
    (found,) = light_outages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert found.requests == 3000
    assert sum(followed) < 3000
