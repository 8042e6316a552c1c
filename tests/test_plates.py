"""Misread plates against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

from civicpulse.plans.plates import plate_misreads
from tests.conftest import rows_of


def one_change(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_pairs_equal_those_of_comparing_all(spark):
    rng = random.Random(5)
    plates = {"".join(rng.choices("AB1 -", k=rng.randint(1, 5))).strip() or "X" for _ in range(120)}
    # Changes at both ends, letters of several bytes and beyond the basic plane, swapped neighbours, and a long note.
    note = "CAR WITHOUT WHEELS " * 40 + "."
    plates |= {"ZX4481K", "XZX4481K", "ZX4481", "ZX4481KK", "XZ4481K", "ÉZ9", "EZ9", "\U0001f697Z9", "Z9", note, note[1:], note[:-1] + "!"}
    plates = sorted(p for p in plates if p == p.strip())
    rows = [(p.lower() if i % 3 else f" {p}", i + 1) for i, p in enumerate(plates)] + [(" ", 3), ("zx4481k ", 10)]
    counts = {p: i + 1 + (10 if p == "ZX4481K" else 0) for i, p in enumerate(plates)}
    found = rows_of(plate_misreads(spark.createDataFrame(rows, "license_plate string, complaints long")))
    wanted = {(a, b, counts[a], counts[b]) for a, b in itertools.combinations(plates, 2) if one_change(a, b)}
    assert len(found) == len(wanted) and set(found) == wanted
    assert any(len(a) > 100 for a, *_ in wanted)


def test_the_plan_compares_no_plates_without_a_common_text(spark):
    plates = spark.createDataFrame([("A", 1)], "license_plate string, complaints long")
    plan = plate_misreads(plates)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert rows_of(plate_misreads(plates)) == []
