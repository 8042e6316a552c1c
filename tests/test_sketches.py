"""Approximate plate answers checked against exact counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from civicpulse.plans import sketches
from civicpulse.sources.feeds import load_request_rows
from tests.conftest import tables_dir


def skewed_plates(spark, n=60_000, seed=3):
    """Plate rows made up for the test: one plate holds a third of all rows, a few
    hold one to two percent, and a long tail holds the rest."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        u = rng.random()
        if u < 1 / 3:
            plate = "HOT1"
        elif u < 0.36:
            plate = "WARM1"
        elif u < 0.375:
            plate = "WARM2"
        elif u < 0.384:
            plate = "EDGE9"
        else:
            plate = f"T{rng.randrange(20_000)}"
        rows.append(("abandoned-vehicles", plate))
    df = spark.createDataFrame(rows, "feed string, license_plate string")
    return df.repartition(12)


def check_heavy_hitters(spark, rows, counters):
    plates = rows.where((F.col("feed") == "abandoned-vehicles") & F.col("license_plate").isNotNull())
    total = plates.count()
    exact = {r[0]: r[1] for r in plates.groupBy("license_plate").count().collect()}
    got = {r[0]: r[1] for r in sketches.plate_heavy_hitters(rows, counters=counters).collect()}
    for plate, count in exact.items():
        if count >= 0.01 * total:
            assert plate in got, plate
    for plate, estimate in got.items():
        assert exact[plate] >= 0.009 * total, plate
        assert abs(estimate - exact[plate]) <= 0.001 * total, plate
    return got


def test_heavy_hitters_under_skew_with_few_counters(spark):
    rows = skewed_plates(spark)
    got = check_heavy_hitters(spark, rows, counters=3000)
    assert {"HOT1", "WARM1", "WARM2"} <= set(got)


def test_heavy_hitters_on_feed_rows(spark):
    rows = load_request_rows(spark, tables_dir("sf0.01"), ["vehicle_reports"])
    check_heavy_hitters(spark, rows, counters=sketches.HEAVY_COUNTERS)


def test_distinct_plates_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        rows = load_request_rows(spark, tables_dir(scale), ["vehicle_reports"])
        plates = rows.where(F.col("license_plate").isNotNull())
        exact = plates.select("license_plate").distinct().count()
        estimate = sketches.approx_distinct_plates(rows).first()[0]
        assert abs(estimate - exact) <= 0.05 * exact
    rows = skewed_plates(spark)
    exact = rows.select("license_plate").distinct().count()
    assert abs(sketches.approx_distinct_plates(rows).first()[0] - exact) <= 0.05 * exact


def test_counter_sizing():
    assert sketches.error_share(3000) == 3.5 / 4096
    assert sketches.error_share(sketches.HEAVY_COUNTERS) < 0.0003


def test_heavy_hitters_read_the_table_once(spark):
    df = sketches.plate_heavy_hitters(load_request_rows(spark, tables_dir("odd"), ["vehicle_reports"]))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    assert plan.count("FileScan parquet") == 1 and "Python" not in plan and "Pandas" not in plan
