"""A lookup on the stored plate report reads a small part of it."""

from __future__ import annotations

import tempfile

from civicpulse.plans import lookups, refresh, reports
from civicpulse.sources.store import ReportStore
from tests.conftest import rows_of


def rows_read(df) -> int:
    """Rows that the scans of an executed query gave."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    while any(hasattr(s, "executedPlan") and s.nodeName().startswith("AdaptiveSparkPlan") for s in scans):
        leaves = scans[0].executedPlan().collectLeaves()
        scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(s.metrics().apply("numOutputRows").value() for s in scans)


def test_plate_lookup_skips_most_of_the_stored_report(spark):
    plates = spark.range(0, 400_000, 1, 8).selectExpr("sha1(cast(id as string)) license_plate", "id complaints")
    store = ReportStore(spark, tempfile.mkdtemp(prefix="run-"))
    stored = refresh.store_report(store, reports.PLATES, plates)
    wanted = rows_of(plates.where("complaints = 12345"))
    found = lookups.plate_lookup(stored, wanted[0][0])
    assert rows_of(found) == wanted
    assert 0 < rows_read(found) <= 40_000
    assert rows_of(lookups.plate_lookup(stored, "no such plate")) == []
    assert stored.count() == 400_000
