"""Properties of the counts over generated request rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicpulse.plans import reports
from civicpulse.schema import ALL_FEEDS, REQUEST_SCHEMA
from tests.conftest import assert_same_rows, rows_of

# Request rows generated for the test: small value pools so groups collide, nulls allowed.
row_strategy = st.tuples(
    st.sampled_from(ALL_FEEDS),
    st.one_of(st.none(), st.sampled_from(["A", "B", "C", "a"])),
    st.one_of(st.none(), st.sampled_from(["Pothole", "Pot Hole", "pothole ", "Cart"])),
    st.one_of(st.none(), st.sampled_from(["Completed", "Completed - Dup", "completed", "Complaint Filed", "Open"])),
    st.one_of(st.none(), st.dates(dt.date(2018, 1, 1), dt.date(2018, 1, 5))),
    st.one_of(st.none(), st.dates(dt.date(2018, 1, 1), dt.date(2018, 1, 5))),
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.sampled_from(["P1", "p1", " ", "007"])),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row_strategy, min_size=1, max_size=40))
def test_counts_add_up_and_double(spark, data):
    df = spark.createDataFrame(data, REQUEST_SCHEMA)
    q1 = rows_of(reports.report_counts(df, reports.TYPE_DAY))
    assert sum(r[2] for r in q1) == sum(1 for r in data if r[1] is not None)
    doubled = df.unionByName(df)
    for d in reports.DEFINITIONS:
        once = {r[:-1]: r[-1] for r in rows_of(reports.report_counts(df, d))}
        twice = {r[:-1]: r[-1] for r in rows_of(reports.report_counts(doubled, d))}
        assert twice == {k: 2 * v for k, v in once.items()}


@SETTINGS
@given(st.lists(row_strategy, min_size=1, max_size=40), st.integers(1, 7))
def test_partitioning_changes_nothing(spark, data, parts):
    df = spark.createDataFrame(data, REQUEST_SCHEMA)
    combined = reports.all_report_counts(df.repartition(parts))
    for d in reports.DEFINITIONS:
        assert_same_rows(rows_of(reports.split_report(combined, d)), rows_of(reports.report_counts(df, d)))
