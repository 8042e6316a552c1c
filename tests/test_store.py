"""The report store, the refresh and the idempotent merge."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import refresh, reports
from civicpulse.schema import RAW_REQUEST_SCHEMA
from civicpulse.sources.feeds import load_request_rows, to_request_rows
from civicpulse.sources.store import ReportStore
from tests.conftest import assert_same_rows, rows_of, tables_dir
from tests.test_edge_rows import EDGE_ROWS


def new_root() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-"), "store")


@pytest.fixture(scope="module")
def edge(spark):
    return to_request_rows(spark.createDataFrame(EDGE_ROWS, RAW_REQUEST_SCHEMA))


def test_later_store_replaces_earlier_contents(spark, edge):
    store = ReportStore(spark, new_root())
    big = reports.report_counts(edge, reports.PLATES)
    small = big.where(F.col("license_plate") == "007")
    refresh.store_report(store, reports.PLATES, big)
    got = refresh.store_report(store, reports.PLATES, small)
    assert rows_of(got) == [("007", 1)]
    assert rows_of(ReportStore(spark, store.root).read("licensePlates")) == [("007", 1)]


def test_empty_report_keeps_columns_and_types(spark, edge):
    store = ReportStore(spark, new_root())
    empty = reports.report_counts(edge.where(F.lit(False)), reports.SSA_DAY)
    got = refresh.store_report(store, reports.SSA_DAY, empty)
    assert got.count() == 0
    assert got.dtypes == [("created_date", "date"), ("ssa", "int"), ("request_count", "bigint")]


def test_uncommitted_write_is_invisible(spark, edge):
    store = ReportStore(spark, new_root())
    refresh.store_report(store, reports.PLATES, reports.report_counts(edge, reports.PLATES))
    # A write that stopped before its commit leaves a version folder nobody reads.
    edge.limit(1).write.parquet(store.version_path("licensePlates", 2))
    fresh = ReportStore(spark, store.root)
    assert fresh.latest_version("licensePlates") == 1
    assert sorted(rows_of(fresh.read("licensePlates", reports.PLATES.info.schema))) == [
        ("007", 1), ("AB123", 3), ("ab123", 1)]
    # The rerun writes the same version again and commits it.
    fresh.write("licensePlates", reports.report_counts(edge, reports.PLATES))
    assert fresh.latest_version("licensePlates") == 2
    assert fresh.read("licensePlates").count() == 3


def test_reading_an_unknown_report_fails(spark):
    with pytest.raises(KeyError):
        ReportStore(spark, new_root()).read("top5Ssa")


def test_refresh_summary_and_stored_reports(spark, edge):
    store = ReportStore(spark, new_root())
    summary = rows_of(refresh.refresh_reports(edge, store))
    assert summary == [("totalRequestsPerTypeAndDay", 13), ("completedRequestsPerDay", 6),
                       ("licensePlates", 3), ("top5Ssa", 9)]
    for d in reports.DEFINITIONS:
        assert_same_rows(rows_of(refresh.read_report(store, d)), rows_of(reports.report_counts(edge, d)))
    # Running again leaves the same contents.
    assert rows_of(refresh.refresh_reports(edge, store)) == summary


def test_merge_equals_refresh_and_is_applied_once(spark):
    rows = load_request_rows(spark, tables_dir("odd"))
    first, second = rows.randomSplit([0.5, 0.5], seed=7)
    store = ReportStore(spark, new_root())
    refresh.refresh_reports(first, store)
    once = rows_of(refresh.merge_into_reports(second, store, batch_id="b2"))
    again = rows_of(refresh.merge_into_reports(second, ReportStore(spark, store.root), batch_id="b2"))
    assert once == again
    whole = ReportStore(spark, new_root())
    refresh.refresh_reports(rows, whole)
    for d in reports.DEFINITIONS:
        assert_same_rows(rows_of(refresh.read_report(store, d)), rows_of(refresh.read_report(whole, d)))


def test_json_documents_keep_nulls_and_text(spark, edge):
    store = ReportStore(spark, new_root())
    refresh.refresh_reports(edge, store)
    docs = rows_of(refresh.export_documents(store, os.path.join(store.root, "_json")))
    assert ("totalRequestsPerTypeAndDay",
            '{"Creation Date":"2018-11-02","Type of Service Request":null,"Total Requests":1}') in docs
    assert ("top5Ssa", '{"Creation Date":null,"SSA":1,"Service Request Count":1}') in docs
    assert ("licensePlates", '{"License Plate":"007","Number of complaints":1}') in docs
    assert len(docs) == 13 + 6 + 3 + 9


def test_lookups_on_stored_reports_equal_fresh_ones(spark):
    from civicpulse import jobs

    folder = tables_dir("odd")
    root = new_root()
    jobs.refresh_reports(spark, folder, store=root)
    for name in ("types_on_day", "top_ssa_lookup", "plates_lookup", "completed_lookup", "series_completed_recent",
                 "series_days_for_ssa", "top_ssa_each_day", "plate_variants"):
        fresh = rows_of(getattr(jobs, name)(spark, folder))
        stored = rows_of(getattr(jobs, name)(spark, folder, store=root))
        assert_same_rows(stored, fresh)


def test_store_in_another_file_format(spark, edge):
    store = ReportStore(spark, new_root(), data_format="orc")
    refresh.refresh_reports(edge, store)
    again = ReportStore(spark, store.root, data_format="orc")
    for d in reports.DEFINITIONS:
        assert_same_rows(rows_of(refresh.read_report(again, d)), rows_of(reports.report_counts(edge, d)))
    assert spark.read.orc(store.version_path("licensePlates", 1)).count() == 3


def test_refresh_of_no_rows_stores_empty_reports(spark, edge):
    store = ReportStore(spark, new_root())
    assert rows_of(refresh.refresh_reports(edge.where(F.lit(False)), store)) == [
        ("totalRequestsPerTypeAndDay", 0), ("completedRequestsPerDay", 0), ("licensePlates", 0), ("top5Ssa", 0)]
    assert refresh.read_report(store, reports.SSA_DAY).dtypes == [
        ("created_date", "date"), ("ssa", "int"), ("request_count", "bigint")]


def test_a_refresh_forgets_merged_batches(spark):
    rows = load_request_rows(spark, tables_dir("odd"))
    first, later = rows.where("feed != 'tree-trims'"), rows.where("feed = 'tree-trims'")
    store = ReportStore(spark, tempfile.mkdtemp(prefix="run-"))
    refresh.refresh_reports(first, store)
    expected = rows_of(refresh.merge_into_reports(later, store, batch_id="later"))
    refresh.refresh_reports(first, store)
    assert rows_of(refresh.merge_into_reports(later, store, batch_id="later")) == expected
    # Repeated at once, also by another store object, it counts once.
    assert rows_of(refresh.merge_into_reports(later, ReportStore(spark, store.root), batch_id="later")) == expected
