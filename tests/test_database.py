"""Reports kept in the library's own data source."""

from __future__ import annotations

import tempfile

import pytest

from civicpulse import jobs
from civicpulse.plans import refresh, reports
from civicpulse.schema import PLATE_REPORT
from civicpulse.sources.database import report_database
from civicpulse.sources.exports import read_connector, write_connector
from civicpulse.sources.feeds import load_request_rows
from tests.conftest import assert_same_rows, rows_of, tables_dir

PLATES = "license_plate string, complaints long"


@pytest.fixture()
def database(spark):
    source = report_database(tempfile.mkdtemp(prefix="run-"))
    spark.dataSource.register(source)
    return source.name()


def test_a_later_smaller_result_replaces_the_first(spark, database):
    named = {"database": "city", "report": "plates"}
    first = [(f"P{i} ", i) for i in range(100)] + [(None, 0), ("é\n\"", 7)]
    write_connector(spark.createDataFrame(first, PLATES).repartition(5), database, named)
    assert_same_rows(rows_of(read_connector(spark, database, named, PLATE_REPORT)), first)
    write_connector(spark.createDataFrame([("one", 1)], PLATES), database, named)
    loaded = read_connector(spark, database, named, PLATE_REPORT)
    assert rows_of(loaded) == [("one", 1)] and loaded.schema == PLATE_REPORT.schema
    spark.createDataFrame([("two", 2)], PLATES).write.format(database).options(**named).mode("append").save()
    assert_same_rows(rows_of(read_connector(spark, database, named, PLATE_REPORT)), [("one", 1), ("two", 2)])
    write_connector(spark.createDataFrame([], PLATES), database, named)
    assert rows_of(read_connector(spark, database, named, PLATE_REPORT)) == []


def test_a_failed_write_leaves_the_report_as_it_was(spark, database):
    named = {"database": "city", "report": "plates"}
    write_connector(spark.createDataFrame([("kept", 1)], PLATES), database, named)
    broken = spark.range(0, 100, 1, 4).selectExpr("cast(id as string) license_plate", "if(id = 99, raise_error('stopped by the test'), id) complaints")
    with pytest.raises(Exception, match="stopped by the test"):
        write_connector(broken, database, named)
    assert rows_of(read_connector(spark, database, named, PLATE_REPORT)) == [("kept", 1)]


def test_missing_names_are_errors(spark, database):
    with pytest.raises(Exception, match="report"):
        spark.read.format(database).options(database="city").load()
    with pytest.raises(Exception, match="no report"):
        spark.read.format(database).options(database="city", report="never-stored").load()


def test_published_reports_equal_fresh_ones(spark):
    folder, root = tables_dir("odd"), tempfile.mkdtemp(prefix="run-")
    rows = load_request_rows(spark, folder)
    fresh = [r for d in reports.DEFINITIONS for r in rows_of(refresh.common_rows(reports.report_counts(rows, d), d.info))]
    for _ in range(2):
        assert_same_rows(rows_of(jobs.publish_reports(spark, folder, store=root)), fresh)
