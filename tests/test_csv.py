"""Header CSV feeds and series exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from civicpulse.plans import series
from civicpulse.schema import FeedSchemaError, FeedTable
from civicpulse.sources.exports import read_series_csv, write_csv
from civicpulse.sources.feeds import read_feed_csv, read_feed_table, read_raw_feeds, to_request_rows
from tests.conftest import assert_same_rows, rows_of, tables_dir

# Text values made up for the test: separators, quotes, line breaks, blanks,
# digit-only and non-ASCII plates.
ODD_TEXTS = ["a,b", 'say "hi"', "two\nlines", " ", "  lead", "trail  ", "", None, "007", "Жук", "ÄÖ 12"]


def test_csv_feed_round_trip_keeps_every_character(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "vehicles")
    n = len(ODD_TEXTS)
    data = [(f"1{i}/2/2018", "Completed", None, f"R{i}", "Abandoned Vehicle", ODD_TEXTS[i], "extra", str(i))
            for i in range(n)]
    # Columns in their own order, one header upper-cased, one extra column.
    df = spark.createDataFrame(data, "creation_date string, STATUS string, completion_date string, "
                                     "request_number string, request_type string, license_plate string, "
                                     "notes string, ssa string")
    write_csv(df, folder)
    got = rows_of(read_feed_csv(spark, folder, "vehicle_reports").orderBy("request_number"))
    plates = {r[1]: r[7] for r in got}
    expected = {f"R{i}": ODD_TEXTS[i] if ODD_TEXTS[i] != "" else None for i in range(n)}
    assert plates == expected
    assert {r[0] for r in got} == {"abandoned-vehicles"}


def test_csv_rows_equal_table_rows(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "vehicles")
    path = os.path.join(tables_dir("odd"), "vehicle_reports.parquet")
    write_csv(spark.read.parquet(path), folder)
    from_csv = to_request_rows(read_feed_csv(spark, folder, "vehicle_reports"))
    from_table = to_request_rows(read_feed_table(spark, path, "vehicle_reports"))
    assert_same_rows(rows_of(from_csv), rows_of(from_table))


def test_missing_column_names_the_folder(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "carts")
    write_csv(spark.createDataFrame([("2018-11-01", "Open")], "creation_date string, status string"), folder)
    with pytest.raises(FeedSchemaError, match="carts"):
        read_feed_csv(spark, folder, "cart_requests")


def test_missing_column_names_the_table(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "pothole_requests.parquet")
    spark.createDataFrame([("2018-11-01", "Open")], "creation_date string, status string").write.parquet(folder)
    with pytest.raises(FeedSchemaError, match="pothole_requests"):
        read_feed_table(spark, folder, "pothole_requests")


def test_series_csv_keeps_labels_with_values(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "series")
    # Labels made up for the test: blanks, empty text, null, separators, quotes, non-ASCII.
    labels = [" ", "x ", "", None, "a,b", 'q"', "Жук"]
    plates = spark.createDataFrame([(label, i + 1) for i, label in enumerate(labels)],
                                   "license_plate string, complaints bigint")
    bars = series.plates_series(plates)
    write_csv(bars, folder)
    assert_same_rows(rows_of(read_series_csv(spark, folder)), rows_of(bars))


def test_another_feed_catalog_needs_no_code_change(spark):
    # A made-up extra table: one feed, no plate column, its own column order.
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "tree_requests.parquet")
    spark.createDataFrame(
        [("R1", "Tree Trim", "Open", "2018-11-01", None, "7", "x")],
        "request_number string, request_type string, status string, creation_date string, "
        "completion_date string, ssa string, extra string",
    ).write.parquet(folder)
    catalog = {"tree_requests": FeedTable("tree_requests", feed="tree-trims", optional=("license_plate",))}
    rows = rows_of(to_request_rows(read_raw_feeds(spark, {"tree_requests": folder}, catalog)))
    assert rows == [("tree-trims", "R1", "Tree Trim", "Open", dt.date(2018, 11, 1), None, 7, None)]
