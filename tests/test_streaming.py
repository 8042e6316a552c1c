"""Streaming ingestion and maintained reports survive a stop and a restart.

Each table is split into several files; the first run sees only some of
them, the restarted run on the same checkpoint sees the rest.  The final
results must equal the batch results over all rows: nothing lost, nothing
counted twice.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from civicpulse.plans import refresh, reports
from civicpulse.schema import REQUEST_SCHEMA
from civicpulse.sources.feeds import feed_table_paths, load_request_rows
from civicpulse.sources.parts import PartStore
from civicpulse.sources.store import ReportStore
from civicpulse.streaming.jobs import (
    COUNTS_TABLE,
    add_stream_to_reports,
    append_request_rows,
    compact_counts,
    maintain_reports,
    merge_stream_into_reports,
    settle_reports,
    streamed_report,
)
from civicpulse.streaming.sources import request_row_stream
from tests.conftest import FEED_TABLE_NAMES, assert_same_rows, rows_of, tables_dir


def split_tables(spark, scale: str, parts: int = 4):
    """Writes every table as ``parts`` files, in a staging folder per table."""
    staged = tempfile.mkdtemp(prefix="run-")
    for name, path in feed_table_paths(tables_dir(scale)).items():
        spark.read.parquet(path).repartition(parts).write.parquet(os.path.join(staged, name))
    return staged


def reveal(staged: str, live: str, keep) -> None:
    """Copies the chosen part files of every table into the live folders the streams read."""
    for name in FEED_TABLE_NAMES:
        os.makedirs(os.path.join(live, name), exist_ok=True)
        files = sorted(f for f in os.listdir(os.path.join(staged, name)) if f.endswith(".parquet"))
        for f in files:
            if keep(files.index(f)):
                shutil.copy(os.path.join(staged, name, f), os.path.join(live, name, f))


def live_paths(live: str) -> dict[str, str]:
    return {name: os.path.join(live, name) for name in FEED_TABLE_NAMES}


def test_stream_load_is_exactly_once_across_restart(spark):
    staged = split_tables(spark, "odd")
    live = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    target, checkpoint = os.path.join(out, "rows"), os.path.join(out, "ck")
    reveal(staged, live, lambda i: i < 2)
    append_request_rows(request_row_stream(spark, live_paths(live), 1), target, checkpoint).awaitTermination()
    reveal(staged, live, lambda i: i >= 2)
    append_request_rows(request_row_stream(spark, live_paths(live), 1), target, checkpoint).awaitTermination()
    # A third start finds nothing new and adds nothing.
    append_request_rows(request_row_stream(spark, live_paths(live), 1), target, checkpoint).awaitTermination()
    got = spark.read.schema(REQUEST_SCHEMA).parquet(target)
    assert_same_rows(rows_of(got), rows_of(load_request_rows(spark, tables_dir("odd"))))


def test_maintained_reports_equal_batch_reports_across_restart(spark):
    staged = split_tables(spark, "odd")
    live = tempfile.mkdtemp(prefix="run-")
    store = ReportStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "store"))
    checkpoint = os.path.join(store.root, "_checkpoints", "reports")
    reveal(staged, live, lambda i: i == 0)
    maintain_reports(request_row_stream(spark, live_paths(live), 1), store, checkpoint).awaitTermination()
    reveal(staged, live, lambda i: i > 0)
    restarted = ReportStore(spark, store.root)
    maintain_reports(request_row_stream(spark, live_paths(live), 1), restarted, checkpoint).awaitTermination()
    batch = load_request_rows(spark, tables_dir("odd"))
    final = ReportStore(spark, store.root)
    for d in reports.DEFINITIONS:
        assert_same_rows(rows_of(refresh.read_report(final, d)), rows_of(reports.report_counts(batch, d)))


def test_stream_reads_a_single_file_table(spark):
    out = tempfile.mkdtemp(prefix="run-")
    paths = feed_table_paths(tables_dir("sf0.001"), ["vehicle_reports"])
    query = append_request_rows(request_row_stream(spark, paths), os.path.join(out, "rows"), os.path.join(out, "ck"))
    query.awaitTermination()
    got = spark.read.schema(REQUEST_SCHEMA).parquet(os.path.join(out, "rows"))
    assert got.count() == spark.read.parquet(paths["vehicle_reports"]).count()


def test_stateless_merge_equals_batch_reports_across_restart(spark):
    staged = split_tables(spark, "odd")
    live = tempfile.mkdtemp(prefix="run-")
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "store")
    checkpoint = os.path.join(root, "_checkpoints", "merge")
    reveal(staged, live, lambda i: i < 2)
    merge_stream_into_reports(request_row_stream(spark, live_paths(live), 1), ReportStore(spark, root),
                              checkpoint).awaitTermination()
    reveal(staged, live, lambda i: i >= 2)
    merge_stream_into_reports(request_row_stream(spark, live_paths(live), 1), ReportStore(spark, root),
                              checkpoint).awaitTermination()
    batch = load_request_rows(spark, tables_dir("odd"))
    final = ReportStore(spark, root)
    for d in reports.DEFINITIONS:
        assert_same_rows(rows_of(refresh.read_report(final, d)), rows_of(reports.report_counts(batch, d)))


def test_stream_jobs_agree_in_both_modes(spark):
    from civicpulse import jobs

    folder = tables_dir("odd")
    added = rows_of(jobs.stream_requests_per_ssa_day(spark, folder))
    merged = rows_of(jobs.stream_requests_per_ssa_day(spark, folder, merge=True))
    assert added == merged
    assert rows_of(jobs.stream_refresh_reports(spark, folder, merge=True)) == rows_of(
        jobs.refresh_reports(spark, folder))


def test_old_files_and_two_merging_streams(spark):
    # Two streams merge into one store; after a stop, files a month old arrive.
    staged, live, out = split_tables(spark, "odd", 2), tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    store = ReportStore(spark, os.path.join(out, "store"))
    halves = [[n for n in FEED_TABLE_NAMES if (n == "street_requests") == half] for half in (False, True)]

    def run() -> None:
        for number, names in enumerate(halves):
            paths = {name: os.path.join(live, name) for name in names}
            query = merge_stream_into_reports(request_row_stream(spark, paths), store, os.path.join(out, f"ck{number}"))
            query.awaitTermination()

    reveal(staged, live, lambda i: i < 1)
    run()
    reveal(staged, live, lambda i: i >= 1)
    for name in FEED_TABLE_NAMES:
        newest = max((os.path.join(live, name, f) for f in os.listdir(os.path.join(live, name))), key=os.path.getmtime)
        os.utime(newest, (1e9, 1e9))
    run()
    rows = load_request_rows(spark, tables_dir("odd"))
    for report in reports.DEFINITIONS:
        wanted = reports.split_report(reports.all_report_counts(rows, [report]), report)
        assert_same_rows(rows_of(refresh.read_report(store, report)), rows_of(wanted))


def folder_bytes(path: str) -> int:
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(path) for f in files)


def test_added_reports_equal_batch_reports_across_restart_and_compaction(spark):
    staged, live = split_tables(spark, "odd"), tempfile.mkdtemp(prefix="run-")
    parts = PartStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "store"))
    checkpoint = f"{parts.root}/_checkpoints/added"

    def run() -> None:
        add_stream_to_reports(request_row_stream(spark, live_paths(live), 1), parts, checkpoint).awaitTermination()

    reveal(staged, live, lambda i: i < 2)
    run()
    compact_counts(parts)
    assert len(parts.folders(COUNTS_TABLE)) == 1
    reveal(staged, live, lambda i: i >= 2)
    run()
    run()
    rows = load_request_rows(spark, tables_dir("odd"))
    store = ReportStore(spark, parts.root)
    settle_reports(parts, store)
    for d in reports.DEFINITIONS:
        wanted = rows_of(reports.report_counts(rows, d))
        assert_same_rows(rows_of(streamed_report(parts, d)), wanted)
        assert_same_rows(rows_of(refresh.read_report(store, d)), wanted)


def test_a_micro_batch_writes_only_its_own_counts(spark):
    # Batch 0 brings many plates, batch 1 a single row; both are stopped before their progress is saved and run again.
    parts = PartStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "store"))
    first = load_request_rows(spark, tables_dir("sf0.001"), ["vehicle_reports"])
    one = first.where("license_plate is not null").limit(1)

    def add(number: int, rows) -> str:
        counts = reports.all_report_counts(rows, [reports.PLATES])
        parts.write(COUNTS_TABLE, f"stream#{number}", counts)
        return max(parts.folders(COUNTS_TABLE), key=lambda f: os.path.getmtime(os.path.join(parts.root, COUNTS_TABLE, f)))

    large = folder_bytes(os.path.join(parts.root, COUNTS_TABLE, add(0, first)))
    small = folder_bytes(os.path.join(parts.root, COUNTS_TABLE, add(1, one)))
    assert small < large / 2
    add(0, first)
    add(1, one)
    both = first.unionByName(one)
    assert_same_rows(rows_of(streamed_report(parts, reports.PLATES)), rows_of(reports.report_counts(both, reports.PLATES)))
    # A part that was compacted is in the table already.
    compact_counts(parts)
    assert not parts.write(COUNTS_TABLE, "stream#1", reports.all_report_counts(one, [reports.PLATES]))
    assert_same_rows(rows_of(streamed_report(parts, reports.PLATES)), rows_of(reports.report_counts(both, reports.PLATES)))
