"""The refresh job: request rows in, four stored reports out.

``refresh_reports`` reads the request rows once: one aggregation computes
the groups of all four reports together (see ``reports.all_report_counts``),
its result -- bounded by days, types, areas and plates, never by rows -- is
written under the store as a table partitioned by report, and the four
reports are stored from that table, each reading only its partition.
Losing an executor afterwards never sends the job back to the feeds.

``merge_into_reports`` brings stored reports up to date with a new batch of
request rows by adding its counts to the stored ones.  The merged reports
are committed together with the batch id, so rerunning a failed or repeated
merge skips reports that already have the batch and never counts rows
twice.

``revise_reports`` brings them to an extract that was issued again with
requests added, corrected or withdrawn, and lists what changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.operators.aggregates import merge_counts
from civicpulse.plans.reports import (
    COUNTS_SCHEMA,
    DEFINITIONS,
    ReportDefinition,
    all_report_counts,
    searchable,
    split_report,
)
from civicpulse.schema import ReportInfo
from civicpulse.sources.exports import (
    read_connector,
    read_json_lines,
    report_documents,
    write_connector,
    write_json_lines,
)
from civicpulse.sources.store import ReportStore

CHANGES_SCHEMA = "report string, day date, item string, before long, after long"


def _counts_once(rows: DataFrame, reports: Sequence[ReportDefinition], store: ReportStore) -> DataFrame:
    """Computes every report's groups once and writes them as a table partitioned by report.

    The written table cuts the lineage back to the feeds, and each report
    later reads only its own partition.
    """
    folder = f"{store.root}/_counts/{uuid.uuid4().hex}"
    all_report_counts(rows, reports).write.partitionBy("report").parquet(folder)
    return store.spark.read.schema(COUNTS_SCHEMA).parquet(folder)


def refresh_reports(rows: DataFrame, store: ReportStore,
                    reports: Sequence[ReportDefinition] = DEFINITIONS) -> DataFrame:
    """Recomputes and stores every report; returns ``(report, row_count)`` per report."""
    counts = _counts_once(rows, reports, store)
    store_reports(store, [(r, split_report(counts, r)) for r in reports])
    return refresh_summary(store, reports)


def store_reports(store: ReportStore, contents: Sequence[tuple[ReportDefinition, DataFrame]], batch_id: str | None = None) -> None:
    """Stores whole reports together, laid out so that lookups skip most of them."""
    sought = [r.sought for r, _ in contents if r.sought]
    store.write_many({r.name: searchable(df, r) for r, df in contents}, batch_id, sought)


def refresh_summary(store: ReportStore, reports: Sequence[ReportDefinition] = DEFINITIONS) -> DataFrame:
    """``(report, row_count)`` of the stored reports, in report order."""
    return reduce(DataFrame.unionByName, [store.row_count(r.name, r.info.schema) for r in reports])


def store_report(store: ReportStore, report: ReportDefinition, df: DataFrame) -> DataFrame:
    """Stores ``df`` as the full new contents of ``report`` and returns the stored rows."""
    store_reports(store, [(report, df)])
    return store.read(report.name, report.info.schema)


def read_report(store: ReportStore, report: ReportDefinition) -> DataFrame:
    """The stored rows of ``report`` with its declared columns and types."""
    return store.read(report.name, report.info.schema)


def merge_into_reports(rows: DataFrame, store: ReportStore, batch_id: str,
                       reports: Sequence[ReportDefinition] = DEFINITIONS) -> DataFrame:
    """Adds the counts of a batch of request rows to the stored reports, once per batch id.

    Counts of stored keys grow, new keys are inserted, and groups with a
    count of 0 stay.  Returns ``(report, row_count, total)`` per report.
    """
    pending = [r for r in reports if not store.has_batch(r.name, batch_id)]
    if pending:
        counts = _counts_once(rows, pending, store)
        merged = []
        for r in pending:
            batch = split_report(counts, r)
            if store.latest_version(r.name) is None:
                merged.append((r, batch))
            else:
                merged.append((r, merge_counts([read_report(store, r), batch], r.keys, r.count_column)))
        store_reports(store, merged, batch_id)
    return merge_summary(store, reports)


def merge_summary(store: ReportStore, reports: Sequence[ReportDefinition] = DEFINITIONS) -> DataFrame:
    """``(report, row_count, total)`` of the stored reports, ``total`` summing the count column."""
    parts = [
        read_report(store, r).agg(F.count(F.lit(1)).alias("row_count"),
                                  F.coalesce(F.sum(r.count_column), F.lit(0)).cast("long").alias("total"))
        .select(F.lit(r.name).alias("report"), "row_count", "total")
        for r in reports
    ]
    return reduce(DataFrame.unionByName, parts)


def export_documents(store: ReportStore, folder: str,
                     reports: Sequence[ReportDefinition] = DEFINITIONS) -> DataFrame:
    """Writes every stored report as JSON Lines, one folder per report, and reads them back.

    One job writes all documents, partitioned by report (``report=<name>``
    folders).  Returns ``(report, document)`` rows.
    """
    documents = reduce(DataFrame.unionByName, [
        report_documents(read_report(store, r), r.info).select(F.lit(r.name).alias("report"), "document")
        for r in reports
    ])
    write_json_lines(documents, folder, partition_by="report")
    return read_json_lines(store.spark, folder).select("report", "document")


def common_rows(df: DataFrame, info: ReportInfo) -> DataFrame:
    """A report's rows in the columns that all reports share: ``report, day, item, total``.

    ``day`` and ``item`` are null where the report has no day or nothing but days.
    """
    slots = {"day": F.lit(None).cast("date"), "item": F.lit(None).cast("string")}
    for f in info.schema.fields:
        if f.name != info.count_column:
            slots["day" if isinstance(f.dataType, T.DateType) else "item"] = F.col(f.name)
    return df.select(F.lit(info.name).alias("report"), slots["day"].alias("day"),
                     slots["item"].cast("string").alias("item"), F.col(info.count_column).alias("total"))


def publish_reports(rows: DataFrame, store: ReportStore, data_format: str, options: dict[str, str],
                    reports: Sequence[ReportDefinition] = DEFINITIONS) -> DataFrame:
    """Computes every report, saves it through a Spark data source and loads all of them back.

    ``data_format`` and ``options`` name the database; the option ``report``
    names each report there, whose earlier contents are replaced.  ``store``
    only holds the counts while they are saved.  Returns ``common_rows``.
    """
    counts = _counts_once(rows, reports, store)
    published = []
    for r in reports:
        named = {**options, "report": r.name}
        write_connector(split_report(counts, r), data_format, named)
        published.append(common_rows(read_connector(store.spark, data_format, named, r.info), r.info))
    return reduce(DataFrame.unionByName, published)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report rows whose count differs between two results in ``common_rows`` form, or that only one has.

    Null days and items match each other.  ``before`` and ``after`` are null
    where a report lacks the row.
    """
    keys = ("report", "day", "item")
    none = F.lit(None).cast("long")
    sides = before.select(*keys, F.col("total").alias("before"), none.alias("after")).unionByName(
        after.select(*keys, none.alias("before"), F.col("total").alias("after")))
    both = sides.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return both.where(~F.col("before").eqNullSafe(F.col("after")))


def revise_reports(rows: DataFrame, store: ReportStore,
                   reports: Sequence[ReportDefinition] = DEFINITIONS) -> DataFrame:
    """Brings the stored reports to a reissued extract and returns every report row that changed.

    ``rows`` are all request rows of the reissued extract, so report rows that
    no longer occur go.  The changes are written before the reports are, and all
    reports become visible together: a run that stops in between leaves the old
    reports, and a repeated one finds the same changes.  Reports that stay as
    they are aren't written again.
    """
    counts = _counts_once(rows, reports, store)
    revised = {r.name: split_report(counts, r) for r in reports}
    new = reduce(DataFrame.unionByName, [common_rows(revised[r.name], r.info) for r in reports])
    stored = [common_rows(read_report(store, r), r.info) for r in reports if store.latest_version(r.name) is not None]
    old = reduce(DataFrame.unionByName, stored, new.limit(0))
    folder = f"{store.root}/_changes/{uuid.uuid4().hex}"
    changed_rows(old, new).write.parquet(folder)
    changes = store.spark.read.schema(CHANGES_SCHEMA).parquet(folder)
    touched = {row["report"] for row in changes.select("report").distinct().collect()}
    pending = [(r, revised[r.name]) for r in reports if r.name in touched or store.latest_version(r.name) is None]
    if pending:
        store_reports(store, pending)
    return changes
