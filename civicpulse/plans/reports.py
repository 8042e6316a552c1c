"""The four count reports over request rows.

* requests per creation day and type (rows with a request number),
* completed requests per completion day (status starting with ``Compl``),
* complaints per license plate (abandoned-vehicle rows with a plate),
* requests per creation day and service area (the four SSA feeds; groups
  whose rows all lack a request number are kept with a count of 0).

Each report is defined once, as a ``ReportDefinition``: which rows take
part, the grouping keys, what is counted, and the published order.  The
single-report functions and the one-pass ``all_report_counts`` used by the
refresh both derive from those definitions.

Null days, types and plates form their own groups; texts are compared
exactly; repeated rows and repeated request numbers each count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.operators.aggregates import count_column, count_rows
from civicpulse.operators.filters import feeds_in, not_null, status_prefix
from civicpulse.operators.ordering import SortSpec, order_by
from civicpulse.schema import (
    COMPLETED_DAY_REPORT,
    COMPLETED_STATUS_PREFIX,
    PLATE_FEED,
    PLATE_REPORT,
    SSA_DAY_REPORT,
    SSA_FEEDS,
    TYPE_DAY_REPORT,
    ReportInfo,
)

# Generic columns of the combined count table: every report key is a day, a
# text or an SSA code.
SLOT_TYPES = {"day": "date", "text": "string", "ssa": "int"}

# The combined count table as written partitioned by report (partition column last).
COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("text", T.StringType()),
    T.StructField("ssa", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("report", T.StringType()),
])


@dataclass(frozen=True)
class ReportDefinition:
    info: ReportInfo
    keep: Callable[[], Column]           # rows that take part
    counted: str | None                  # column whose non-null values count; None = every row
    slots: dict                          # key column -> generic slot ("day", "text", "ssa")
    order: SortSpec
    sought: str | None = None            # column that lookups search for single values

    @property
    def name(self) -> str:
        return self.info.name

    @property
    def keys(self) -> tuple[str, ...]:
        return self.info.key_columns

    @property
    def count_column(self) -> str:
        return self.info.count_column


def report_definitions(ssa_feeds: Sequence[str] = SSA_FEEDS,
                       plate_feed: str = PLATE_FEED) -> tuple[ReportDefinition, ...]:
    """The four report definitions; feed membership is a parameter, the rest is fixed.

    Returns (type per day, completed per day, plates, SSA per day).
    """
    ssa_feeds = tuple(ssa_feeds)
    type_day = ReportDefinition(
        TYPE_DAY_REPORT,
        keep=lambda: not_null("request_id"),
        counted=None,
        slots={"created_date": "day", "request_type": "text"},
        order=(("total_requests", "desc"), ("created_date", "asc"), ("request_type", "asc")),
    )
    completed_day = ReportDefinition(
        COMPLETED_DAY_REPORT,
        keep=lambda: not_null("request_id") & status_prefix("status", COMPLETED_STATUS_PREFIX),
        counted=None,
        slots={"completed_date": "day"},
        order=(("completed_date", "desc"),),
    )
    plates = ReportDefinition(
        PLATE_REPORT,
        keep=lambda: feeds_in([plate_feed]) & not_null("license_plate"),
        counted=None,
        slots={"license_plate": "text"},
        order=(("complaints", "desc"), ("license_plate", "asc")),
        sought="license_plate",
    )
    ssa_day = ReportDefinition(
        SSA_DAY_REPORT,
        keep=lambda: feeds_in(ssa_feeds) & not_null("ssa"),
        counted="request_id",
        slots={"created_date": "day", "ssa": "ssa"},
        order=(("request_count", "desc"), ("created_date", "asc"), ("ssa", "asc")),
    )
    return type_day, completed_day, plates, ssa_day


TYPE_DAY, COMPLETED_DAY, PLATES, SSA_DAY = report_definitions()
# The reports in the order the refresh job reports them.
DEFINITIONS = (TYPE_DAY, COMPLETED_DAY, PLATES, SSA_DAY)


def report_counts(rows: DataFrame, report: ReportDefinition) -> DataFrame:
    """One report's groups and counts, unordered (the form that is stored)."""
    kept = rows.where(report.keep())
    if report.counted:
        return count_column(kept, report.keys, report.counted, report.count_column)
    return count_rows(kept, report.keys, report.count_column)


def ordered(df: DataFrame, report: ReportDefinition) -> DataFrame:
    """A report's rows in its published order."""
    return order_by(df, report.order)


def requests_per_type_day(rows: DataFrame) -> DataFrame:
    """Requests per (created_date, request_type), largest count first."""
    return ordered(report_counts(rows, TYPE_DAY), TYPE_DAY)


def completed_per_day(rows: DataFrame) -> DataFrame:
    """Completed requests per completed_date, newest day first, null day last."""
    return ordered(report_counts(rows, COMPLETED_DAY), COMPLETED_DAY)


def complaints_per_plate(rows: DataFrame) -> DataFrame:
    """Abandoned-vehicle complaints per exact plate text, largest first."""
    return ordered(report_counts(rows, PLATES), PLATES)


def requests_per_ssa_day(rows: DataFrame) -> DataFrame:
    """Requests per (created_date, ssa) over the four SSA feeds; every group kept."""
    return ordered(report_counts(rows, SSA_DAY), SSA_DAY)


def all_report_counts(rows: DataFrame, reports: Sequence[ReportDefinition] = DEFINITIONS) -> DataFrame:
    """Every report's groups in one pass over the request rows.

    Each row is expanded into one entry per report it takes part in, keyed by
    ``(report, day, text, ssa)``; a single aggregation then counts them all.
    The expansion and the partial counts run in the same task, so the shuffle
    carries partial counts only.  Result columns: report, day, text, ssa, n.
    """
    entries = []
    for r in reports:
        slot_values = {slot: F.lit(None).cast(t) for slot, t in SLOT_TYPES.items()}
        for key, slot in r.slots.items():
            slot_values[slot] = F.col(key)
        weight = F.col(r.counted).isNotNull().cast("long") if r.counted else F.lit(1).cast("long")
        entry = F.struct(F.lit(r.name).alias("report"),
                         *[v.alias(s) for s, v in slot_values.items()],
                         weight.alias("w"))
        entries.append(F.when(r.keep(), entry))
    expanded = rows.select(F.inline(F.array(*entries))).where(F.col("report").isNotNull())
    return (expanded.groupBy("report", *SLOT_TYPES)
            .agg(F.sum("w").cast("long").alias("n")))


def add_counts(counts: DataFrame) -> DataFrame:
    """Sums count tables of ``all_report_counts`` that were stacked; groups with a count of 0 stay."""
    return counts.groupBy("report", *SLOT_TYPES).agg(F.sum("n").cast("long").alias("n")).select(*COUNTS_SCHEMA.names)


def split_report(counts: DataFrame, report: ReportDefinition) -> DataFrame:
    """One report's rows, in its own columns, out of ``all_report_counts``."""
    return (counts.where(F.col("report") == report.name)
            .select(*[F.col(report.slots[k]).alias(k) for k in report.keys],
                    F.col("n").alias(report.count_column)))


def searchable(df: DataFrame, report: ReportDefinition) -> DataFrame:
    """A report's rows laid out for storage: a lookup of one value skips the files and pages without it."""
    if report.sought is None:
        return df
    return df.repartitionByRange(report.sought).sortWithinPartitions(report.sought)
