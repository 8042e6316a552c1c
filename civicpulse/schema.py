"""Canonical columns, the feed catalog and the report catalog.

Everything the jobs need to know about the inputs is data here, so a different
set of feed tables only needs a different catalog, not different code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Feeds
# ---------------------------------------------------------------------------

# The eleven request feeds of the city's service-request system.
ABANDONED_VEHICLES = "abandoned-vehicles"
ALLEY_LIGHTS_OUT = "alley-lights-out"
GARBAGE_CARTS = "garbage-carts"
GRAFFITI_REMOVAL = "graffiti-removal"
POT_HOLES_REPORTED = "pot-holes-reported"
RODENT_BAITING = "rodent-baiting"
SANITATION_CODE = "sanitation-code"
STREET_LIGHTS_ALL_OUT = "street-lights-all-out"
STREET_LIGHTS_ONE_OUT = "street-lights-one-out"
TREE_DEBRIS = "tree-debris"
TREE_TRIMS = "tree-trims"

ALL_FEEDS = (
    ABANDONED_VEHICLES, ALLEY_LIGHTS_OUT, GARBAGE_CARTS, GRAFFITI_REMOVAL,
    POT_HOLES_REPORTED, RODENT_BAITING, SANITATION_CODE, STREET_LIGHTS_ALL_OUT,
    STREET_LIGHTS_ONE_OUT, TREE_DEBRIS, TREE_TRIMS,
)

# Feeds whose service-area (SSA) code feeds the per-area report.  The list is
# fixed: an SSA column in any other feed is ignored.
SSA_FEEDS = (ABANDONED_VEHICLES, GARBAGE_CARTS, GRAFFITI_REMOVAL, POT_HOLES_REPORTED)

# The only feed whose license plates feed the plate report.
PLATE_FEED = ABANDONED_VEHICLES

# Canonical field -> raw column name in the feed tables.
RAW_FIELDS = {
    "request_id": "request_number",
    "request_type": "request_type",
    "status": "status",
    "created_date": "creation_date",
    "completed_date": "completion_date",
    "ssa": "ssa",
    "license_plate": "license_plate",
}

# Raw request rows: every used input column as text, plus the feed name.
RAW_COLUMNS = ("feed", "request_number", "request_type", "status",
               "creation_date", "completion_date", "ssa", "license_plate")

RAW_REQUEST_SCHEMA = T.StructType([T.StructField(c, T.StringType(), c != "feed") for c in RAW_COLUMNS])


@dataclass(frozen=True)
class FeedTable:
    """One input table and how its rows map to feeds.

    ``feed`` names the single feed of the table; when it is ``None`` the table
    stacks several feeds and ``feed_column`` holds each row's feed.
    ``optional`` columns become typed nulls when the table lacks them; every
    other used column is required and its absence is an error naming the table.
    """

    name: str
    feed: str | None = None
    feed_column: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def used_columns(self) -> tuple[str, ...]:
        cols = [RAW_FIELDS[f] for f in RAW_FIELDS]
        if self.feed_column:
            cols = [self.feed_column] + cols
        return tuple(cols)

    @property
    def required_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.used_columns if c not in self.optional)


# The five tables the eleven feeds arrive in.
FEED_TABLES = (
    FeedTable("vehicle_reports", feed=ABANDONED_VEHICLES),
    FeedTable("cart_requests", feed=GARBAGE_CARTS, optional=("license_plate",)),
    FeedTable("graffiti_requests", feed=GRAFFITI_REMOVAL, optional=("license_plate",)),
    FeedTable("pothole_requests", feed=POT_HOLES_REPORTED, optional=("license_plate",)),
    FeedTable("street_requests", feed_column="feed", optional=("license_plate", "ssa")),
)

FEED_TABLES_BY_NAME = {t.name: t for t in FEED_TABLES}

# Tables that can hold rows of the SSA feeds / the plate feed.
SSA_TABLES = ("vehicle_reports", "cart_requests", "graffiti_requests", "pothole_requests")
PLATE_TABLES = ("vehicle_reports",)
# The table that holds the feeds of dark lights.
LIGHT_TABLES = ("street_requests",)


class FeedSchemaError(ValueError):
    """A feed table or folder lacks a column the loader needs."""


# ---------------------------------------------------------------------------
# Request rows
# ---------------------------------------------------------------------------

REQUEST_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType(), False),
    T.StructField("request_id", T.StringType(), True),
    T.StructField("request_type", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("created_date", T.DateType(), True),
    T.StructField("completed_date", T.DateType(), True),
    T.StructField("ssa", T.IntegerType(), True),
    T.StructField("license_plate", T.StringType(), True),
])

# Where a request arose, as columns that every feed table has; jobs about places read them as well.
PLACE_SCHEMA = T.StructType([
    T.StructField("street_address", T.StringType(), True),
    T.StructField("ward", T.IntegerType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])

# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class ReportInfo:
    """A stored report: its name in the store, its columns and its document layout.

    ``document_fields`` maps each column to the field name the lookup service
    publishes in JSON documents.
    """

    name: str
    schema: T.StructType
    count_column: str
    document_fields: dict = field(default_factory=dict)

    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if f.name != self.count_column)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TYPE_DAY_REPORT = ReportInfo(
    "totalRequestsPerTypeAndDay",
    _schema(("created_date", T.DateType()), ("request_type", T.StringType()), ("total_requests", T.LongType())),
    "total_requests",
    {"created_date": "Creation Date", "request_type": "Type of Service Request", "total_requests": "Total Requests"},
)
COMPLETED_DAY_REPORT = ReportInfo(
    "completedRequestsPerDay",
    _schema(("completed_date", T.DateType()), ("completed_requests", T.LongType())),
    "completed_requests",
    {"completed_date": "Completion Date", "completed_requests": "Completed Requests Num"},
)
PLATE_REPORT = ReportInfo(
    "licensePlates",
    _schema(("license_plate", T.StringType()), ("complaints", T.LongType())),
    "complaints",
    {"license_plate": "License Plate", "complaints": "Number of complaints"},
)
SSA_DAY_REPORT = ReportInfo(
    "top5Ssa",
    _schema(("created_date", T.DateType()), ("ssa", T.IntegerType()), ("request_count", T.LongType())),
    "request_count",
    {"created_date": "Creation Date", "ssa": "SSA", "request_count": "Service Request Count"},
)

# The lookup service's default completion range, both ends included.
DEFAULT_RANGE_START = "2011-01-01"
DEFAULT_RANGE_END = "2018-11-06"

# Status texts that count as completed start with this prefix, case-sensitively.
COMPLETED_STATUS_PREFIX = "Compl"

# Series names used by the chart data.
TYPES_SERIES_NAME = "Type of Request"
PLATES_SERIES_NAME = "License Plate"
SSA_LABEL_PREFIX = "SSA "
