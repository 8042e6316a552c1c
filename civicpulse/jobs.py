"""Job entry points.

Every job takes a ``SparkSession`` and the folder that holds the feed tables
(``<tables_dir>/<table>.parquet``), plus keyword arguments with documented
defaults, and returns a lazy DataFrame.  Jobs that store tables write them
under a new folder below the cluster's ``spark.checkpoint.dir`` unless a
``store`` root is given.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.plans import (
    completions,
    forecast,
    lookups,
    outages,
    places,
    plates,
    quality,
    rankings,
    records,
    refresh,
    reports,
    series,
    sketches,
    timeliness,
)
from civicpulse.schema import DEFAULT_RANGE_END, DEFAULT_RANGE_START, LIGHT_TABLES, PLATE_TABLES, REQUEST_SCHEMA, SSA_TABLES
from civicpulse.sources.exports import read_series_csv, write_csv
from civicpulse.sources.database import report_database
from civicpulse.sources.feeds import feed_table_paths, load_located_rows, load_request_rows, read_raw_feeds
from civicpulse.sources.parts import PartStore
from civicpulse.sources.store import ReportStore, scratch_folder
from civicpulse.streaming.jobs import (
    add_stream_to_reports,
    append_request_rows,
    merge_stream_into_reports,
    settle_reports,
    streamed_report,
)
from civicpulse.streaming.sources import request_row_stream

# Example arguments of the lookup jobs.
EXAMPLE_START = "2018-10-20"
EXAMPLE_END = "2018-11-10"
EXAMPLE_DAY = "2018-11-01"
EXAMPLE_SSA = 33
EXAMPLE_MIN_COMPLAINTS = 5
EXAMPLE_PLATE = "ZX4481K"
EXAMPLE_CUTOFF = "2018-09-30"


def _rows(spark: SparkSession, tables_dir: str, tables=None) -> DataFrame:
    return load_request_rows(spark, tables_dir, tables)


# -- loading ----------------------------------------------------------------

def request_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of all eleven feeds (not stored)."""
    return _rows(spark, tables_dir)


# -- reports ----------------------------------------------------------------

def requests_per_type_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per creation day and type over all feeds, largest first."""
    return reports.requests_per_type_day(_rows(spark, tables_dir))


def completed_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed requests per completion day over all feeds, newest first."""
    return reports.completed_per_day(_rows(spark, tables_dir))


def complaints_per_plate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abandoned-vehicle complaints per plate, largest first (reads the vehicle table only)."""
    return reports.complaints_per_plate(_rows(spark, tables_dir, PLATE_TABLES))


def requests_per_ssa_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per creation day and SSA over the four SSA feeds (reads their four tables)."""
    return reports.requests_per_ssa_day(_rows(spark, tables_dir, SSA_TABLES))


def _report(spark, tables_dir, definition, tables, store):
    # Lookups read the stored report when a store is given (the serving
    # path: no feed scan per lookup), otherwise they count the feeds afresh.
    if store:
        return refresh.read_report(ReportStore(spark, store), definition)
    return reports.report_counts(_rows(spark, tables_dir, tables), definition)


def _type_day(spark, tables_dir, store=None):
    return _report(spark, tables_dir, reports.TYPE_DAY, None, store)


def _completed(spark, tables_dir, store=None):
    return _report(spark, tables_dir, reports.COMPLETED_DAY, None, store)


def _plates(spark, tables_dir, store=None):
    return _report(spark, tables_dir, reports.PLATES, PLATE_TABLES, store)


def _ssa_day(spark, tables_dir, store=None):
    return _report(spark, tables_dir, reports.SSA_DAY, SSA_TABLES, store)


# -- lookups ----------------------------------------------------------------

def completed_default_range(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Completed requests per day from 2011-01-01 to 2018-11-06."""
    return lookups.completed_default_range(_completed(spark, tables_dir, store))


def completed_in_range(spark: SparkSession, tables_dir: str, start: str = EXAMPLE_START,
                       end: str = EXAMPLE_END, store: str | None = None) -> DataFrame:
    """Completed requests per day between two days, both included."""
    return lookups.completed_in_range(_completed(spark, tables_dir, store), start, end)


def completed_lookup(spark: SparkSession, tables_dir: str, start: str | None = " ",
                     end: str | None = None, store: str | None = None) -> DataFrame:
    """The completion timeline's entry point; blank arguments give the default range."""
    return lookups.completed_lookup(_completed(spark, tables_dir, store), start, end)


def types_on_day(spark: SparkSession, tables_dir: str, day: str = EXAMPLE_DAY,
                 store: str | None = None) -> DataFrame:
    """Every request type of one creation day, largest first."""
    return lookups.types_on_day(_type_day(spark, tables_dir, store), day)


def top_ssa_overall(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The five busiest (day, SSA) pairs."""
    return lookups.top_ssa_overall(_ssa_day(spark, tables_dir, store))


def top_ssa_on_day(spark: SparkSession, tables_dir: str, day: str = EXAMPLE_DAY,
                   store: str | None = None) -> DataFrame:
    """The five busiest SSAs of one day."""
    return lookups.top_ssa_on_day(_ssa_day(spark, tables_dir, store), day)


def top_days_for_ssa(spark: SparkSession, tables_dir: str, ssa: int = EXAMPLE_SSA,
                     store: str | None = None) -> DataFrame:
    """The five busiest days of one SSA."""
    return lookups.top_days_for_ssa(_ssa_day(spark, tables_dir, store), ssa)


def top_ssa_lookup(spark: SparkSession, tables_dir: str, day: str | None = EXAMPLE_DAY,
                   ssa: int | None = EXAMPLE_SSA, store: str | None = None) -> DataFrame:
    """The busiest-area entry point; the SSA overrides the day."""
    return lookups.top_ssa_lookup(_ssa_day(spark, tables_dir, store), day, ssa)


def plates_min_complaints(spark: SparkSession, tables_dir: str,
                          min_complaints: int = EXAMPLE_MIN_COMPLAINTS, store: str | None = None) -> DataFrame:
    """Plates with at least a number of complaints, largest first."""
    return lookups.plates_min_complaints(_plates(spark, tables_dir, store), min_complaints)


def plate_lookup(spark: SparkSession, tables_dir: str, plate: str = EXAMPLE_PLATE,
                 store: str | None = None) -> DataFrame:
    """The complaint count of one exact plate."""
    return lookups.plate_lookup(_plates(spark, tables_dir, store), plate)


def plates_lookup(spark: SparkSession, tables_dir: str, plate: str | None = EXAMPLE_PLATE,
                  min_complaints: int | None = EXAMPLE_MIN_COMPLAINTS, store: str | None = None) -> DataFrame:
    """The plate entry point; an exact plate overrides the threshold."""
    return lookups.plates_lookup(_plates(spark, tables_dir, store), plate, min_complaints)


# -- stored tables ----------------------------------------------------------

def _store(spark: SparkSession, store: str | None, label: str) -> ReportStore:
    return ReportStore(spark, store or scratch_folder(spark, label))


REQUEST_ROWS_TABLE = "requestRows"
FILLED_ROWS_TABLE = "filledRequestRows"
PROFILE_TABLE = "feedProfile"
QUARANTINE_TABLE = "unparsedValues"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("request_number", T.StringType()),
    T.StructField("field", T.StringType()), T.StructField("raw_text", T.StringType()),
])


def load_feeds(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Loads all feeds into request rows, stores them as a table and returns the stored rows."""
    target = _store(spark, store, "request-rows")
    target.write(REQUEST_ROWS_TABLE, _rows(spark, tables_dir))
    return target.read(REQUEST_ROWS_TABLE, REQUEST_SCHEMA)


def refresh_reports(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The whole batch job: load feeds once, store the four reports, one row count per report."""
    return refresh.refresh_reports(_rows(spark, tables_dir), _store(spark, store, "reports"))


def report_overwrite(spark: SparkSession, tables_dir: str, store: str | None = None,
                     before: str = "2015-01-01") -> DataFrame:
    """Stores the plate report, then stores it again over rows created before a day; reads it back."""
    target = _store(spark, store, "overwrite")
    rows = _rows(spark, tables_dir, PLATE_TABLES)
    refresh.store_report(target, reports.PLATES, reports.report_counts(rows, reports.PLATES))
    cutoff = _dt.date.fromisoformat(before)
    earlier = rows.where(F.col("created_date") < F.lit(cutoff))
    return refresh.store_report(target, reports.PLATES, reports.report_counts(earlier, reports.PLATES))


def report_scan(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Runs the refresh, then opens the stored per-area report with its declared columns."""
    target = _store(spark, store, "reports")
    refresh.refresh_reports(_rows(spark, tables_dir), target)
    return refresh.read_report(target, reports.SSA_DAY)


def report_json_export(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Runs the refresh and exports every stored report row as a JSON document."""
    target = _store(spark, store, "reports")
    refresh.refresh_reports(_rows(spark, tables_dir), target)
    return refresh.export_documents(target, f"{target.root}/_export/json")


def feed_profile(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Profiles every feed before a refresh and stores the profile next to the reports.

    """
    target = _store(spark, store, "reports")
    target.write(PROFILE_TABLE, quality.feed_profile(spark, feed_table_paths(tables_dir)))
    return target.read(PROFILE_TABLE)


def quarantine_unparsed(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stores every raw day or SSA text the loader turns into null, with its feed and request number."""
    target = _store(spark, store, "reports")
    raw = read_raw_feeds(spark, feed_table_paths(tables_dir))
    target.write(QUARANTINE_TABLE, quality.quarantine_unparsed(raw))
    return target.read(QUARANTINE_TABLE, QUARANTINE_SCHEMA)


# -- rankings ---------------------------------------------------------------

def top_ssa_each_day(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every day's five busiest SSAs, ranked."""
    return rankings.top_ssa_each_day(_ssa_day(spark, tables_dir, store))


def top_days_each_ssa(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every SSA's five busiest days, ranked."""
    return rankings.top_days_each_ssa(_ssa_day(spark, tables_dir, store))


def types_ranked_each_day(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every type of every day with its rank in the day."""
    return rankings.types_ranked_each_day(_type_day(spark, tables_dir, store))


# -- data checks ------------------------------------------------------------

def duplicate_request_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request numbers found in two or more rows across the feeds."""
    return quality.duplicate_request_numbers(_rows(spark, tables_dir))


def plate_variants(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Plates written in several ways (same trimmed, upper-case form)."""
    return quality.plate_variants(_plates(spark, tables_dir, store))


def type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request types written in several ways (same folded, upper-case form)."""
    return quality.type_variants(_rows(spark, tables_dir))


def plate_report_normalized(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Complaints per plate regardless of case and surrounding white space, largest first."""
    return plates.plate_report_normalized(_plates(spark, tables_dir, store))


def plate_misreads(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Pairs of plates that differ by one character, likely one vehicle whose complaints are split."""
    return plates.plate_misreads(_plates(spark, tables_dir, store))


# -- records ----------------------------------------------------------------

def request_records(spark: SparkSession, tables_dir: str, store: str | None = None,
                    extract: str | None = None) -> DataFrame:
    """Merges the tables as one more extract into the stored records; one current record per request.

    ``extract`` names the extract, by default after its folder; merging it again replaces it.
    """
    target = PartStore(spark, store or scratch_folder(spark, "records"))
    return records.merge_extract(target, extract or tables_dir, _rows(spark, tables_dir))


def publish_reports(spark: SparkSession, tables_dir: str, data_format: str | None = None,
                    options: dict[str, str] | None = None, store: str | None = None) -> DataFrame:
    """Runs the refresh into a database that a Spark data source writes, and loads the reports back.

    ``data_format`` and ``options`` name the database; without them the
    library's own data source keeps one under ``store``.
    """
    work = _store(spark, store, "publish")
    if data_format is None:
        source = report_database(f"{work.root}/_database")
        spark.dataSource.register(source)
        data_format, options = source.name(), {"database": "service-requests"}
    return refresh.publish_reports(_rows(spark, tables_dir), work, data_format, options or {})


# -- places -----------------------------------------------------------------

def requests_per_ward_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per creation day and ward over all feeds, largest first."""
    return places.requests_per_ward_day(load_located_rows(spark, tables_dir, places=["ward"]))


def map_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per map cell and feed at three zoom levels."""
    return places.map_cells(load_located_rows(spark, tables_dir, places=["latitude", "longitude"]))


def address_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests about the same problem at one address grouped into incidents."""
    return places.address_incidents(load_located_rows(spark, tables_dir, places=["street_address"]))


def fill_missing_areas(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stores the request rows with missing service areas and wards taken from their address; returns them."""
    target = _store(spark, store, "request-rows")
    target.write(FILLED_ROWS_TABLE, places.fill_missing_areas(
        load_located_rows(spark, tables_dir, places=["street_address", "ward"])))
    return target.read(FILLED_ROWS_TABLE)


def light_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of dark street and alley lights that are close in place and time, grouped into outages."""
    return outages.light_outages(load_located_rows(spark, tables_dir, LIGHT_TABLES, ["latitude", "longitude"]))


# -- forecast ---------------------------------------------------------------

def forecast_requests(spark: SparkSession, tables_dir: str, first: str = DEFAULT_RANGE_START,
                      last: str = DEFAULT_RANGE_END) -> DataFrame:
    """Four weeks of daily requests per feed forecast from the days up to ``last``, beside what came."""
    return forecast.forecast_requests(_rows(spark, tables_dir), _dt.date.fromisoformat(first), _dt.date.fromisoformat(last))


def predict_completions(spark: SparkSession, tables_dir: str, cutoff: str = EXAMPLE_CUTOFF,
                        store: str | None = None) -> DataFrame:
    """The chance of each request open at the end of ``cutoff`` to be completed within 30 days, and what came.

    With ``store`` the records stored there are used, otherwise those of the tables.
    """
    known = (records.current_records(PartStore(spark, store)) if store
             else records.records_of(_rows(spark, tables_dir)))
    return completions.predict_completions(known, _dt.date.fromisoformat(cutoff))


def revise_reports(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Brings the stored reports to the tables as reissued; every report row that changed."""
    return refresh.revise_reports(_rows(spark, tables_dir), _store(spark, store, "revise"))


# -- timeliness -------------------------------------------------------------

def open_backlog_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day, the requests opened, closed and still open at the end of the day."""
    return timeliness.open_backlog_per_day(_rows(spark, tables_dir))


def completion_days_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from creation to completion per request type (count, mean, median, 90th percentile, max)."""
    return timeliness.completion_days_per_type(_rows(spark, tables_dir))


# -- sketches ---------------------------------------------------------------

def approx_distinct_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct abandoned-vehicle plates."""
    return sketches.approx_distinct_plates(_rows(spark, tables_dir, PLATE_TABLES))


def approx_plate_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates with at least one percent of all complaints, with estimated counts."""
    return sketches.plate_heavy_hitters(_rows(spark, tables_dir, PLATE_TABLES))


# -- chart series -----------------------------------------------------------

def series_completed(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Completion timeline points of the default range, oldest first."""
    return series.completed_series(lookups.completed_default_range(_completed(spark, tables_dir, store)))


def series_completed_in_range(spark: SparkSession, tables_dir: str, start: str = EXAMPLE_START,
                              end: str = EXAMPLE_END, store: str | None = None) -> DataFrame:
    """Completion timeline points of a given range, oldest first."""
    return series.completed_series(lookups.completed_in_range(_completed(spark, tables_dir, store), start, end))


def series_completed_recent(spark: SparkSession, tables_dir: str, months: int = 3,
                            store: str | None = None) -> DataFrame:
    """The last months of the default-range timeline, ending at its latest day."""
    return series.recent_completed(lookups.completed_default_range(_completed(spark, tables_dir, store)), months)


def series_types(spark: SparkSession, tables_dir: str, day: str = EXAMPLE_DAY,
                 store: str | None = None) -> DataFrame:
    """Bars of one day's request types, smallest first."""
    return series.types_series(lookups.types_on_day(_type_day(spark, tables_dir, store), day))


def series_plates(spark: SparkSession, tables_dir: str, min_complaints: int = EXAMPLE_MIN_COMPLAINTS,
                  store: str | None = None) -> DataFrame:
    """Bars of plates with at least a number of complaints, smallest first."""
    return series.plates_series(lookups.plates_min_complaints(_plates(spark, tables_dir, store), min_complaints))


def series_ssa_on_day(spark: SparkSession, tables_dir: str, day: str = EXAMPLE_DAY,
                      store: str | None = None) -> DataFrame:
    """Bars of one day's busiest SSAs, named after the day."""
    return series.ssa_on_day_series(lookups.top_ssa_on_day(_ssa_day(spark, tables_dir, store), day))


def series_top_ssa_overall(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bars of the busiest (day, SSA) pairs, each named after its own day."""
    return series.top_ssa_overall_series(lookups.top_ssa_overall(_ssa_day(spark, tables_dir, store)))


def series_days_for_ssa(spark: SparkSession, tables_dir: str, ssa: int = EXAMPLE_SSA,
                        store: str | None = None) -> DataFrame:
    """Bars of one SSA's busiest days, named after the SSA."""
    return series.days_for_ssa_series(lookups.top_days_for_ssa(_ssa_day(spark, tables_dir, store), ssa))


def series_csv_export(spark: SparkSession, tables_dir: str, min_complaints: int = EXAMPLE_MIN_COMPLAINTS,
                      folder: str | None = None, store: str | None = None) -> DataFrame:
    """Writes the plate bars as header CSV files and reads them back."""
    target = folder or f"{scratch_folder(spark, 'export')}/series_plates"
    write_csv(series.plates_series(lookups.plates_min_complaints(_plates(spark, tables_dir, store), min_complaints)),
              target)
    return read_series_csv(spark, target)


# -- streaming --------------------------------------------------------------
# These jobs read the tables as streams until all present files are
# processed (an "available now" trigger) and return the maintained result.
# The same functions in ``civicpulse.streaming`` run continuously with a
# processing-time trigger.

def stream_load_feeds(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Appends streamed request rows to a table exactly once; returns the table."""
    root = store or scratch_folder(spark, "stream-load")
    target = f"{root}/{REQUEST_ROWS_TABLE}"
    query = append_request_rows(request_row_stream(spark, feed_table_paths(tables_dir)), target,
                                f"{root}/_checkpoints/{REQUEST_ROWS_TABLE}")
    query.awaitTermination()
    return spark.read.schema(REQUEST_SCHEMA).parquet(target)


def _maintained(spark: SparkSession, tables_dir: str, definitions, tables, store: str | None,
                merge: bool) -> ReportStore | PartStore:
    root = store or scratch_folder(spark, "stream-reports")
    rows = request_row_stream(spark, feed_table_paths(tables_dir, tables))
    target, start = (ReportStore, merge_stream_into_reports) if merge else (PartStore, add_stream_to_reports)
    target = target(spark, root)
    # A checkpoint belongs to one query, so each set of reports and mode has its own.
    name = "-".join([*(d.name for d in definitions), "merged" if merge else "added"])
    query = start(rows, target, f"{target.root}/_checkpoints/{name}", definitions)
    query.awaitTermination()
    return target


def _maintained_report(spark, tables_dir, definition, tables, store, merge) -> DataFrame:
    target = _maintained(spark, tables_dir, [definition], tables, store, merge)
    stored = refresh.read_report(target, definition) if merge else streamed_report(target, definition)
    return reports.ordered(stored, definition)


# Each micro-batch is stored as a part of its own, which reading adds up.
# ``merge=True`` merges it into the whole stored reports instead, so that
# lookups can read them at any time, but then every micro-batch rewrites them.

def stream_requests_per_type_day(spark: SparkSession, tables_dir: str, store: str | None = None,
                                 merge: bool = False) -> DataFrame:
    """Requests per creation day and type, kept current from streamed feeds."""
    return _maintained_report(spark, tables_dir, reports.TYPE_DAY, None, store, merge)


def stream_completed_per_day(spark: SparkSession, tables_dir: str, store: str | None = None,
                             merge: bool = False) -> DataFrame:
    """Completed requests per day, kept current from streamed feeds."""
    return _maintained_report(spark, tables_dir, reports.COMPLETED_DAY, None, store, merge)


def stream_complaints_per_plate(spark: SparkSession, tables_dir: str, store: str | None = None,
                                merge: bool = False) -> DataFrame:
    """Complaints per plate, kept current from the streamed vehicle table."""
    return _maintained_report(spark, tables_dir, reports.PLATES, PLATE_TABLES, store, merge)


def stream_requests_per_ssa_day(spark: SparkSession, tables_dir: str, store: str | None = None,
                                merge: bool = False) -> DataFrame:
    """Requests per creation day and SSA, kept current from the four streamed SSA tables."""
    return _maintained_report(spark, tables_dir, reports.SSA_DAY, SSA_TABLES, store, merge)


def stream_refresh_reports(spark: SparkSession, tables_dir: str, store: str | None = None,
                           merge: bool = False) -> DataFrame:
    """All four stored reports kept current by one streaming query; row count per report."""
    target = _maintained(spark, tables_dir, reports.DEFINITIONS, None, store, merge)
    if not merge:
        parts, target = target, ReportStore(spark, target.root)
        settle_reports(parts, target)
    return refresh.refresh_summary(target)
