"""Reading feed tables into request rows.

A feed table is read alone, bound to the loader by column *name* (never by
position), and projected to the used columns only, so the Parquet scan reads
just those columns.  All tables are then stacked with ``unionByName`` into one
table of raw request rows (text as written) and parsed into typed request
rows.  Nothing here triggers a job except reading a Parquet footer or a CSV
header to check the columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.functions.parsing import blank_to_null, parse_day, parse_ssa
from civicpulse.schema import (
    FEED_TABLES,
    FEED_TABLES_BY_NAME,
    PLACE_SCHEMA,
    RAW_COLUMNS,
    FeedSchemaError,
    FeedTable,
)

# Options for reading header CSV files as they are written: every character
# and all white space kept, doubled quotes inside quoted fields, quoted line
# breaks, and a check that every file's header matches the folder's columns.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
}


def feed_table_paths(tables_dir: str, tables: Iterable[str] | None = None) -> dict[str, str]:
    """Paths ``<tables_dir>/<table>.parquet`` for the catalog's tables (or the named ones)."""
    names = list(tables) if tables is not None else [t.name for t in FEED_TABLES]
    base = tables_dir.rstrip("/")
    return {name: f"{base}/{name}.parquet" for name in names}


def _resolve(columns: Iterable[str]) -> dict[str, str]:
    # Spark resolves column names case-insensitively by default; so do we.
    return {c.lower(): c for c in columns}


def check_columns(columns: Iterable[str], table: FeedTable, source: str) -> dict[str, str]:
    """Raises ``FeedSchemaError`` naming ``source`` when a required column is missing."""
    present = _resolve(columns)
    missing = [c for c in table.required_columns if c.lower() not in present]
    if missing:
        raise FeedSchemaError(f"{source}: missing column(s) {', '.join(missing)} needed for {table.name}")
    return present


def select_raw(df: DataFrame, table: FeedTable, source: str, keep: Iterable[str] = ()) -> DataFrame:
    """Projects one feed table to the raw request columns, by name, as text.

    Columns named in ``keep`` are carried along unchanged after them.
    """
    present = check_columns(df.columns, table, source)
    if table.feed is not None:
        feed = F.lit(table.feed)
    else:
        feed = F.col(f"`{present[table.feed_column.lower()]}`")
    cols = [feed.cast("string").alias("feed")]
    for raw in RAW_COLUMNS[1:]:
        if raw.lower() in present:
            cols.append(F.col(f"`{present[raw.lower()]}`").cast("string").alias(raw))
        else:
            cols.append(F.lit(None).cast("string").alias(raw))
    return df.select(*cols, *[F.col(f"`{k}`") for k in keep])


def read_feed_table(spark: SparkSession, path: str, table: FeedTable | str,
                    keep: Iterable[str] = ()) -> DataFrame:
    """Raw request rows of one Parquet feed table.

    The footer schema is only used to check the columns and their types; the
    scan itself uses a declared schema of the used columns, so nothing else is
    read.  Columns named in ``keep`` are read too and follow unchanged.
    """
    table = FEED_TABLES_BY_NAME[table] if isinstance(table, str) else table
    keep = tuple(keep)
    file_schema = spark.read.parquet(path).schema
    present = check_columns(file_schema.fieldNames(), table, table.name)
    if absent := [c for c in keep if c.lower() not in present]:
        raise FeedSchemaError(f"{table.name}: missing column(s) {', '.join(absent)}")
    by_name = {f.name: f for f in file_schema.fields}
    declared = T.StructType([
        T.StructField(by_name[present[c.lower()]].name, by_name[present[c.lower()]].dataType, True)
        for c in (*table.used_columns, *keep) if c.lower() in present
    ])
    return select_raw(spark.read.schema(declared).parquet(path), table, table.name, keep)


def read_feed_csv(spark: SparkSession, folder: str, table: FeedTable | str, **options: str) -> DataFrame:
    """Raw request rows of one feed table staged as header CSV files in ``folder``.

    Columns bind by header name.  Every value is read as text, so no
    inference pass runs and digit strings such as ``007`` keep their zeros.
    """
    table = FEED_TABLES_BY_NAME[table] if isinstance(table, str) else table
    df = spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(folder)
    return select_raw(df, table, folder)


def scan_csv(spark: SparkSession, path: str, infer_types: bool = True, **options: str) -> DataFrame:
    """Opens a header CSV file or folder with column types inferred, for exploration.

    Inference costs an extra pass over the data and may merge ``007`` with
    ``7``; the loaders read text instead.
    """
    opts = {**CSV_READ_OPTIONS, "inferSchema": str(bool(infer_types)).lower(), "enforceSchema": "true", **options}
    return spark.read.options(**opts).csv(path)


def union_raw(parts: Iterable[DataFrame]) -> DataFrame:
    """Stacks raw request rows of several tables; repeats are kept."""
    return reduce(DataFrame.unionByName, list(parts))


def read_raw_feeds(spark: SparkSession, paths: Mapping[str, str],
                   catalog: Mapping[str, FeedTable] = FEED_TABLES_BY_NAME,
                   keep: Iterable[str] = ()) -> DataFrame:
    """Raw request rows of every Parquet table in ``paths`` (table name -> path).

    ``catalog`` describes each table (its feed and optional columns); another
    set of feed tables needs only another catalog.  The tables' footers are
    read concurrently (each is a small Spark job), so planning takes about as
    long as for one table.
    """
    items = list(paths.items())
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        parts = list(pool.map(lambda item: read_feed_table(spark, item[1], catalog[item[0]], keep), items))
    return union_raw(parts)


def read_raw_feeds_csv(spark: SparkSession, folders: Mapping[str, str],
                       catalog: Mapping[str, FeedTable] = FEED_TABLES_BY_NAME, **options: str) -> DataFrame:
    """Raw request rows of every CSV folder in ``folders`` (table name -> folder)."""
    return union_raw(read_feed_csv(spark, f, catalog[name], **options) for name, f in folders.items())


def to_request_rows(raw: DataFrame, keep: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Parses raw request rows into typed request rows.

    Texts are kept as written except that empty text becomes null; days and
    SSA codes that do not follow the rules become null (the row is kept).
    ``keep`` names further columns of ``raw`` and their types; what a value's
    type can't hold becomes null.
    """
    return raw.select(
        F.col("feed"),
        blank_to_null("request_number").alias("request_id"),
        blank_to_null("request_type").alias("request_type"),
        blank_to_null("status").alias("status"),
        parse_day("creation_date").alias("created_date"),
        parse_day("completion_date").alias("completed_date"),
        parse_ssa("ssa").alias("ssa"),
        blank_to_null("license_plate").alias("license_plate"),
        *[F.col(name).try_cast(kind).alias(name) for name, kind in (keep or {}).items()],
    )


def load_request_rows(spark: SparkSession, tables_dir: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Typed request rows of the feed tables under ``tables_dir``."""
    return to_request_rows(read_raw_feeds(spark, feed_table_paths(tables_dir, tables)))


def load_located_rows(spark: SparkSession, tables_dir: str, tables: Iterable[str] | None = None,
                      places: Iterable[str] = PLACE_SCHEMA.names) -> DataFrame:
    """Typed request rows followed by where they arose: address, ward and position, or those in ``places``."""
    kept = {name: PLACE_SCHEMA[name].dataType for name in places}
    raw = read_raw_feeds(spark, feed_table_paths(tables_dir, tables), keep=kept)
    return to_request_rows(raw, kept)
