"""Feed tables read as streams.

Each table is a folder that new extract files land in (or a single file).
The stream reads it with a declared schema of the used columns, binds the
columns by name exactly like the batch loader, and yields raw or typed
request rows.  Progress lives in the query's checkpoint, so a restarted
query resumes after the last committed file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicpulse.schema import FEED_TABLES_BY_NAME, FeedTable
from civicpulse.sources.feeds import check_columns, select_raw, to_request_rows, union_raw

#: Spark ignores files that are this much older than the newest one; its default is a week.
MAX_FILE_AGE = "36500d"


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The last path element is wrapped in a one-alternative glob, which lists a
    folder's files and also matches a single file (a plain file path is
    rejected by the stream source).
    """
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}"


def declared_schema(table: FeedTable, existing: T.StructType | None = None) -> T.StructType:
    """The used columns of a feed table: the existing files' types where known, else text."""
    known = {f.name.lower(): f for f in existing.fields} if existing is not None else {}
    fields = []
    for c in table.used_columns:
        f = known.get(c.lower())
        fields.append(T.StructField(f.name, f.dataType, True) if f else T.StructField(c, T.StringType(), True))
    return T.StructType(fields)


def check_existing_files(spark: SparkSession, path: str, table: FeedTable) -> T.StructType | None:
    """Checks the columns of the files already present, as the batch loader does.

    Returns their schema, or ``None`` for a folder without files yet; such a
    folder is accepted and its files are read as text when they arrive.
    """
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException:
        return None
    check_columns(schema.fieldNames(), table, table.name)
    return schema


def read_feed_stream(spark: SparkSession, path: str, table: FeedTable | str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw request rows of one feed table read as a stream."""
    table = FEED_TABLES_BY_NAME[table] if isinstance(table, str) else table
    existing = check_existing_files(spark, path, table)
    # Files count whatever their age: after a pause, those that arrived meanwhile may be old.
    reader = spark.readStream.schema(declared_schema(table, existing)).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return select_raw(reader.parquet(stream_path(path)), table, path)


def raw_feed_streams(spark: SparkSession, paths: Mapping[str, str], max_files_per_trigger: int | None = None,
                     catalog: Mapping[str, FeedTable] = FEED_TABLES_BY_NAME) -> DataFrame:
    """Raw request rows of every table in ``paths`` as one stream (a union of file streams)."""
    return union_raw(read_feed_stream(spark, p, catalog[name], max_files_per_trigger) for name, p in paths.items())


def request_row_stream(spark: SparkSession, paths: Mapping[str, str], max_files_per_trigger: int | None = None,
                       catalog: Mapping[str, FeedTable] = FEED_TABLES_BY_NAME) -> DataFrame:
    """Typed request rows of every table in ``paths`` as one stream."""
    return to_request_rows(raw_feed_streams(spark, paths, max_files_per_trigger, catalog))
