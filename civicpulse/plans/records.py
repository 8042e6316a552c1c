"""One current record per service request, kept up to date from extracts.

The city's extracts repeat a request with a new status whenever it changes.  A
record combines all rows of a request: its earliest creation day, its latest
completion day and whether any row says that it was completed.  These combine
in any order and any number of times, so extracts may arrive late, overlap or
be loaded twice, and the records come out the same.

Each extract is reduced to its own records and stored as a part, so a daily
extract costs what it holds and never rewrites the records of past years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.operators.filters import status_prefix
from civicpulse.schema import COMPLETED_STATUS_PREFIX
from civicpulse.sources.parts import PartStore

RECORDS_TABLE = "requestRecords"
RECORD_KEYS = ("feed", "request_id")
RECORD_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("request_type", T.StringType()),
    T.StructField("first_created", T.DateType()),
    T.StructField("last_completed", T.DateType()),
    T.StructField("completed", T.BooleanType()),
])


def combine_records(records: DataFrame) -> DataFrame:
    """One record per request out of any number of partial ones; of several types the first in text order."""
    return records.groupBy(*RECORD_KEYS).agg(
        F.min("request_type").alias("request_type"),
        F.min("first_created").alias("first_created"),
        F.max("last_completed").alias("last_completed"),
        F.max("completed").alias("completed"),
    )


def records_of(rows: DataFrame) -> DataFrame:
    """The records of the request rows that have a request number."""
    completed = F.coalesce(status_prefix("status", COMPLETED_STATUS_PREFIX), F.lit(False))
    return combine_records(rows.where(F.col("request_id").isNotNull()).select(
        *RECORD_KEYS, "request_type", F.col("created_date").alias("first_created"),
        F.col("completed_date").alias("last_completed"), completed.alias("completed")))


def merge_extract(store: PartStore, extract: str, rows: DataFrame) -> DataFrame:
    """Adds an extract's request rows to the stored records and returns the records.

    ``extract`` names the extract: loading it again replaces what it brought.
    """
    store.write(RECORDS_TABLE, extract, records_of(rows))
    return current_records(store)


def current_records(store: PartStore) -> DataFrame:
    """The records after all extracts stored so far."""
    return combine_records(store.read(RECORDS_TABLE, RECORD_SCHEMA))


def compact_records(store: PartStore) -> None:
    """Combines the stored parts into one; worth doing when many extracts have piled up."""
    store.compact(RECORDS_TABLE, RECORD_SCHEMA, combine_records)
