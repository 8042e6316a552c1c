"""Group counts.

Counts are additive, so every count here is computed as a partial count per
task followed by a final count after the shuffle: a key that holds a third of
all rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_column(df: DataFrame, keys: Sequence[str], counted: str, alias: str) -> DataFrame:
    """Non-null values of ``counted`` per key; a group whose values are all null counts 0."""
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(alias))


def count_rows(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Rows per key; repeated rows each count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def merge_counts(parts: Sequence[DataFrame], keys: Sequence[str], count: str) -> DataFrame:
    """Adds counts of the same keys across several count tables.

    Null keys match each other, keys found in one table only are kept, and a
    count of 0 stays a row.  One shuffle on the keys, partial sums first.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(*keys).agg(F.sum(count).cast("long").alias(count))
