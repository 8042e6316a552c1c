"""Stored tables made up of parts, one per batch of input.

Writing a part costs what its batch holds, however large the table has grown,
and readers combine the parts (adding counts, or keeping the latest state).  A
part becomes visible when a row naming its folder is appended to the table's
log, so a failed write shows nothing, and writing a part again replaces what it
held.  ``compact`` combines the parts into one from time to time, so that reads
stay cheap; a part written again after that is already in the table and is left
out.

Each part has one writer.  The store never deletes files; folders that a newer
one replaced are left to the owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.sources.store import read_if_present

# One row per written part, and one per folder whose contents ``merged_into`` holds now.
LOG_SCHEMA = T.StructType([
    T.StructField("part", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("merged_into", T.StringType()),
])


class PartStore:
    """Tables made up of parts under ``root`` on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, table: str) -> DataFrame:
        return read_if_present(self.spark, f"{self.root}/{table}/_log", LOG_SCHEMA)

    def _append_to_log(self, table: str, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{table}/_log")

    def _write(self, table: str, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/{table}/{folder}")
        return folder

    def folders(self, table: str) -> list[str]:
        """The folders that make up the table: one per part since it was last compacted, and that of the older ones."""
        log = self._log(table)
        latest = log.where("part is not null").groupBy("part").agg(F.max_by("folder", "number").alias("folder"))
        merged = log.where("part is null")
        known = latest.select("folder").unionByName(merged.select(F.col("merged_into").alias("folder"))).distinct()
        return sorted(r.folder for r in known.join(merged, "folder", "left_anti").collect())

    def write(self, table: str, part: str, df: DataFrame) -> bool:
        """Stores ``df`` as the contents of ``part``; false if the part was compacted, and so is in the table already."""
        log = self._log(table)
        last = log.where(F.col("part") == part).agg(F.max("number").alias("number"), F.max_by("folder", "number").alias("folder")).first()
        if last.folder is not None and log.where(F.col("part").isNull() & (F.col("folder") == last.folder)).head(1):
            return False
        self._append_to_log(table, [(part, (last.number or 0) + 1, self._write(table, df), None)])
        return True

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows of all parts, not yet combined; none if nothing was stored."""
        folders = self.folders(table)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{folder}" for folder in folders])

    def compact(self, table: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Replaces all parts by one that holds ``combine`` of their rows."""
        folders = self.folders(table)
        if len(folders) < 2:
            return
        rows = self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{folder}" for folder in folders])
        merged = self._write(table, combine(rows))
        self._append_to_log(table, [(None, None, folder, merged) for folder in folders])
