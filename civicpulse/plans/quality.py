"""Data checks on the feeds: profiles, quarantined values, repeats and variants.

The reports count every row exactly as written, so these jobs show where
that matters: values the loader cannot read, request numbers that occur
more than once, and plates or types written in several ways.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.formatting import plate_form, type_form
from civicpulse.functions.parsing import is_blank, parse_day, parse_ssa
from civicpulse.operators.spreading import in_tasks
from civicpulse.schema import FEED_TABLES_BY_NAME
from civicpulse.sources.feeds import select_raw, union_raw

# Raw fields whose text the loader parses, with the parser of each.
PARSED_FIELDS = (
    ("creation_date", parse_day),
    ("completion_date", parse_day),
    ("ssa", parse_ssa),
)


def unreadable(c: Column | str, parser) -> Column:
    """Text that is not blank yet parses to null."""
    c = F.col(c) if isinstance(c, str) else c
    return ~is_blank(c) & parser(c).isNull()


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    table = FEED_TABLES_BY_NAME[table_name]
    multiplicity = "__rows_alike"
    columns = [F.col(f"`{c}`") for c in df.columns]
    # Exact repeats: rows equal on every column of the table (nulls equal).
    # Grouping on all columns collapses repeats in the partial aggregate,
    # so a row repeated a million times costs one row per task.
    alike = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(multiplicity))
    raw = select_raw(alike, table, table_name, keep=[multiplicity])
    n = F.col(multiplicity)

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    return raw.groupBy("feed").agg(
        F.sum(n).cast("long").alias("rows"),
        rows_where(F.col("request_number").isNull() | (F.col("request_number") == "")).alias("null_request_ids"),
        rows_where(unreadable("creation_date", parse_day)).alias("bad_created"),
        rows_where(unreadable("completion_date", parse_day)).alias("bad_completed"),
        rows_where(unreadable("ssa", parse_ssa)).alias("bad_ssa"),
        F.sum(n - F.lit(1)).cast("long").alias("exact_repeats"),
    )


def feed_profile(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """One row per feed: rows, null request numbers, unreadable days and SSA codes, exact repeats.

    ``paths`` maps table names to Parquet paths.  Each table is read whole,
    since repeats compare every column.
    """
    parts = []
    for name, path in paths.items():
        parts.append(_profile_table(spark.read.parquet(path), name))
    return union_raw(parts)


def quarantine_unparsed(raw: DataFrame) -> DataFrame:
    """One row per raw row and field whose non-blank text the loader turns into null.

    Columns: feed, request_number (as written), field, raw_text (as written).
    """
    entries = [
        F.when(unreadable(field, parser), F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_text")))
        for field, parser in PARSED_FIELDS
    ]
    return raw.select("feed", "request_number",
                      F.inline(F.array(*entries))).where(F.col("field").isNotNull())


def duplicate_request_numbers(rows: DataFrame) -> DataFrame:
    """Request numbers found in two or more rows, with how many rows, feeds and statuses.

    Most numbers occur once, so rows are counted first and only those that repeat a number are compared.
    """
    known = in_tasks(rows.where(F.col("request_id").isNotNull()).select("request_id", "feed", "status"), "request_id")
    counted = known.withColumn("occurrences", F.count(F.lit(1)).over(Window.partitionBy("request_id")))
    return (counted.where(F.col("occurrences") >= 2)
            .groupBy("request_id", "occurrences")
            .agg(F.count_distinct("feed").alias("feeds"),
                 F.count_distinct("status").alias("statuses")))


def plate_variants(plates: DataFrame) -> DataFrame:
    """Plate forms (trimmed, upper case) shared by two or more plate texts of the plate report."""
    forms = plates.select(plate_form("license_plate").alias("plate_key"), "complaints")
    return (forms.where(F.col("plate_key") != "")
            .groupBy("plate_key")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("complaints").cast("long").alias("complaints"))
            .where(F.col("variants") >= 2))


def type_variants(rows: DataFrame) -> DataFrame:
    """Request-type forms (white space folded, upper case) shared by two or more type texts."""
    per_text = (rows.where(F.col("request_type").isNotNull())
                .groupBy("request_type").agg(F.count(F.lit(1)).alias("requests")))
    return (per_text.select(type_form("request_type").alias("type_key"), "requests")
            .where(F.col("type_key") != "")
            .groupBy("type_key")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("requests").cast("long").alias("requests"))
            .where(F.col("variants") >= 2))
