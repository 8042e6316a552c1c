"""Exports: reports as JSON documents, series as header CSV files.

Both stay distributed: every task writes its own part files, and nothing is
gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.functions.formatting import day_text
from civicpulse.schema import ReportInfo

# Header CSV as other tools read it: fields with commas, quotes or line
# breaks quoted, quotes doubled, white space kept as written.  A null is an
# empty field; empty text is a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def report_documents(report: DataFrame, info: ReportInfo) -> DataFrame:
    """One JSON object per report row, with the published field names.

    Days are ``yyyy-MM-dd`` strings, counts and SSA codes are numbers, texts
    keep every character, and null values appear as JSON null.
    """
    fields = []
    for f in info.schema.fields:
        value = day_text(f.name) if isinstance(f.dataType, T.DateType) else F.col(f.name)
        fields.append(value.alias(info.document_fields[f.name]))
    return report.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("document"))


def write_json_lines(documents: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Writes a ``document`` column as JSON Lines text files (one object per line).

    With ``partition_by`` each value of that column gets its own sub-folder.
    """
    writer = documents.select(*([partition_by] if partition_by else []), "document").write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Reads JSON Lines files back as one ``document`` string per line (plus any partition columns)."""
    df = spark.read.text(folder)
    return df.select(*[c for c in df.columns if c != "value"], F.col("value").alias("document"))


def write_csv(df: DataFrame, folder: str) -> None:
    """Writes a DataFrame as header CSV files into ``folder``."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(folder)


# Spark's CSV reader turns a quoted empty field into this marker (instead of
# null, like an unquoted empty field), so empty text and null stay apart.
_EMPTY_MARKER = "\u0000empty\u0000"


def _empty_text(c: str):
    return F.when(F.col(c) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(c)).alias(c)


def read_series_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reads series CSV files (``series,label,value``) back with declared types.

    An empty field reads as null and a quoted empty field as empty text.  The
    value column is read as text and cast, so a damaged line gives a null
    value instead of failing the job.
    """
    schema = "series string, label string, value string"
    df = (spark.read.schema(schema)
          .options(header="true", escape='"', multiLine="true", enforceSchema="false",
                   ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                   emptyValue=_EMPTY_MARKER)
          .csv(folder))
    return df.select(_empty_text("series"), _empty_text("label"), F.col("value").try_cast("long").alias("value"))


def write_connector(report: DataFrame, data_format: str, options: dict[str, str]) -> None:
    """Replaces a report kept in a database or other store that a Spark connector writes.

    ``options`` name the target (an address, a collection), so there is no path.
    """
    report.write.format(data_format).options(**options).mode("overwrite").save()


def read_connector(spark: SparkSession, data_format: str, options: dict[str, str], info: ReportInfo) -> DataFrame:
    """Reads a report back through its connector, with the report's columns and types."""
    loaded = spark.read.format(data_format).options(**options).load()
    return loaded.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in info.schema.fields))
