"""Chart-ready series built from lookup results.

Time series are ``(epoch_ms, value)`` points; category series are
``(series, label, value)`` bars.  Each bar keeps its own label with its own
value: rows are sorted whole, never values and labels apart.  A null day
gives a null series name or label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.formatting import day_label, epoch_ms, label_concat, ssa_label
from civicpulse.operators.ordering import order_by
from civicpulse.schema import PLATES_SERIES_NAME, SSA_LABEL_PREFIX, TYPES_SERIES_NAME

DEFAULT_RECENT_MONTHS = 3


def completed_series(completed: DataFrame) -> DataFrame:
    """Completed-per-day rows as time points, oldest first; days without completions are absent."""
    points = completed.select(epoch_ms("completed_date").alias("epoch_ms"),
                              F.col("completed_requests").cast("long").alias("value"))
    return order_by(points, (("epoch_ms", "asc"),))


def recent_completed(completed: DataFrame, months: int = DEFAULT_RECENT_MONTHS) -> DataFrame:
    """The last ``months`` calendar months of the timeline, ending at its latest day.

    A day is kept from ``add_months(latest, -months)`` (the month's last day
    when it lacks the latest day's day of month) to the latest day, both
    included.  The latest day comes from a window over the per-day counts, a
    table no longer than the calendar, so the feeds are read once.
    """
    latest = F.max("completed_date").over(Window.partitionBy())
    dated = completed.withColumn("latest_day", latest)
    return completed_series(dated.where(F.col("completed_date") >= F.add_months("latest_day", -int(months))))


def types_series(types_of_day: DataFrame) -> DataFrame:
    """Bars "Type of Request": one per type of a day, smallest count first, null label last."""
    bars = types_of_day.select(F.lit(TYPES_SERIES_NAME).alias("series"),
                               F.col("request_type").alias("label"),
                               F.col("total_requests").alias("value"))
    return order_by(bars, (("value", "asc"), ("label", "asc")))


def plates_series(plates: DataFrame) -> DataFrame:
    """Bars "License Plate": one per plate, smallest count first, plates exactly as written."""
    bars = plates.select(F.lit(PLATES_SERIES_NAME).alias("series"),
                         F.col("license_plate").alias("label"),
                         F.col("complaints").alias("value"))
    return order_by(bars, (("value", "asc"), ("label", "asc")))


def ssa_series(top_ssa: DataFrame, order) -> DataFrame:
    """Bars per SSA named after each row's own day (``dd-MM-yyyy``), in ``order``."""
    return order_by(top_ssa, order).select(day_label("created_date").alias("series"),
                                           ssa_label("ssa").alias("label"),
                                           F.col("request_count").alias("value"))


def ssa_on_day_series(top_ssa_of_day: DataFrame) -> DataFrame:
    """Bars for the busiest SSAs of one day, in lookup order."""
    return ssa_series(top_ssa_of_day, (("request_count", "desc"), ("ssa", "asc")))


def top_ssa_overall_series(top_pairs: DataFrame) -> DataFrame:
    """Bars for the busiest (day, SSA) pairs, each bar keeping its own day."""
    return ssa_series(top_pairs, (("request_count", "desc"), ("created_date", "asc"), ("ssa", "asc")))


def days_for_ssa_series(top_days: DataFrame) -> DataFrame:
    """Bars "SSA n": one per busy day of an area, labelled ``dd-MM-yyyy``, in lookup order."""
    ordered = order_by(top_days, (("request_count", "desc"), ("created_date", "asc")))
    return ordered.select(label_concat(SSA_LABEL_PREFIX, "ssa").alias("series"),
                          day_label("created_date").alias("label"),
                          F.col("request_count").alias("value"))
