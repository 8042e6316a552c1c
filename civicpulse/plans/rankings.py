"""All-groups rankings: every day's or every area's top rows at once.

A ranking is ``row_number()`` over a window partitioned by the group and
filtered to the top k.  Spark plans the filter as a window group limit, so
each task keeps only its k best rows per group before the shuffle; the
groups are report groups (areas of a day, days of an area, types of a day),
whose sizes are bounded by the calendar and the code lists, not by the
number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.operators.ordering import sort_key

DEFAULT_TOP = 5


def _ranked(df: DataFrame, group: str, order, k: int | None) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*sort_key(order))
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def top_ssa_each_day(ssa_day: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """For every non-null creation day, its ``k`` busiest SSAs (ties by smaller SSA), ranked 1..k."""
    days = ssa_day.where(F.col("created_date").isNotNull())
    ranked = _ranked(days, "created_date", (("request_count", "desc"), ("ssa", "asc")), k)
    return ranked.select("created_date", "ssa", "request_count", "rank")


def top_days_each_ssa(ssa_day: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """For every SSA, its ``k`` busiest creation days (ties by earlier day, null day last)."""
    ranked = _ranked(ssa_day, "ssa", (("request_count", "desc"), ("created_date", "asc")), k)
    return ranked.select("ssa", "created_date", "request_count", "rank")


def types_ranked_each_day(type_day: DataFrame) -> DataFrame:
    """Every type of every non-null creation day with its position in the day, 1..n."""
    days = type_day.where(F.col("created_date").isNotNull())
    ranked = _ranked(days, "created_date", (("total_requests", "desc"), ("request_type", "asc")), None)
    return ranked.select("created_date", "request_type", "total_requests", "rank")
