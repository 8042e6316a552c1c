"""How long requests stay open.

``open_backlog_per_day`` gives, per feed and calendar day, the requests that
were open at the end of the day: created on or before it and not completed
by it.  Each request contributes +1 on its creation day and -1 on its
completion day; one aggregation sums these changes per (feed, day),
and a running sum over each feed's days gives the backlog.  The running sum
works on the per-day table, whose size is bounded by feeds times calendar
days, never by the number of requests.  Every day between a feed's first and last
change has a row, also in the long gaps that mistyped years leave.

``completion_days_per_type`` summarises days from creation to completion
per request type with approximate percentiles (Spark's mergeable quantile
sketch), so a type that holds most requests still costs bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.operators.filters import status_prefix
from civicpulse.schema import COMPLETED_STATUS_PREFIX

PERCENTILE_ACCURACY = 10_000


def open_backlog_per_day(rows: DataFrame) -> DataFrame:
    """Per feed and day: requests opened, closed, and open at the end of the day.

    A request (a row with a request number and a readable creation day)
    is open at the end of its creation day and of every later day before its
    completion day; without a completion day it stays open.  Requests marked
    completed without a usable completion day, and those completed before
    they were created, were closed at an unknown time: they count as opened
    and closed on their creation day.  Columns: feed, day, opened, closed, open_requests.
    """
    kept = rows.where(F.col("request_id").isNotNull() & F.col("created_date").isNotNull())
    unknown = F.when(status_prefix("status", COMPLETED_STATUS_PREFIX), F.col("created_date"))
    closes = F.coalesce(F.greatest("completed_date", F.when(F.col("completed_date").isNotNull(), F.col("created_date"))),
                        unknown)
    events = F.array(
        F.struct(F.col("created_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.when(closes.isNotNull(), F.struct(closes.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))),
    )
    changes = (kept.select("feed", F.inline(events)).where("day is not null")
               .groupBy("feed", "day")
               .agg(F.sum("opened").cast("long").alias("opened"), F.sum("closed").cast("long").alias("closed")))
    by_day = Window.partitionBy("feed").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = changes.select(
        "feed", "day", "opened", "closed",
        F.sum(F.col("opened") - F.col("closed")).over(running).cast("long").alias("open_requests"),
        F.lead("day").over(by_day).alias("next_day"),
    )
    # Days without changes until the next change keep the running count.
    last = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    filled = marked.select("feed", "day", "opened", "closed", "open_requests",
                           F.explode(F.sequence("day", last)).alias("on"))
    same = F.col("on") == F.col("day")
    return filled.select("feed", F.col("on").alias("day"),
                         F.when(same, F.col("opened")).otherwise(F.lit(0)).cast("long").alias("opened"),
                         F.when(same, F.col("closed")).otherwise(F.lit(0)).cast("long").alias("closed"),
                         "open_requests")


def completion_days_per_type(rows: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Days from creation to completion per request type, for completed requests.

    Completed means the status starts with ``Compl`` and both days are
    readable with the completion not before the creation.  Columns:
    request_type, completed, mean_days, median_days, p90_days, max_days.
    Percentiles are approximate: their rank error is at most 1/accuracy.
    """
    days = F.datediff("completed_date", "created_date")
    done = (rows.where(F.col("request_id").isNotNull() & status_prefix("status", COMPLETED_STATUS_PREFIX)
                       & (F.col("completed_date") >= F.col("created_date")))
            .select("request_type", days.alias("days")))
    return done.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("completed"),
        F.avg("days").alias("mean_days"),
        F.percentile_approx("days", 0.5, accuracy).alias("median_days"),
        F.percentile_approx("days", 0.9, accuracy).alias("p90_days"),
        F.max("days").alias("max_days"),
    )
