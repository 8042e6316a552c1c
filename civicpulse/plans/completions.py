"""The chance that an open request is completed soon, so that those left lying can be followed up.

Most requests are completed within weeks or not at all, so the chance depends
on how long a request has been open.  It comes from a life table: for each feed
and number of days, how many requests were still open after so many days and
how many of these were completed that day.  Requests that are open today count
for as long as they have been open.  The table has a row per feed and duration,
whatever the number of requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Requests count as likely to be completed if that happens within so many days.
WITHIN_DAYS = 30


def life_table(records: DataFrame, cutoff: dt.date, within: int = WITHIN_DAYS) -> DataFrame:
    """``feed, age, chance``: how likely a request open for ``age`` days at the cut-off ends in the next ``within``.

    ``records`` have ``feed``, ``first_created`` and ``ended_on``.  An end after
    the cut-off counts as none, as nobody knew of it then.
    """
    end = F.when(F.col("ended_on") <= F.lit(cutoff), F.col("ended_on"))
    lasted = F.datediff(F.coalesce(end, F.lit(cutoff)), "first_created")
    days = (records.where(F.col("first_created") <= F.lit(cutoff)).select("feed", lasted.alias("age"), end.alias("end"))
            .where("age >= 0").groupBy("feed", "age").agg(F.count(F.lit(1)).alias("n"), F.count("end").alias("ended")))
    longest_first = Window.partitionBy("feed").orderBy(F.desc("age"))
    # One more request that stays open keeps a few old ones from making an end certain.
    open_so_long = F.sum("n").over(longest_first) + 1
    stays = days.withColumn("stays", F.log(1 - F.col("ended") / open_so_long))
    ahead = Window.partitionBy("feed").orderBy("age").rangeBetween(1, within)
    return stays.select("feed", "age", (1 - F.exp(F.coalesce(F.sum("stays").over(ahead), F.lit(0.0)))).alias("chance"))


def predict_completions(records: DataFrame, cutoff: dt.date, within: int = WITHIN_DAYS) -> DataFrame:
    """``feed, request_id, ended, chance`` of the requests that were open at the end of the cut-off day.

    ``records`` are current request records; ``ended`` says what came of it.
    Requests completed on an unknown day get no row, as nobody can tell whether
    they were open.  The life table counts them as open, so that it doesn't
    depend on whether a later completion was dated.
    """
    ended_on = F.when(F.col("completed"), F.col("last_completed"))
    known = records.where(F.col("first_created") <= F.lit(cutoff)).withColumn("ended_on", ended_on)
    was_open = F.when(F.col("completed"), F.col("last_completed") > F.lit(cutoff)).otherwise(F.lit(True))
    waiting = known.where(was_open).withColumn("age", F.datediff(F.lit(cutoff), "first_created"))
    ended = F.coalesce(F.col("ended_on") <= F.lit(cutoff + dt.timedelta(within)), F.lit(False))
    return (waiting.join(life_table(known, cutoff, within), ["feed", "age"], "left")
            .select("feed", "request_id", ended.alias("ended"), F.coalesce("chance", F.lit(0.0)).alias("chance")))
