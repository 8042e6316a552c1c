"""Forecasts of daily requests, so that crews can be planned.

A feed's forecast for a day is its recent level, times how that weekday
compares with other days, times how the season compares with recent weeks.
Weekdays are compared over the last year, seasons over all earlier years; years
are taken as 52 weeks, so that weekdays fall on weekdays.  Everything works on
a table of one row per feed and calendar day, whatever the number of requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.operators.aggregates import count_rows

YEAR = 52 * 7
# The recent level is the mean of these last days, whole weeks.
LEVEL_DAYS = 8 * 7
# A season's strength is a mean over this many days before and after.
SEASON_REACH = 10


def daily_counts(rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``feed, day, n`` for each day from ``first`` to ``last`` and feed that occurs then; days without requests have 0."""
    known = rows.where(F.col("request_id").isNotNull() & F.col("created_date").between(F.lit(first), F.lit(last)))
    counts = count_rows(known, ["feed", F.col("created_date").alias("day")], "n")
    days = counts.select("feed").distinct().withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return days.join(counts, ["feed", "day"], "left").fillna(0, ["n"])


def forecast_days(daily: DataFrame, last: dt.date, days: int) -> DataFrame:
    """``feed, day, forecast`` for the ``days`` after ``last``, from ``daily`` counts up to that day."""
    by_day = Window.partitionBy("feed").orderBy("day")
    age = F.datediff(F.lit(last), "day")
    history = daily.select(
        "feed", "day", "n", age.alias("age"),
        F.avg("n").over(by_day.rowsBetween(-SEASON_REACH, SEASON_REACH)).alias("season"),
        F.avg("n").over(by_day.rowsBetween(1 - LEVEL_DAYS, 0)).alias("level"),
        F.max(age).over(Window.partitionBy("feed")).alias("oldest"))
    levels = history.groupBy("feed").agg(
        F.max_by("level", "day").alias("level"),
        F.avg(F.when(F.col("age") < YEAR, F.col("n"))).alias("year"),
        F.coalesce(F.sum(F.when((F.col("age") > 0) & (F.col("age") % YEAR == 0), F.col("level"))), F.lit(0)).alias("levels"))
    weekdays = (history.where(F.col("age") < YEAR).groupBy("feed", (F.col("age") % 7).alias("weekday"))
                .agg(F.avg("n").alias("on_weekday")))
    # The same days of each earlier year, as days after the last one.
    ahead = YEAR - F.pmod("age", F.lit(YEAR))
    seasons = (history.where((ahead <= days) & (F.col("age") + ahead <= F.col("oldest")))
               .groupBy("feed", ahead.alias("ahead")).agg(F.sum("season").alias("seasons")))
    future = levels.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    future = future.withColumn("weekday", F.pmod(-F.col("ahead"), F.lit(7)))
    joined = future.join(weekdays, ["feed", "weekday"], "left").join(seasons, ["feed", "ahead"], "left")
    # Another year without any season keeps few or small years from swaying the forecast.
    season = (F.coalesce("seasons", "levels") + F.col("level")) / F.nullif(F.col("levels") + F.col("level"), F.lit(0.0))
    weekday = F.col("on_weekday") / F.nullif(F.col("year"), F.lit(0.0))
    value = F.col("level") * F.coalesce(weekday, F.lit(1.0)) * F.coalesce(season, F.lit(1.0))
    return joined.select("feed", F.date_add(F.lit(last), F.col("ahead")).alias("day"), value.alias("forecast"))


def forecast_requests(rows: DataFrame, first: dt.date, last: dt.date, days: int = 28) -> DataFrame:
    """``feed, day, forecast, actual`` for the ``days`` after ``last``, learned from ``first`` to ``last``."""
    found = forecast_days(daily_counts(rows, first, last), last, days)
    came = rows.where(F.col("request_id").isNotNull()
                      & F.col("created_date").between(F.lit(last + dt.timedelta(1)), F.lit(last + dt.timedelta(days))))
    actual = count_rows(came, ["feed", F.col("created_date").alias("day")], "actual")
    return found.join(actual, ["feed", "day"], "left").fillna(0, ["actual"])
