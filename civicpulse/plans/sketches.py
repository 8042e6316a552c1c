"""Approximate answers in bounded memory.

``approx_distinct_plates`` uses Spark's HyperLogLog++ aggregate.  With a
relative standard deviation of 1 % the estimate is within 5 % with far more
than 99 % certainty, and each task holds one fixed-size register array.

``plate_heavy_hitters`` finds the plates that hold at least a given share of
all complaints with Spark's frequent-items sketch, a mergeable summary in the
manner of Misra and Gries. Each task holds a fixed number of counters, so
memory and shuffle don't grow with the plates. The sketch and the exact row
count come from one aggregation over one scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.filters import feeds_in
from civicpulse.schema import PLATE_FEED

DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.01
# Counters of the sketch; estimates are then off by 0.03 % of all rows at most.
HEAVY_COUNTERS = 12_000


def _plates(rows: DataFrame) -> DataFrame:
    return rows.where(feeds_in([PLATE_FEED]) & F.col("license_plate").isNotNull()).select("license_plate")


def approx_distinct_plates(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: an estimate of the number of distinct abandoned-vehicle plate texts."""
    estimate = F.approx_count_distinct("license_plate", rsd=rsd).cast("double")
    return _plates(rows).agg(estimate.alias("distinct_plates"))


def plate_heavy_hitters(rows: DataFrame, share: float = HEAVY_SHARE, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Plates holding at least ``share`` of all abandoned-vehicle complaints, with estimated counts.

    Estimates are within ``error_share(counters)`` of the ``N`` rows. Every
    plate at or above ``share * N`` is returned, and none below that by more
    than twice this error.
    """
    slack = error_share(counters)
    most = math.ceil(1 / (share - 2 * slack)) + 1
    top = F.call_function("approx_top_k", F.col("license_plate"), F.lit(most), F.lit(counters))
    found = _plates(rows).agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return (found.select("total", F.inline("top"))
            .where(F.col("count") >= F.col("total") * F.lit(share - slack))
            .select(F.col("item").alias("license_plate"), F.col("count").alias("complaints_estimate")))


def error_share(counters: int) -> float:
    """The largest error of an estimate as a share of all rows: 3.5 over the sketch's table size."""
    return 3.5 / 2 ** math.ceil(math.log2(counters / 0.75))
