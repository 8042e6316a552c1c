"""Data checks on rows made up for the test."""

from __future__ import annotations

import os
import tempfile

from civicpulse.operators import spreading
from civicpulse.plans import quality
from civicpulse.sources.feeds import feed_table_paths
from tests.conftest import rows_of, tables_dir


def test_profile_finds_repeats_in_dirty_tables(spark):
    found = rows_of(quality.feed_profile(spark, feed_table_paths(tables_dir("odd"))))
    assert sum(r[6] for r in found) > 0


def test_values_moved_between_columns_are_no_repeat(spark):
    table = spark.read.parquet(feed_table_paths(tables_dir("odd"))["cart_requests"]).schema
    empty = dict.fromkeys(table.fieldNames())
    rows = [empty | {"street_address": "a"}, empty | {"current_activity": "a"}, empty | {"current_activity": "a"}]
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "carts")
    spark.createDataFrame([tuple(r.values()) for r in rows], table).write.parquet(path)
    (profile,) = quality.feed_profile(spark, {"cart_requests": path}).collect()
    assert (profile["rows"], profile["exact_repeats"]) == (3, 1)


def test_tasks_follow_the_size_of_the_table(spark):
    rows = spark.range(1000).selectExpr("id % 500 as key")
    dealt = spreading.in_tasks(rows, "key", task_rows=10)
    assert dealt.rdd.getNumPartitions() == 100
    assert dealt.groupBy("key").count().where("count = 2").count() == 500
