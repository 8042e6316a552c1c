"""Path helpers for streams, scratch folders and feed tables."""

from __future__ import annotations

from civicpulse.sources.feeds import feed_table_paths
from civicpulse.sources.store import checkpoint_root, scratch_folder
from civicpulse.streaming.sources import stream_path


def test_stream_path_wraps_the_last_element():
    assert stream_path("/data/feeds/vehicle_reports.parquet") == "/data/feeds/{vehicle_reports.parquet}"
    assert stream_path("s3a://bucket/landing/carts/") == "s3a://bucket/landing/{carts}"


def test_feed_table_paths():
    paths = feed_table_paths("/data/feeds/", ["vehicle_reports", "street_requests"])
    assert paths == {"vehicle_reports": "/data/feeds/vehicle_reports.parquet",
                     "street_requests": "/data/feeds/street_requests.parquet"}
    assert len(feed_table_paths("/x")) == 5


def test_scratch_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_folder(spark, "job"), scratch_folder(spark, "job")
    assert a.startswith(root + "/civicpulse/job-") and a != b
