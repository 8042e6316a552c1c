"""Connected components of links, worked out by Spark joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.sources.store import scratch_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``(a, b)``.

    Large-star and small-star steps in turn hang each node's neighbours on the
    smallest one, until nothing changes; this takes few rounds even for long
    chains.  Every round is written to the shared folder, so a lost executor
    repeats one round at most.  Nodes without a link to another one are left out.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> DataFrame:
        path = scratch_folder(spark, "links")
        edges.write.parquet(path)
        return spark.read.schema(edges.schema).parquet(path)

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node that is its neighbours' smallest already keeps them.
        large = large.where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
