"""Reports of dark lights that are close in place and time, joined into outages.

One fault darkens several lights and is reported from many addresses, so a
crew needs the outage, not the reports.  Two reports belong together if they
are close in place and time, or repeat a request number; an outage is everything
connected that way and may be wider and longer than either limit.

Reports are never all compared with each other.  Those in one small cell of
space and time are close in any case, so cells are linked, not reports.  Cells
of a second grid, shifted by half a cell, link those of the first without any
measuring.  Only places that this leaves apart and that share a larger block are
measured, and a place counts once a day, however many reports it has.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.operators.components import connected_components
from civicpulse.plans.places import has_position
from civicpulse.schema import ALLEY_LIGHTS_OUT, STREET_LIGHTS_ALL_OUT, STREET_LIGHTS_ONE_OUT
from civicpulse.sources.store import stored

LIGHT_FEEDS = (ALLEY_LIGHTS_OUT, STREET_LIGHTS_ALL_OUT, STREET_LIGHTS_ONE_OUT)
EARTH_RADIUS_M = 6_371_000.0
OUTAGE_METRES = 300.0
OUTAGE_DAYS = 3


def metres_between(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def _in_space() -> dict[str, Column]:
    """A position as metres along three axes, which neither poles nor the date line distort."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M, "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M,
            "z": F.sin(lat) * EARTH_RADIUS_M}


def _cell(metres: float, days: int, shift: float = 0.0) -> Column:
    """The cell of a position and day as one number; ``shift`` moves the grid by a part of a cell."""
    # The diagonal of a cell stays below the limit.
    in_space = _in_space()
    x, y, z = (F.floor(in_space[c] / (metres * 0.57) + shift) + 500_000_000 for c in ("x", "y", "z"))
    t = F.floor(F.unix_date("created_date") / (days + 1) + shift) + 500_000_000
    return ((x * 10**9 + y).cast("decimal(38,0)") * F.lit(Decimal(10**18)) + (z * 10**9 + t)).cast("decimal(38,0)")


def _overlapping(places: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of cells with places in one cell of the shifted grid."""
    pairs = places.select("cell", "shifted").distinct()
    first = F.min("cell").over(Window.partitionBy("shifted"))
    return pairs.select(F.col("cell").alias("a"), first.alias("b")).where("a != b").distinct()


def _nearby(places: DataFrame, metres: float, days: int) -> DataFrame:
    """Pairs ``(a, b)`` of groups that hold places close to each other."""
    # A place enters each block that it reaches by half the limit; two close places then share one.
    def blocks(c: Column, reach: float, width: float) -> Column:
        return F.explode(F.sequence(F.floor((c - reach) / width), F.floor((c + reach) / width)))

    placed = places.withColumn("t", F.unix_date("created_date"))
    for c, metres_along in _in_space().items():
        placed = placed.withColumn(f"block_{c}", blocks(metres_along, metres / 2 + 1, 2 * metres + 4))
    placed = placed.withColumn("block_t", blocks(F.col("t"), days / 2, 2 * days + 2))
    # Blocks that share a hash only make more places meet, and these are measured.
    placed = placed.select(F.xxhash64("block_x", "block_y", "block_z", "block_t").alias("block"), "group", "latitude", "longitude", "t")
    block = Window.partitionBy("block")
    apart = (placed.withColumns({"low": F.min("group").over(block), "high": F.max("group").over(block)})
             .where("low < high").drop("low", "high"))
    close = (F.abs(F.col("one.t") - F.col("two.t")) <= days) & (metres_between(
        F.col("one.latitude"), F.col("one.longitude"), F.col("two.latitude"), F.col("two.longitude")) <= metres)
    return (apart.alias("one").join(apart.alias("two"), "block").where(F.col("one.group") < F.col("two.group")).where(close)
            .select(F.col("one.group").alias("a"), F.col("two.group").alias("b")).distinct())


def light_outages(rows: DataFrame, metres: float = OUTAGE_METRES, days: int = OUTAGE_DAYS) -> DataFrame:
    """Outages out of the located request rows of the light feeds, single reports included.

    ``outage`` is the smallest request number in it.  Rows without a request
    number, a creation day or a position are left out.
    """
    known = F.col("request_id").isNotNull() & F.col("created_date").isNotNull() & has_position()
    reports = rows.where(F.col("feed").isin(*LIGHT_FEEDS) & known).select("request_id", "created_date", "latitude", "longitude")
    placed = reports.withColumn("cell", _cell(metres, days))
    per_request = stored(placed.groupBy("request_id").agg(
        F.min("created_date").alias("first_day"), F.max("created_date").alias("last_day"),
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"),
        F.min("cell").alias("cell"), F.max("cell").alias("last_cell")))
    places = stored(reports.select("latitude", "longitude", "created_date").distinct()
                    .withColumns({"cell": _cell(metres, days), "shifted": _cell(metres, days, 0.5)}))

    # Cells that a repeated request number connects, and those that overlap in the shifted grid.
    several = stored(per_request.where("cell < last_cell").select("request_id", F.col("cell").alias("a")))
    repeated = placed.join(several, "request_id").select("a", F.col("cell").alias("b")).distinct()
    groups = connected_components(repeated.unionByName(_overlapping(places))).toDF("cell", "group")
    in_group = F.coalesce("group", "cell").alias("group")
    grouped = places.join(groups, "cell", "left").select("latitude", "longitude", "created_date", in_group)
    joined = connected_components(_nearby(grouped, metres, days)).toDF("group", "outage")

    return (per_request.join(groups, "cell", "left").withColumn("group", in_group).join(joined, "group", "left")
            .groupBy(F.coalesce("outage", "group").alias("of"))
            .agg(F.min("request_id").alias("outage"),
                 F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
                 F.count(F.lit(1)).alias("requests"),
                 F.min("south").alias("south"), F.max("north").alias("north"),
                 F.min("west").alias("west"), F.max("east").alias("east"))
            .drop("of"))
