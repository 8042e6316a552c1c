"""Where requests arise: wards, map cells and incidents at one address.

All jobs count before they compare: a busy address or a crowded map cell is one
count per day, however many requests it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.formatting import text_form
from civicpulse.operators.aggregates import count_column, count_rows
from civicpulse.operators.ordering import order_by
from civicpulse.operators.spreading import in_tasks

# Widths of map cells, in millionths of a degree: about 11 km, 1.1 km and 110 m from south to north.
CELL_SIZES = (100_000, 10_000, 1_000)
# A request this many days after the one before it at the same address begins a new incident.
INCIDENT_GAP_DAYS = 7


def requests_per_ward_day(rows: DataFrame) -> DataFrame:
    """Requests per (created_date, ward) over all feeds, largest count first.

    Groups whose rows all lack a request number are kept with a count of 0.
    """
    counts = count_column(rows.where(F.col("ward").isNotNull()), ["created_date", "ward"], "request_id", "request_count")
    return order_by(counts, (("request_count", "desc"), ("created_date", "asc"), ("ward", "asc")))


def has_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether a row has a position on the globe; 0 and 0 together mark a missing one.  NaN lies beyond all numbers."""
    lat, lon = F.col(latitude), F.col(longitude)
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def _millionths(c: str) -> Column:
    """Degrees as whole millionths, halves away from zero."""
    return F.round(F.round(F.col(c), 6) * 1_000_000).cast("int")


def map_cells(rows: DataFrame, sizes: Sequence[int] = CELL_SIZES) -> DataFrame:
    """Requests per map cell and feed at several cell sizes, from one pass over the rows.

    ``south`` and ``west`` are a cell's lower edges in millionths of a degree;
    a position on an edge belongs to the cell that begins there.
    """
    placed = rows.where(F.col("request_id").isNotNull() & has_position()).select(
        "feed", _millionths("latitude").alias("lat"), _millionths("longitude").alias("lon"))
    # Counted at the smallest size first where that divides the others, so few rows are expanded.
    finest = min(sizes)
    if all(size % finest == 0 for size in sizes):
        lower = {c: F.col(c) - F.pmod(F.col(c), F.lit(finest)) for c in ("lat", "lon")}
        placed = count_rows(placed.withColumns(lower), ["feed", "lat", "lon"], "n")
    else:
        placed = placed.withColumn("n", F.lit(1))
    at_sizes = placed.select("feed", "lat", "lon", "n", F.explode(F.array(*map(F.lit, sizes))).alias("cell_size"))
    lower_edge = lambda c: (F.col(c) - F.pmod(F.col(c), F.col("cell_size"))).cast("int")
    return (at_sizes.groupBy("cell_size", lower_edge("lat").alias("south"), lower_edge("lon").alias("west"), "feed")
            .agg(F.sum("n").cast("long").alias("requests")))


def address_incidents(rows: DataFrame, gap_days: int = INCIDENT_GAP_DAYS) -> DataFrame:
    """Requests of one feed at one address grouped into incidents.

    A request more than ``gap_days`` days after the one before it starts a new
    incident, so an incident lasts as long as calls keep coming.  Addresses are
    compared without regard to case and white space.
    """
    known = rows.where(F.col("request_id").isNotNull() & F.col("created_date").isNotNull())
    known = known.withColumn("address", text_form("street_address")).where(F.col("address") != "")
    known = in_tasks(known.select("feed", "address", "created_date"), "feed", "address")
    per_day = count_rows(known, ["feed", "address", "created_date"], "requests")
    by_day = Window.partitionBy("feed", "address").orderBy("created_date")
    starts = F.coalesce(F.datediff("created_date", F.lag("created_date").over(by_day)) > gap_days, F.lit(True))
    numbered = per_day.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(by_day))
    return numbered.groupBy("feed", "address", "incident").agg(
        F.min("created_date").alias("first_day"),
        F.max("created_date").alias("last_day"),
        F.sum("requests").cast("long").alias("requests"),
    ).drop("incident")


def fill_missing_areas(rows: DataFrame) -> DataFrame:
    """Request rows whose missing service area or ward is taken from other requests at the same address.

    An address's usual value is the one that most of its rows have, the
    smallest if several are as frequent.  Known values never change.
    """
    areas = ("ssa", "ward")
    form = text_form("street_address")
    placed = rows.select("feed", "request_id", "created_date", F.nullif(form, F.lit("")).alias("address"), *areas)
    known = placed.where(F.col("address").isNotNull()).select("address", F.inline(F.array(*(
        F.struct(F.lit(area).alias("area"), F.col(area).alias("value")) for area in areas)))).where("value is not null")
    usual = (count_rows(known, ["address", "area", "value"], "n")
             .groupBy("address").agg(*(
                 F.max_by(F.when(F.col("area") == area, F.col("value")),
                          F.when(F.col("area") == area, F.struct("n", -F.col("value").cast("long")))).alias(f"usual_{area}")
                 for area in areas)))
    # Rows that need no value, or have no address to take it from, stay out of the join and can't crowd one task.
    missing = F.col("address").isNotNull() & (F.col("ssa").isNull() | F.col("ward").isNull())
    spread = F.concat(F.lit("\n"), F.xxhash64("request_id", "created_date", "feed").cast("string"))
    joined = placed.withColumn("key", F.when(missing, F.col("address")).otherwise(spread)).join(
        usual.withColumnRenamed("address", "key"), "key", "left")
    filled = {area: F.coalesce(F.col(area), F.col(f"usual_{area}")) for area in areas}
    return joined.select(
        "feed", "request_id", "created_date", "address", *(value.alias(area) for area, value in filled.items()),
        *((F.col(area).isNull() & value.isNotNull()).alias(f"{area}_filled") for area, value in filled.items()))
