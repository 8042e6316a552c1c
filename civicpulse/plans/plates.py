"""Plates compared with each other: one form per plate, and plates misread by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.formatting import plate_form
from civicpulse.operators.ordering import order_by


def normalized_plates(plates: DataFrame) -> DataFrame:
    """The plate report with plates that differ only by case or surrounding white space added up."""
    forms = plates.select(plate_form("license_plate").alias("license_plate"), "complaints")
    return (forms.where(F.col("license_plate") != "")
            .groupBy("license_plate").agg(F.sum("complaints").cast("long").alias("complaints")))


def plate_report_normalized(plates: DataFrame) -> DataFrame:
    """Complaints per plate form, largest first."""
    return order_by(normalized_plates(plates), (("complaints", "desc"), ("license_plate", "asc")))


def plate_misreads(plates: DataFrame) -> DataFrame:
    """Pairs of plate forms of which one character inserted, deleted or replaced turns one into the other.

    Instead of comparing all plates, each is joined on what is left of it
    without one character.  Two plates of equal length are a pair if they are
    equal without their character at the same place; a longer plate is one
    with a shorter if it is the shorter without one of its characters.  Only
    hashes of these texts are shuffled, so long notes in the plate column
    stay cheap; the pairs found are checked on the plates themselves.
    """
    forms = normalized_plates(plates).withColumn("id", F.xxhash64("license_plate"))
    text, place = F.col("license_plate"), F.col("place")
    # The substring function counts characters, not bytes.
    rest = F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))
    shorter = (forms.select("id", "license_plate", F.explode(F.sequence(F.lit(1), F.length(text))).alias("place"))
               .select("id", "place", F.xxhash64(rest).alias("rest")))
    replaced = (shorter.alias("one").join(shorter.alias("two"), ["rest", "place"]).where("one.id < two.id")
                .select(F.col("one.id").alias("one"), F.col("two.id").alias("two")))
    inserted = (shorter.join(forms.select(F.col("id").alias("rest")), "rest")
                .select(F.col("id").alias("one"), F.col("rest").alias("two")))
    pairs = replaced.unionByName(inserted).distinct()
    side = lambda name: forms.select(F.col("id").alias(name), F.struct("license_plate", "complaints").alias(f"of_{name}"))
    both = pairs.join(side("one"), "one").join(side("two"), "two")
    both = both.where(F.levenshtein("of_one.license_plate", "of_two.license_plate", 1) == 1)
    first, second = F.least("of_one", "of_two"), F.greatest("of_one", "of_two")
    return both.select(first["license_plate"].alias("plate_a"), second["license_plate"].alias("plate_b"),
                       first["complaints"].alias("complaints_a"), second["complaints"].alias("complaints_b"))
