"""Ingest jobs: raw tables in, clean tables and quarantines out.

Each ingest has a pure part (DataFrame in, DataFrames out) and a writing part.
The writing part makes one pass over the input: every row is tagged ``clean``
or with the reason it is set aside, and the tagged rows are written once,
partitioned by that tag.  Counts are then read back from the written table, so
the raw input is never scanned twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import valid_day, removal_day
from marketlens.sources.schemas import SCHEMAS

CLEAN = "clean"
STATUS = "status"

PURCHASE_COLUMNS = ["id", "day", "item_code", "amount", "received_at"]

LISTING_COLUMNS = [
    "id", "first_day_exposition", "days_exposition", "last_price", "removal_day",
    "city_id", "city", "type_id", "type", "total_area", "rooms", "balcony",
    "ceiling_height", "floors_total", "floor", "is_apartment", "open_plan",
    "parks_around3000", "ponds_around3000",
]

FLAT_ATTRIBUTES = [
    "city_id", "type_id", "total_area", "rooms", "balcony", "ceiling_height",
    "floors_total", "floor", "is_apartment", "open_plan",
    "parks_around3000", "ponds_around3000",
]


@dataclass(frozen=True)
class IngestReport:
    """Where an ingest wrote its tables and how many rows went where."""

    path: str
    read: int
    kept: int
    set_aside: int


# ---------------------------------------------------------------- purchases

def tag_purchases(purchases: DataFrame) -> DataFrame:
    """Every purchase row with its parsed ``day`` and a ``status``.

    ``status`` is ``clean`` when the date text names a real day, otherwise the
    reason the row is quarantined.  The raw ``date`` text is kept for audit.
    """
    day = valid_day("date")
    reason = (
        F.when(F.col("date").isNull(), F.lit("date is NULL"))
        .when(F.trim(F.col("date")) == "", F.lit("date is blank"))
        .otherwise(F.lit("date is not a valid YYYY-MM-DD day"))
    )
    return purchases.select(
        "id", day.alias("day"), "item_code", "amount", "received_at", "date",
        F.when(day.isNotNull(), F.lit(CLEAN)).otherwise(reason).alias(STATUS),
    )


def write_purchases(purchases: DataFrame, out_dir: str) -> IngestReport:
    """Write clean purchases and the quarantine in one pass; see ``read_clean_purchases``."""
    tag_purchases(purchases).write.mode("errorifexists").partitionBy(STATUS).parquet(out_dir)
    return _report(_read_purchases(purchases.sparkSession, out_dir), out_dir)


def _read_tagged(spark: SparkSession, out_dir: str, tag: Callable[..., DataFrame], *tables: str) -> DataFrame:
    """A written table with the schema its tagging gives, so an ingest of no rows reads back too."""
    empty = [spark.createDataFrame([], SCHEMAS[name]) for name in tables]
    return spark.read.schema(tag(*empty).schema).parquet(out_dir)


def _read_purchases(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_tagged(spark, out_dir, tag_purchases, "purchases")


def _read_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_tagged(spark, out_dir, tag_listings, "adverts", "flats", "cities", "place_types")


def read_clean_purchases(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_purchases(spark, out_dir).where(F.col(STATUS) == CLEAN).select(*PURCHASE_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_purchases(spark, out_dir).where(F.col(STATUS) != CLEAN).withColumnRenamed(STATUS, "reason")


def _report(tagged: DataFrame, out_dir: str) -> IngestReport:
    # One row per status value, a handful at most.
    rows = tagged.groupBy(STATUS).count().collect()
    kept = sum(r["count"] for r in rows if r[STATUS] == CLEAN)
    aside = sum(r["count"] for r in rows if r[STATUS] != CLEAN)
    return IngestReport(out_dir, kept + aside, kept, aside)


# ---------------------------------------------------------------- players

def players_with_race(players: DataFrame, races: DataFrame) -> DataFrame:
    """Each player with the name of their race; NULL name for a missing or unknown race.

    ``payer`` is passed through unchanged.  ``races.race_id`` is unique, so the
    left join keeps one row per player.
    """
    return (
        players.join(races, "race_id", "left")
        .select("id", "payer", "race_id", "race", F.col("race").isNotNull().alias("known_race"))
    )


def write_players(players: DataFrame, races: DataFrame, out_dir: str) -> str:
    players_with_race(players, races).write.mode("errorifexists").parquet(out_dir)
    return out_dir


# ---------------------------------------------------------------- listings

def tag_listings(adverts: DataFrame, flats: DataFrame, cities: DataFrame, place_types: DataFrame) -> DataFrame:
    """Listings joined to flats in one full outer join, tagged by outcome.

    ``clean``: the listing has a flat.  ``listing without flat``: quarantined.
    ``flat without listing``: reported.  Settlement and kind names come from
    left joins, NULL when the id is NULL or unknown; nothing is corrected.
    """
    a = adverts.withColumn("_has_advert", F.lit(True))
    f = flats.withColumn("_has_flat", F.lit(True))
    joined = a.join(f, "id", "full")
    status = (
        F.when(F.col("_has_advert") & F.col("_has_flat"), F.lit(CLEAN))
        .when(F.col("_has_advert"), F.lit("listing without flat"))
        .otherwise(F.lit("flat without listing"))
    )
    return (
        joined.join(cities, "city_id", "left")
        .join(place_types, "type_id", "left")
        .select(
            "id", "first_day_exposition", "days_exposition", "last_price",
            removal_day("first_day_exposition", "days_exposition").alias("removal_day"),
            "city_id", "city", "type_id", "type", *FLAT_ATTRIBUTES[2:],
            status.alias(STATUS),
        )
    )


def listings(adverts: DataFrame, flats: DataFrame, cities: DataFrame, place_types: DataFrame) -> DataFrame:
    """One row per listing that has a flat, with the flat's attributes and place names."""
    return (
        adverts.join(flats, "id", "inner")
        .join(cities, "city_id", "left")
        .join(place_types, "type_id", "left")
        .select(
            "id", "first_day_exposition", "days_exposition", "last_price",
            removal_day("first_day_exposition", "days_exposition").alias("removal_day"),
            "city_id", "city", "type_id", "type", *FLAT_ATTRIBUTES[2:],
        )
    )


def write_listings(adverts, flats, cities, place_types, out_dir: str) -> IngestReport:
    """Write listings, quarantined listings and flats without a listing in one pass."""
    tag_listings(adverts, flats, cities, place_types).write.mode("errorifexists").partitionBy(STATUS).parquet(out_dir)
    return _report(_read_listings(adverts.sparkSession, out_dir), out_dir)


def read_clean_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_listings(spark, out_dir).where(F.col(STATUS) == CLEAN).select(*LISTING_COLUMNS)
