"""What a lower price would do for the chance of selling soon.

The model looks back at earlier days: which flats were on sale on each, and
which of them were gone 90 days later.  It learns from how dear a flat was for
its settlement, its size, and how long it had been on sale.  Its chance is
bound to rise, or at least not to fall, as the price falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import removal_day
from marketlens.plans.chances import learned_chances
from marketlens.sources.storage import reliable_checkpoint

DAYS = 90
CUTS = (0, 5, 10)
#: How many earlier days are looked back at, each ``DAYS`` before the next.
LOOKS_BACK = 3
#: Listings a settlement needs before its own price level counts as much as the overall one.
BORROWED = 5
FEATURES = ["dearness", "size", "waited", "waited_long"]


def _on_sale(rows: DataFrame, day: Column) -> DataFrame:
    return rows.withColumn("day", day).where((F.col("first_day_exposition") < F.col("day")) & (
        F.col("removed_on").isNull() | (F.col("removed_on") >= F.col("day"))))


def _with_levels(rows: DataFrame, as_of: Column) -> DataFrame:
    """Adds ``level``, the log of the usual price per square metre where the flat is, from listings before ``as_of``."""
    known = rows.where((F.col("first_day_exposition") < as_of) & F.col("unit").isNotNull())
    overall = known.agg(F.percentile_approx("unit", 0.5, 1000)).first()[0] or 0.0
    near = F.greatest(F.least(F.col("unit") - overall, F.lit(1.0)), F.lit(-1.0))
    places = known.groupBy("city_id").agg((F.sum(near) / (F.count(F.lit(1)) + BORROWED)).alias("_place"))
    return rows.join(places, "city_id", "left").withColumn("level", F.coalesce("_place", F.lit(0.0)) + overall).drop("_place")


def _features(rows: DataFrame) -> DataFrame:
    """A missing price counts as usual, a missing area as 50 square metres."""
    waited = F.datediff("day", "first_day_exposition").cast("double")
    return rows.select(
        "*", F.coalesce(F.col("unit") - F.col("level"), F.lit(0.0)).alias("dearness"),
        F.log(F.when(F.col("total_area") > 0, F.col("total_area")).otherwise(50.0)).alias("size"),
        F.log1p(waited).alias("waited"), (waited / 365).alias("waited_long"))


def price_cut_advice(relistings: DataFrame, flats: DataFrame, cities: DataFrame, as_of: str = "2021-07-01") -> DataFrame:
    """Per flat on sale on ``as_of`` and price cut: the new price and the chance of being sold within 90 days."""
    today = F.lit(as_of).cast("date")
    places = flats.join(cities.select("city_id"), "city_id", "left_semi").select("id", "city_id")
    rows = relistings.join(flats.select("id", "total_area"), "id", "left").join(places, "id", "left").select(
        "id", "city_id", "total_area", "first_day_exposition", "last_price",
        removal_day("first_day_exposition", "days_exposition").alias("removed_on"),
        F.when((F.col("last_price") > 0) & (F.col("total_area") > 0), F.log(F.col("last_price") / F.col("total_area"))).alias("unit"))
    rows = reliable_checkpoint(_with_levels(rows, today))
    days = F.explode(F.array(*(F.date_sub(today, DAYS * k) for k in range(1, LOOKS_BACK + 1))))
    past = _features(_on_sale(rows, days)).withColumn(
        "label", F.coalesce(F.col("removed_on") < F.date_add("day", DAYS), F.lit(False)).cast("double"))
    now = _features(_on_sale(rows, today)).withColumn("cut_percent", F.explode(F.array(*map(F.lit, CUTS))))
    kept = 1 - F.col("cut_percent") / 100
    now = now.withColumn("dearness", F.col("dearness") + F.log(kept))
    chances = learned_chances(reliable_checkpoint(past.select(*FEATURES, "label")), now, FEATURES, falling=["dearness"])
    return chances.select("id", "cut_percent", (F.col("last_price") * (100 - F.col("cut_percent")) / 100).alias("price"), "chance")
