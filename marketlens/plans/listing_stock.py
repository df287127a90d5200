"""How many listings were on sale each day, and at what price per square metre.

A listing's life is cut into stretches in which its price holds.  Each stretch
adds to its settlement's stock on its first day and takes the same away on the
day after its last, so a running sum over the days gives every day's stock; no
listing is repeated for the days it was on sale.  Prices are summed as exact
decimals, so nothing is left over when the last listing goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import removal_day
from marketlens.sources.listing_history import listing_versions

_EXACT = "decimal(28,12)"


def priced_stretches(adverts: DataFrame, advert_changes: DataFrame) -> DataFrame:
    """(id, since, until, last_price): the days from ``since`` up to, not including, ``until`` on which a listing was on sale at a price.

    Of several changes on one day the last one counts.  ``until`` is NULL for the latest stretch of an unsold listing.
    """
    versions = listing_versions(adverts, advert_changes).withColumn("day", F.to_date("valid_from"))
    in_time = Window.partitionBy("id").orderBy("version")
    after = F.to_date("valid_to")
    lasting = versions.withColumn("next", after).where("next IS NULL OR day IS NULL OR next > day")
    dated = lasting.join(adverts.select("id", "first_day_exposition"), "id").select(
        "id", "last_price", F.greatest("first_day_exposition", "day").alias("since"),
        F.least("next", removal_day("first_day_exposition", "days_exposition")).alias("until"))
    return dated.where("until IS NULL OR until > since")


def listing_stock_by_day(adverts: DataFrame, advert_changes: DataFrame, flats: DataFrame, cities: DataFrame,
                         last_day: str = "2019-12-31") -> DataFrame:
    """Per settlement and day up to ``last_day``: listings on sale and their mean price per square metre.

    ``city_id`` is NULL for listings without a flat or a known settlement.  Days without a listing on sale have no row.
    """
    place = flats.join(cities, "city_id", "left").select(
        "id", F.when(F.col("city").isNotNull(), F.col("city_id")).alias("city_id"), "city", "total_area")
    unit = F.try_divide("last_price", "total_area").cast(_EXACT)
    rows = priced_stretches(adverts, advert_changes).join(place, "id", "left").select("city_id", "city", "since", "until", unit.alias("unit"))

    def ends(day: str, sign: int) -> DataFrame:
        prices = F.coalesce(F.sum("unit"), F.lit(0))
        return rows.where(F.col(day).isNotNull()).groupBy("city_id", "city", F.col(day).alias("day")).agg(
            (F.count(F.lit(1)) * sign).alias("listings"), (F.count("unit") * sign).alias("priced"),
            (prices if sign > 0 else -prices).alias("prices"))

    names = ["listings", "priced", "prices"]
    end = F.date_add(F.lit(last_day).cast("date"), 1)
    change = ends("since", 1).union(ends("until", -1)).groupBy("city_id", "city", "day").agg(*(F.sum(c).alias(c) for c in names)).where(F.col("day") < end)
    in_time = Window.partitionBy("city_id", "city").orderBy("day")
    stock = change.select(
        "city_id", "city", "day", F.coalesce(F.lead("day").over(in_time), end).alias("next"),
        *(F.sum(c).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(c) for c in names))
    days = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day")
    return stock.where("listings > 0").select(
        "city_id", "city", days, F.col("listings").alias("on_sale"),
        F.try_divide(F.col("prices").cast("double"), F.col("priced")).alias("mean_unit_price"))
