"""Further listing reports on the trimmed selection: rooms, settlements, months, prices, change history.

They share the selection of ``realty``: flats inside the fences joined to
their listing.  Medians of small domains (room counts, storeys, days on
market) use Spark's exact ``median``, which keeps one count per distinct
value; medians and quartiles of prices per square metre, whose distinct
values grow with the data, use the distributed ``exact_percentiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import METRO, TOWN, month_start, region_label, removal_day, round_ratio, safe_ratio
from marketlens.operators import exact_percentiles, group_mode, unit_price_profile
from marketlens.plans.realty import trimmed_listing_rows, unit_price, with_places


def _town_rows(flats, adverts, cities, place_types, kind=TOWN) -> DataFrame:
    return with_places(trimmed_listing_rows(flats, adverts), cities, place_types).where(F.col("type") == kind)


def mode_rooms_by_settlement(flats: DataFrame, adverts: DataFrame, cities: DataFrame) -> DataFrame:
    """Per known settlement id: listings, most common rooms (ties lowest) and median rooms."""
    rows = with_places(trimmed_listing_rows(flats, adverts), cities, known_city=True)
    return rows.groupBy("city_id", "city").agg(
        F.count(F.lit(1)).alias("listings"),
        group_mode("rooms").alias("mode_rooms"),
        F.median("rooms").alias("median_rooms"),
    )


def unit_price_by_rooms(flats, adverts, cities, place_types, metro: str = METRO) -> DataFrame:
    """Town listings per (region, rooms): listings, rounded mean unit price and area, median storeys."""
    rows = _town_rows(flats, adverts, cities, place_types).withColumn("region", region_label("city", metro))
    return unit_price_profile(rows, "last_price", "total_area", ["region", "rooms"], medians=["floors_total"])


def sell_speed_by_rooms(flats, adverts, cities, place_types, metro: str = METRO) -> DataFrame:
    """Town listings per (region, rooms): listings, sold, median and mean days on market of the sold."""
    rows = _town_rows(flats, adverts, cities, place_types)
    agg = rows.groupBy(region_label("city", metro).alias("region"), "rooms").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("days_exposition").alias("sold"),
        F.median("days_exposition").alias("median_days"),
        F.sum("days_exposition").alias("_days"),
    )
    return agg.select(
        "region", "rooms", "listings", "sold", "median_days",
        round_ratio("_days", "sold", 2).alias("avg_days"),
    )


def layout_sell_speed(flats, adverts, cities, place_types, metro: str = METRO) -> DataFrame:
    """Sold town listings per (region, open-plan flag): count, median and mean days, share sold within 90 days."""
    rows = _town_rows(flats, adverts, cities, place_types).where(F.col("days_exposition").isNotNull())
    agg = rows.groupBy(region_label("city", metro).alias("region"), "open_plan").agg(
        F.count(F.lit(1)).alias("sold"),
        F.median("days_exposition").alias("median_days"),
        F.sum("days_exposition").alias("_days"),
        F.count_if(F.col("days_exposition") <= 90).alias("_fast"),
    )
    return agg.select(
        "region", "open_plan", "sold", "median_days",
        round_ratio("_days", "sold", 2).alias("avg_days"),
        safe_ratio("_fast", "sold").alias("share_within_90"),
    )


def rooms_mix_by_region(flats, adverts, cities, metro: str = METRO) -> DataFrame:
    """Trimmed listings per (region, rooms) and their share of the region's listings."""
    rows = with_places(trimmed_listing_rows(flats, adverts), cities)
    agg = rows.groupBy(region_label("city", metro).alias("region"), "rooms").agg(
        F.count(F.lit(1)).alias("listings")
    )
    # One row per (region, room count): a small table.
    return agg.select(
        "region", "rooms", "listings",
        safe_ratio(F.col("listings"), F.sum("listings").over(Window.partitionBy("region"))).alias("share"),
    )


def settlement_month_postings(flats, adverts, cities) -> DataFrame:
    """New listings and those later sold per (settlement name, calendar month)."""
    rows = with_places(trimmed_listing_rows(flats, adverts), cities, known_city=True)
    return rows.groupBy("city", month_start("first_day_exposition").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("days_exposition").alias("sold_later"),
    )


def days_on_market_by_settlement(flats, adverts, cities) -> DataFrame:
    """Per settlement name: listings, sold, and the 0.5 and 0.9 continuous percentiles of days on market."""
    rows = with_places(trimmed_listing_rows(flats, adverts), cities, known_city=True)
    # Day counts are a small domain, so Spark's own exact percentile holds few distinct values.
    quantiles = F.percentile("days_exposition", F.array(F.lit(0.5), F.lit(0.9)))
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"), F.count("days_exposition").alias("sold"), quantiles.alias("_days")
    )
    return agg.select(
        "city", "listings", "sold",
        F.col("_days")[0].alias("median_days"), F.col("_days")[1].alias("p90_days"),
    )


def unit_price_quartiles_by_region(flats, adverts, cities, metro: str = METRO) -> DataFrame:
    """Per region: priced listings and exact quartiles of price per square metre."""
    rows = with_places(trimmed_listing_rows(flats, adverts), cities).where(F.col("last_price").isNotNull())
    values = rows.select(region_label("city", metro).alias("region"), unit_price().alias("unit"))
    counts = values.groupBy("region").agg(F.count(F.lit(1)).alias("listings"))
    q = exact_percentiles(values, "unit", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["region"], kind="cont")
    return counts.join(q, "region", "left").select("region", "listings", "p25", "p50", "p75")


def monthly_listing_trend(flats, adverts, place_types, kind: str = TOWN) -> DataFrame:
    """Per calendar month: town listings published, listings removed, median unit price of new listings."""
    rows = with_places(trimmed_listing_rows(flats, adverts), None, place_types).where(F.col("type") == kind)
    posted = rows.groupBy(month_start("first_day_exposition").alias("month")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    removed = (
        rows.where(F.col("days_exposition").isNotNull())
        .groupBy(month_start(removal_day("first_day_exposition", "days_exposition")).alias("month"))
        .agg(F.count(F.lit(1)).alias("removals"))
    )
    medians = exact_percentiles(
        rows.select(month_start("first_day_exposition").alias("month"), unit_price().alias("unit")),
        "unit", {"median_unit_price": 0.5}, by=["month"], kind="cont",
    )
    months = posted.join(removed, "month", "full")
    return months.join(medians, "month", "left").select(
        "month",
        F.coalesce("postings", F.lit(0)).alias("postings"),
        F.coalesce("removals", F.lit(0)).alias("removals"),
        "median_unit_price",
    )


def open_listing_age(flats, adverts, cities, as_of: str = "2019-07-01", metro: str = METRO) -> DataFrame:
    """Listings still on sale on ``as_of`` (no trim), per region: count, median and maximum age, over 180 days."""
    day = F.lit(as_of).cast("date")
    open_rows = adverts.where(F.col("days_exposition").isNull() & (F.col("first_day_exposition") < day))
    rows = open_rows.join(flats.select("id", "city_id"), "id", "inner").join(cities, "city_id", "left")
    aged = rows.select(
        region_label("city", metro).alias("region"), F.datediff(day, "first_day_exposition").alias("age")
    )
    return aged.groupBy("region").agg(
        F.count(F.lit(1)).alias("open_listings"),
        F.median("age").alias("median_age_days"),
        F.max("age").cast("int").alias("max_age_days"),
        F.count_if(F.col("age") > 180).alias("over_180"),
    )


def latest_changes(advert_changes: DataFrame) -> DataFrame:
    """Per listing id in the change feed: distinct changes and the latest change.

    The latest change has the greatest ``changed_at``, ties to the greatest
    ``change_id``; repeated rows of one change collapse because they are
    equal.  One aggregate per listing id, with a partial aggregate per task.
    """
    latest = F.max(F.struct("changed_at", "change_id", "last_price", "days_exposition"))
    return advert_changes.groupBy("id").agg(
        F.count_distinct("change_id").alias("changes"),
        latest.alias("_latest"),
    ).select(
        "id", "changes",
        F.col("_latest.last_price").alias("latest_price"),
        F.col("_latest.days_exposition").alias("latest_days"),
    )


def advert_price_history(adverts: DataFrame, advert_changes: DataFrame) -> DataFrame:
    """Per listing with at least one change: changes, first and latest price, their ratio, removal state."""
    latest = latest_changes(advert_changes)
    joined = adverts.select("id", F.col("last_price").alias("first_price")).join(latest, "id", "inner")
    return joined.select(
        "id", "changes", "first_price", "latest_price",
        F.when(F.col("first_price") != 0, F.col("latest_price") / F.col("first_price")).alias("price_ratio"),
        F.col("latest_days").isNotNull().alias("removed"),
    )


def price_cut_effect(flats: DataFrame, adverts: DataFrame, advert_changes: DataFrame, cities: DataFrame,
                     start: str = "2019-07-01", cut_days: int = 30, sale_days: int = 90,
                     metro: str = METRO) -> DataFrame:
    """Whether a price cut makes a listing sell faster: per region and cut flag, sales after the cut period.

    The cut period is the ``cut_days`` days from ``start``.  Compared are the
    listings with a flat that were published before ``start`` and still on
    sale when the period ended, so that every sale counted comes after the
    cut.  A price was cut if a change in the period asks less than the
    published price.  ``sold``: removed within ``sale_days`` days of the end
    of the period; the day counts start at that end and cover those sales.
    The change feed is reduced to one row per listing before the join.
    """
    first = F.lit(start).cast("date")
    end = F.date_add(first, cut_days)
    changed_on = F.col("changed_at").cast("date")
    per_listing = advert_changes.groupBy("id").agg(
        F.max(F.struct("changed_at", "change_id", "days_exposition")).alias("_latest"),
        F.min(F.when((changed_on >= first) & (changed_on < end), F.col("last_price"))).alias("_lowest"),
    )
    days = F.when(F.col("_latest").isNotNull(), F.col("_latest.days_exposition")).otherwise(F.col("days_exposition"))
    rows = (
        adverts.where(F.col("first_day_exposition") < first)
        .join(flats.select("id", "city_id"), "id", "inner")
        .join(per_listing, "id", "left")
        .join(cities, "city_id", "left")
        .select(
            region_label("city", metro).alias("region"),
            F.coalesce(F.col("_lowest") < F.col("last_price"), F.lit(False)).alias("price_cut"),
            F.datediff(removal_day("first_day_exposition", days), end).alias("_wait"),
        )
        .where(F.col("_wait").isNull() | (F.col("_wait") >= 0))
    )
    wait = F.when(F.col("_wait") < sale_days, F.col("_wait"))
    agg = rows.groupBy("region", "price_cut").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(wait).alias("sold"),
        F.median(wait).alias("median_days"),
        F.sum(wait).alias("_days"),
    )
    return agg.select(
        "region", "price_cut", "listings", "sold",
        safe_ratio("sold", "listings").alias("sold_share"),
        "median_days",
        round_ratio("_days", "sold", 2).alias("avg_days"),
    )


def time_to_sale_curve(flats: DataFrame, adverts: DataFrame, cities: DataFrame, place_types: DataFrame,
                       as_of: str = "2019-07-01", metro: str = METRO, kind: str = TOWN) -> DataFrame:
    """Per region and day count: the share of town flats still unsold after so many days on sale.

    The Kaplan-Meier estimate.  A flat still on sale on ``as_of`` counts as at
    risk for as long as it has been watched, so slow flats are not left out.
    Listings are counted per (region, days) first; the running figures are
    taken over those counts, at most one row per day of the listings' history.
    """
    today = F.lit(as_of).cast("date")
    removed_on = removal_day("first_day_exposition", "days_exposition")
    was_sold = F.coalesce(removed_on < today, F.lit(False))
    watched = with_places(trimmed_listing_rows(flats, adverts), cities, place_types).where(
        (F.col("type") == kind) & (F.col("first_day_exposition") < today)
    ).select(
        region_label("city", metro).alias("region"),
        F.datediff(F.when(was_sold, removed_on).otherwise(today), "first_day_exposition").alias("days"),
        was_sold.alias("_sold"),
    )
    counts = watched.where(F.col("days") >= 0).groupBy("region", "days").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_sold").alias("sold")
    )
    region = Window.partitionBy("region")
    at_risk = counts.withColumn("at_risk", F.sum("_n").over(region.orderBy(F.desc("days")))).where(F.col("sold") > 0)
    # The product as a sum of logarithms; the last flat's sale makes the share exactly 0.
    kept = F.when(F.col("sold") < F.col("at_risk"), F.log1p(-F.col("sold") / F.col("at_risk")))
    so_far = region.orderBy("days")
    share = F.when(F.col("sold") == F.col("at_risk"), F.lit(0.0)).otherwise(F.exp(F.sum(kept).over(so_far)))
    return at_risk.select("region", "days", "at_risk", "sold", share.alias("share_unsold"))
