"""Flat-listing reports: outlier fences and trim, time on market, seasonality, settlements.

Every report starts from the same cleaned selection: flats inside the
percentile fences (taken over *all* flats, before any other filter), joined
to their listing and, where needed, to the settlement and settlement kind.
The fences are one row, broadcast, so the trim is a filter without a shuffle;
flats and listings meet in one join on the flat id.  Aggregates are grouped
on a handful of keys (period, region, month, settlement), and every total
used as a denominator comes from the grouped result, not from a rescan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (
    BUYERS_TAG,
    METRO,
    ON_SALE,
    OBLAST,
    SELLERS_TAG,
    TOWN,
    month_start,
    region_label,
    removal_day,
    round_even,
    round_ratio,
    sales_period,
)
from marketlens.operators import (
    attach_row,
    seasonal_profile,
    group_mode,
    inside_fences,
    percentile_fences,
    share_of_total,
    trim_outliers,
)

# Output name -> (column, percentile level) of the outlier fences.
FENCES = {
    "total_area_limit": ("total_area", 0.99),
    "rooms_limit": ("rooms", 0.99),
    "balcony_limit": ("balcony", 0.99),
    "ceiling_height_limit_h": ("ceiling_height", 0.99),
    "ceiling_height_limit_l": ("ceiling_height", 0.01),
}

# Column -> (lower fence, upper fence, NULL passes).  Bounds are strict.
TRIM_RULES = {
    "total_area": (None, "total_area_limit", False),
    "rooms": (None, "rooms_limit", True),
    "balcony": (None, "balcony_limit", True),
    "ceiling_height": ("ceiling_height_limit_l", "ceiling_height_limit_h", True),
}


# ------------------------------------------------------------------ the trim

def listing_fences(flats: DataFrame) -> DataFrame:
    """The five exact discrete percentile fences over every flat (exactly one row)."""
    return percentile_fences(flats, FENCES).select(*FENCES)


def trimmed_flats(flats: DataFrame, fences: DataFrame | None = None) -> DataFrame:
    """Flats strictly inside the fences; NULL rooms, balconies and heights pass, NULL areas do not.

    ``fences`` is ``listing_fences(flats)``, computed here unless given: a job
    running several reports computes it once and hands it to each.
    """
    return trim_outliers(flats, listing_fences(flats) if fences is None else fences, TRIM_RULES)


def trimmed_listings(flats: DataFrame) -> DataFrame:
    """Ids of the flats that survive the outlier trim."""
    return trimmed_flats(flats).select("id")


def trim_audit(flats: DataFrame) -> DataFrame:
    """What the trim removes: per rule its fences, NULL values, rejected flats, and flats kept by all rules.

    One aggregate over the flats (with the one-row fences attached), then
    unpivoted into one row per rule.
    """
    fences = listing_fences(flats)
    rows = attach_row(flats, fences)
    passes = {}
    for col, (lo, hi, keep) in TRIM_RULES.items():
        passes[col] = inside_fences({col: (F.col(lo) if lo else None, F.col(hi) if hi else None, keep)})
    all_pass = inside_fences({
        col: (F.col(lo) if lo else None, F.col(hi) if hi else None, keep) for col, (lo, hi, keep) in TRIM_RULES.items()
    })
    agg = rows.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in TRIM_RULES],
        *[F.count_if(~passes[c]).alias(f"rejected_{c}") for c in TRIM_RULES],
        F.count_if(all_pass).alias("kept_by_all"),
        *[F.first(F.col(f)).alias(f) for f in FENCES],
    )
    per_rule = []
    for col, (lo, hi, _) in TRIM_RULES.items():
        per_rule.append(F.struct(
            F.lit(col).alias("rule"),
            (F.col(lo).cast("double") if lo else F.lit(None).cast("double")).alias("lower_fence"),
            F.col(hi).cast("double").alias("upper_fence"),
            F.col(f"nulls_{col}").alias("nulls"),
            F.col(f"rejected_{col}").alias("rejected"),
            F.col("kept_by_all").alias("kept_by_all"),
        ))
    # When there are no flats the fences are NULL; ``first`` over no rows keeps them NULL.
    return agg.select(F.explode(F.array(*per_rule)).alias("r")).select("r.*")


# ------------------------------------------------------------- the selection

def listing_period_labels(adverts: DataFrame) -> DataFrame:
    """Every listing with its days on market and the period band of that number."""
    return adverts.select("id", "days_exposition", sales_period("days_exposition").alias("sales_period"))


def trimmed_listing_rows(flats: DataFrame, adverts: DataFrame, fences: DataFrame | None = None) -> DataFrame:
    """Trimmed flats joined to their listing (one row per listing that has a kept flat)."""
    return trimmed_flats(flats, fences).join(adverts, "id", "inner")


def with_places(rows: DataFrame, cities: DataFrame | None = None, place_types: DataFrame | None = None,
                known_city: bool = False) -> DataFrame:
    """Attach settlement and kind names; ``known_city`` keeps only settlements found in ``cities``."""
    if cities is not None:
        rows = rows.join(cities, "city_id", "inner" if known_city else "left")
    if place_types is not None:
        rows = rows.join(place_types, "type_id", "left")
    return rows


def unit_price() -> "F.Column":
    """Price per square metre of one listing; NULL without a price or an area."""
    return F.try_divide(F.col("last_price"), F.col("total_area"))


# ------------------------------------------------- time on market by segment

def listing_duration_segments(flats: DataFrame, adverts: DataFrame, cities: DataFrame, place_types: DataFrame,
                              metro: str = METRO, kind: str = TOWN, fences: DataFrame | None = None) -> DataFrame:
    """Sold town listings per (time-on-market period, region).

    A NULL period (no band matches) is its own group, and its rooms mode is
    NULL.  The three shares use totals over both regions and all periods.
    """
    rows = with_places(trimmed_listing_rows(flats, adverts, fences), cities, place_types).where(
        (F.col("type") == kind) & F.col("days_exposition").isNotNull()
    )
    seg = rows.groupBy(
        sales_period("days_exposition").alias("sales_period"),
        region_label("city", metro, OBLAST if metro == METRO else "other").alias("region"),
    ).agg(
        F.count(F.lit(1)).alias("count_advert"),
        F.avg(unit_price()).alias("_unit"),
        F.avg("total_area").alias("_area"),
        group_mode("rooms").alias("_mode"),
        F.median("rooms").alias("median_rooms"),
        F.median("balcony").alias("median_balcony"),
        F.median("floors_total").alias("median_floors_total"),
        F.median("parks_around3000").alias("median_parks_around3000"),
        F.median("ponds_around3000").alias("median_ponds_around3000"),
        F.sum("is_apartment").alias("_apartments"),
        F.sum("open_plan").alias("_open_plans"),
    )
    shared = share_of_total(seg, {
        "share_advert": "count_advert",
        "share_is_apartment": "_apartments",
        "share_open_plan": "_open_plans",
    })
    return shared.select(
        "sales_period", "region", "count_advert", "share_advert",
        round_even("_unit").alias("avg_cost_per_square_meter"),
        round_even("_area").alias("avg_total_area"),
        F.when(F.col("sales_period").isNotNull(), F.col("_mode")).alias("mode_rooms"),
        "median_rooms", "median_balcony", "median_floors_total",
        "median_parks_around3000", "median_ponds_around3000",
        "share_is_apartment", "share_open_plan",
    ).orderBy(F.col("sales_period").asc_nulls_last())


# -------------------------------------------------------------- seasonality

def _seasonal_selection(flats, adverts, place_types, start, end, kind, fences=None) -> DataFrame:
    rows = with_places(trimmed_listing_rows(flats, adverts, fences), None, place_types)
    return rows.where(
        (F.col("type") == kind)
        & F.col("first_day_exposition").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def _posting_and_removal_months(rows: DataFrame) -> DataFrame:
    """Listings per month of publication and of removal (NULL while on sale), with what their means need.

    A few thousand rows at most.  Both sides of the monthly tables are taken
    from them, so flats and listings are trimmed and joined once.
    """
    unit, area = unit_price(), F.col("total_area")
    return rows.groupBy(
        month_start("first_day_exposition").alias("posted"),
        month_start(removal_day("first_day_exposition", "days_exposition")).alias("removed"),
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(unit).alias("units"), F.count(unit).alias("n_units"), F.sum(area).alias("areas"), F.count(area).alias("n_areas"),
    )


def monthly_profile(months: DataFrame, month: str) -> DataFrame:
    """Month-of-year profile of ``posted`` or ``removed``: count, exact share, rounded unit-price and area means, rank by count.

    The result has at most 12 rows, so the share total and the rank are
    windows over that small table.
    """
    means = {name: F.try_divide(F.sum(total), F.sum(n).cast("double"))
             for name, total, n in (("_unit", "units", "n_units"), ("_area", "areas", "n_areas"))}
    profile = seasonal_profile(months.where(F.col(month).isNotNull()), month, means, count=F.sum("listings"))
    return profile.select(
        "number_month", "count_advert", "share_advert",
        round_even("_unit").alias("avg_cost_per_square_meter"),
        round_even("_area").alias("avg_total_area"),
        "rank_month",
    )


SIDE_COLUMNS = ["tag", "number_month", "count_advert", "share_advert", "avg_cost_per_square_meter",
                "avg_total_area", "rank_month"]


def _side(profile: DataFrame, prefix: str, tag: str) -> DataFrame:
    return profile.select(
        F.lit(tag).alias(f"{prefix}_tag"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in SIDE_COLUMNS[1:]],
    )


def listing_seasonality(flats: DataFrame, adverts: DataFrame, place_types: DataFrame,
                        start: str = "2015-01-01", end: str = "2018-12-31", kind: str = TOWN,
                        fences: DataFrame | None = None) -> DataFrame:
    """Month-of-year postings against real removals of town listings published in [start, end].

    The removal month is that of publication day plus days on market (rounded,
    halves to even), which may fall after ``end``.  Months seen on one side
    only have NULLs on the other.
    """
    months = _posting_and_removal_months(_seasonal_selection(flats, adverts, place_types, start, end, kind, fences))
    posting = _side(monthly_profile(months, "posted"), "posting", SELLERS_TAG)
    removal = _side(monthly_profile(months, "removed"), "removal", BUYERS_TAG)
    return posting.join(removal, posting["posting_number_month"] == removal["removal_number_month"], "full")


def listing_seasonality_as_written(flats: DataFrame, adverts: DataFrame, place_types: DataFrame,
                                   start: str = "2015-01-01", end: str = "2018-12-31",
                                   kind: str = TOWN, fences: DataFrame | None = None) -> DataFrame:
    """The monthly table as originally specified: its removal side repeats the posting side.

    Only the removal share differs: the posting count over the number of
    selected listings that were removed, so those shares can sum past 1.
    ``listing_seasonality`` is the corrected form.
    """
    months = _posting_and_removal_months(_seasonal_selection(flats, adverts, place_types, start, end, kind, fences))
    profile = monthly_profile(months, "posted")
    removed_total = months.agg(F.coalesce(F.sum(F.when(F.col("removed").isNotNull(), F.col("listings"))), F.lit(0)).alias("_removed"))
    posting = _side(profile, "posting", SELLERS_TAG)
    return attach_row(posting, removed_total).select(
        *posting.columns,
        F.lit(BUYERS_TAG).alias("removal_tag"),
        F.col("posting_number_month").alias("removal_number_month"),
        F.col("posting_count_advert").alias("removal_count_advert"),
        round_ratio("posting_count_advert", "_removed", 2).alias("removal_share_advert"),
        F.col("posting_avg_cost_per_square_meter").alias("removal_avg_cost_per_square_meter"),
        F.col("posting_avg_total_area").alias("removal_avg_total_area"),
        F.col("posting_rank_month").alias("removal_rank_month"),
    )


# ----------------------------------------------------------- settlements

def settlement_market(flats: DataFrame, adverts: DataFrame, cities: DataFrame, metro: str = METRO,
                      min_listings: int = 20, fences: DataFrame | None = None) -> DataFrame:
    """Per settlement outside the metro with at least ``min_listings`` listings: the market profile.

    The apartment and open-plan shares use totals over *all* selected
    settlements, taken before the ``min_listings`` filter.  The period is that
    of the unrounded mean days on market, else "on sale".
    """
    rows = with_places(trimmed_listing_rows(flats, adverts, fences), cities, known_city=True).where(
        F.col("city") != metro
    )
    per_city = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("count_advert"),
        F.count("days_exposition").alias("removal_advert"),
        F.avg(unit_price()).alias("_unit"),
        F.avg("total_area").alias("_area"),
        F.sum("is_apartment").alias("_apartments"),
        F.sum("open_plan").alias("_open_plans"),
        F.sum("days_exposition").alias("_days"),
        F.avg("days_exposition").alias("_mean_days"),
    )
    shared = share_of_total(per_city, {"share_is_apartment": "_apartments", "share_open_plan": "_open_plans"})
    return shared.where(F.col("count_advert") >= min_listings).select(
        "city", "count_advert", "removal_advert",
        round_ratio("removal_advert", "count_advert", 2).alias("share_removal_advert"),
        round_even("_unit").alias("avg_cost_per_square_meter"),
        round_even("_area").alias("avg_total_area"),
        "share_is_apartment", "share_open_plan",
        round_ratio("_days", "removal_advert", 2).alias("avg_days_exposition"),
        sales_period("_mean_days", ON_SALE).alias("sales_period"),
    ).orderBy(F.col("count_advert").desc())
