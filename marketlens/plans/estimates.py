"""Estimated reports: one cheap pass where the exact report needs several.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna sketch merged
map-side), whose returned value is always a value of the column and whose rank
error is at most ``n / accuracy``.  Distinct counts use HyperLogLog sketches:
``hll_sketch_agg`` builds one small sketch per group on the map side, and the
union of those sketches gives the overall distinct count without a second scan
of the raw rows.  Nothing here sorts or gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import valid_day
from marketlens.operators import attach_row
from marketlens.plans.realty import FENCES, trimmed_listing_rows, unit_price, with_places

# Rank error of the quantile sketches, as a fraction of the row count.
QUANTILE_ACCURACY = 10_000
# log2 of the HyperLogLog register count: 2**14 registers, about 0.8% standard error.
HLL_LG_K = 14
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_listing_fences(flats: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """The outlier fences of ``listing_fences`` from one sketch pass over the flats (one row)."""
    return flats.agg(*[
        F.percentile_approx(col, p, accuracy).cast(dict(flats.dtypes)[col]).alias(name)
        for name, (col, p) in FENCES.items()
    ])


def approx_amount_quantiles(purchases: DataFrame, levels=DECILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per level q: a positive purchase amount near the q-quantile (never falling as q rises)."""
    positive = purchases.where(F.col("amount") > 0)
    qs = positive.agg(F.percentile_approx("amount", list(levels), accuracy).alias("_q"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("q"), F.col("_q").alias("amount")))
        .alias("_r")
    ).select(F.col("_r.q").alias("q"), F.col("_r.amount").cast("decimal(12,2)").alias("amount"))


def approx_unit_price_median_by_settlement(flats: DataFrame, adverts: DataFrame, cities: DataFrame,
                                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per settlement name: priced trimmed listings and an estimated median price per square metre."""
    rows = with_places(trimmed_listing_rows(flats, adverts), cities, known_city=True).where(
        F.col("last_price").isNotNull()
    )
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(unit_price(), 0.5, accuracy).alias("median_estimate"),
    )


def approx_item_reach(purchases: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per item code: exact positive purchases, estimated buyers and their share of all buyers.

    The all-buyers estimate is the union of the per-item sketches, a few
    kilobytes per item, so the purchase log is scanned once.
    """
    per_item = (
        purchases.where(F.col("amount") > 0)
        .groupBy("item_code")
        .agg(F.count(F.lit(1)).alias("purchases"), F.hll_sketch_agg("id", lg_k).alias("_sk"))
    )
    total = per_item.agg(F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("_all"))
    # ``total`` is a global aggregate: exactly one row.
    return attach_row(per_item, total).select(
        "item_code",
        "purchases",
        F.hll_sketch_estimate("_sk").cast("double").alias("buyers_estimate"),
        F.try_divide(F.hll_sketch_estimate("_sk").cast("double"), F.col("_all").cast("double")).alias("reach_estimate"),
    )


def approx_distinct_buyers_daily(purchases: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per valid purchase day: exact positive purchases and estimated distinct buyers."""
    rows = purchases.select("id", valid_day("date").alias("day"), "amount").where(
        (F.col("amount") > 0) & F.col("day").isNotNull()
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("buyers_estimate"),
    )
