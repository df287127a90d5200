"""The game's monetisation reports: payers, purchases, items, races, frequency.

Inputs are the raw tables (players, races, purchases, item_catalog).  A *sale*
is a purchase with ``amount > 0``; a *buyer* is a player with a sale; a
*payer* is a player whose ``payer`` flag is 1 (payers and buyers differ).
Every report aggregates the purchase log per key before it joins anything, so
the plan shuffles pre-aggregated rows, never the raw log, across a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (
    PAYER_LABELS,
    TIER_LABELS,
    label_values,
    round_ratio,
    valid_day,
)
from marketlens.operators import (
    numeric_profile,
    catalog_coverage,
    condition_share,
    conversion_funnel,
    entity_cadence,
    equal_count_tiers,
    flag_rate,
    item_penetration,
    per_entity_activity,
    per_entity_totals,
)


def sales(purchases: DataFrame) -> DataFrame:
    """Purchases with a positive amount; repeated rows stay, each is a sale."""
    return purchases.where(F.col("amount") > 0)


def dated_sales(purchases: DataFrame) -> DataFrame:
    """Sales whose date text names a valid day, with that ``day``."""
    return sales(purchases).withColumn("day", valid_day("date")).where(F.col("day").isNotNull())


def per_player_sales(purchases: DataFrame) -> DataFrame:
    """One row per buyer: ``purchases`` (sales) and ``spend`` (their amount)."""
    return per_entity_totals(sales(purchases), "id", "amount", events_col="purchases", value_col="spend")


# --------------------------------------------------------------------- payers

def payer_share(players: DataFrame) -> DataFrame:
    """Players, paying players and the share of payers (exactly one row).

    The share is the mean of the non-NULL flags, unrounded.
    """
    return flag_rate(players, "payer", population="total_users", flagged="count_payer", rate="share_payer_users")


def payer_share_by_race(players: DataFrame, races: DataFrame) -> DataFrame:
    """Players, payers and payer share per race *name*, largest race first.

    Players are counted per race id first (a tiny result), then named; race ids
    that share a name merge.  Players with a missing or unknown race drop out.
    """
    per_id = players.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("_players"),
        F.sum("payer").alias("_payers"),
        F.count("payer").alias("_known"),
    )
    per_name = per_id.join(races, "race_id", "inner").groupBy("race").agg(
        F.sum("_players").alias("total_users"),
        F.sum("_payers").alias("payer_users"),
        F.sum("_known").alias("_known"),
    )
    return per_name.select(
        "race",
        F.col("total_users").cast("long"),
        F.col("payer_users").cast("long"),
        round_ratio("payer_users", "_known", 2).alias("share_payer_users"),
    ).orderBy(F.col("total_users").desc())


# ------------------------------------------------------------------ purchases

def purchase_stats(purchases: DataFrame) -> DataFrame:
    """Seven statistics of ``amount`` over every row (exactly one row).

    ``count_amount`` counts rows, NULL amounts included.  The mean and median
    are exact and rounded to 2 places, halves away from zero; the median is
    found by distributed rank selection, not by gathering the log.
    """
    return numeric_profile(purchases, "amount").select(
        F.col("rows").alias("count_amount"),
        F.col("sum").cast("decimal(22,2)").alias("sum_amount"),
        F.col("max").alias("max_amount"),
        F.col("min").alias("min_amount"),
        round_ratio("sum", "known", 2).alias("avg_amount"),
        F.round(F.col("median"), 2).cast("double").alias("median_amount"),
        F.round(F.col("stddev"), 2).alias("stddev_amount"),
    )


def zero_purchases(purchases: DataFrame) -> DataFrame:
    """Zero-cost purchases and their share of rows with a known amount (exactly one row)."""
    return condition_share(purchases, F.col("amount") == 0, "amount", matched="zero_amount", share="share_zero_amount", scale=5)


def payer_activity(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Buyers, sales per buyer and spend per buyer, paying against non-paying players.

    Sales of ids missing from ``players`` do not count.  Groups are formed on
    the raw flag and labelled afterwards, so NULL and unexpected flag values
    each keep their own (unlabelled) row.
    """
    return payer_activity_of_totals(players, per_player_sales(purchases))


def payer_activity_of_totals(players: DataFrame, per_player_totals: DataFrame) -> DataFrame:
    """``payer_activity`` from one row per buyer id with its ``purchases`` and ``spend``."""
    per_player = per_player_totals.join(players.select("id", "payer"), "id", "inner")
    activity = per_entity_activity(per_player, ["payer"], entities="count_users", events_col="purchases", value_col="spend")
    return activity.select(
        label_values("payer", PAYER_LABELS).alias("payer"),
        "count_users",
        F.col("purchases_per_entity").alias("avg_count_per_user"),
        F.col("spend_per_entity").alias("avg_sum_per_user"),
    )


def item_popularity(item_catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every catalogue item, sold or not: sales, share of all sales, share of buyers reached.

    Denominators span all sales, including sales of codes missing from the
    catalogue.  Unsold items get ``count_pay`` 0 and NULL shares.
    """
    stats = item_penetration(sales(purchases), "item_code", "id").select(
        "item_code",
        F.col("events").alias("count_pay"),
        F.col("event_share").alias("share_per_item"),
        F.col("reach").alias("share_users_pay_item"),
    )
    covered = catalog_coverage(item_catalog, stats, "item_code", zero_fill=["count_pay"])
    return covered.select(
        "item_code", "game_items", F.col("count_pay").cast("long"), "share_per_item", "share_users_pay_item"
    ).orderBy(F.col("count_pay").desc())


# ---------------------------------------------------------------------- races

def race_funnel(players: DataFrame, purchases: DataFrame, per_player: DataFrame | None = None) -> DataFrame:
    """Per race id: players, buyers, paying buyers, sales and spend.

    Sales are summed per player first (``per_player_sales``, unless given),
    then the players table is left-joined to them once (one row per player on
    both sides).
    """
    if per_player is None:
        per_player = per_player_sales(purchases)
    joined = players.select("id", "payer", "race_id").join(per_player, "id", "left")
    is_buyer = F.col("purchases").isNotNull()
    stages = {
        "count_total_id": F.lit(True),
        "count_users_buy_item": is_buyer,
        "count_payer_buyers": is_buyer & (F.col("payer") == 1),
    }
    return conversion_funnel(joined, stages, ["race_id"], sums={"_sales": "purchases", "_spend": "spend"})


def _funnel_ratios() -> list:
    return [
        round_ratio("count_users_buy_item", "count_total_id", 2).alias("share_users_buy_item"),
        round_ratio("count_payer_buyers", "count_users_buy_item", 2).alias("share_payer_users"),
        round_ratio("_sales", "count_users_buy_item", 2).alias("avg_count_buy_per_user"),
        round_ratio("_spend", "count_users_buy_item", 2).alias("avg_sum_buy_per_user"),
        round_ratio("_spend", "_sales", 2).alias("avg_price_item_per_user"),
    ]


def race_activity(players: DataFrame, purchases: DataFrame, races: DataFrame,
                  per_player: DataFrame | None = None) -> DataFrame:
    """Player -> buyer -> paying-buyer funnel per race; races without a paying buyer drop out."""
    funnel = race_funnel(players, purchases, per_player).where(F.col("count_payer_buyers") > 0)
    return funnel.join(races, "race_id", "inner").select(
        "race_id", "race", "count_total_id", "count_users_buy_item", *_funnel_ratios()
    )


def race_activity_all_races(players: DataFrame, purchases: DataFrame, races: DataFrame) -> DataFrame:
    """The race funnel for every race in ``races``, also those whose players never buy."""
    funnel = race_funnel(players, purchases)
    joined = races.join(funnel, "race_id", "left")
    return joined.select(
        "race_id", "race",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("count_total_id", "count_users_buy_item", "count_payer_buyers")],
        *_funnel_ratios(),
    )


# ------------------------------------------------------------------ frequency

def frequency_tiers(purchases: DataFrame, min_purchases: int = 25, tiers: int = 3) -> DataFrame:
    """Frequent buyers cut into equal-count tiers by mean days between sales.

    One row per buyer with at least ``min_purchases`` dated sales: ``purchases``,
    ``mean_gap_days`` and ``tier`` (1 = shortest mean gap).  Ties in the mean
    gap are broken by player id, so tiers are the same at any partitioning.
    """
    cadence = entity_cadence(dated_sales(purchases), "id", "day", min_purchases,
                             count_col="purchases", mean_gap_col="mean_gap_days")
    return equal_count_tiers(cadence, [F.col("mean_gap_days").asc(), F.col("id").asc()], tiers)


def purchase_frequency(purchases: DataFrame, players: DataFrame, min_purchases: int = 25,
                       tiers: int = 3) -> DataFrame:
    """Each purchase-frequency tier's buyers, payers, sales per buyer and mean gap.

    Buyers missing from ``players`` count in ``count_id`` but add no payer.
    The mean gap per tier is the unweighted mean of the buyers' mean gaps.
    """
    tiered = frequency_tiers(purchases, min_purchases, tiers).join(
        players.select("id", "payer"), "id", "left"
    )
    # Per-buyer mean gaps as exact decimals, so the tier mean rounds correctly.
    gap = F.datediff("last_day", "first_day").cast("decimal(20,0)") / (F.col("purchases") - 1).cast("decimal(20,0)")
    agg = tiered.groupBy("tier").agg(
        F.count(F.lit(1)).alias("count_id"),
        F.sum("payer").cast("long").alias("count_payer_users"),
        F.sum("purchases").alias("_sales"),
        F.sum(gap).alias("_gaps"),
    )
    return agg.select(
        label_values("tier", TIER_LABELS).alias("rank_day"),
        "count_id",
        "count_payer_users",
        round_ratio("count_payer_users", "count_id", 2).alias("share_payer_users"),
        round_ratio("_sales", "count_id", 2).alias("avg_count_amount_per_user"),
        round_ratio("_gaps", "count_id", 2).alias("avg_count_day_per_user"),
    )


def frequency_tier_by_race(purchases: DataFrame, players: DataFrame, min_purchases: int = 25,
                           tiers: int = 3) -> DataFrame:
    """The purchase-frequency tiers broken down by race id (NULL for unknown players)."""
    tiered = frequency_tiers(purchases, min_purchases, tiers).join(
        players.select("id", "payer", "race_id"), "id", "left"
    )
    agg = tiered.groupBy("tier", "race_id").agg(
        F.count(F.lit(1)).alias("count_id"),
        F.sum("payer").cast("long").alias("count_payer_users"),
        F.avg("mean_gap_days").alias("avg_count_day_per_user"),
    )
    return agg.select(
        label_values("tier", TIER_LABELS).alias("rank_day"),
        "race_id", "count_id", "count_payer_users", "avg_count_day_per_user",
    )
