"""Reports that join the purchase log to players: races, payers and items per race.

The log is aggregated per player (or per player and item) before the join,
so the join sees at most one row per key and the hot player does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import month_start, round_ratio, safe_ratio
from marketlens.operators import flag_rate, per_entity_activity, top_n_per_group
from marketlens.plans.game import dated_sales, per_player_sales, sales


def payer_rate_by_race_id(players: DataFrame, races: DataFrame) -> DataFrame:
    """Players, payers and payer rate per race id, keeping NULL and unknown race ids."""
    per_id = flag_rate(players, "payer", ["race_id"], population="players", flagged="payers", rate="payer_rate")
    return per_id.join(races, "race_id", "left").select("race_id", "race", "players", "payers", "payer_rate")


def payer_activity_by_race(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Buyers, sales per buyer and spend per buyer per (race id, payer flag)."""
    per_player = per_player_sales(purchases).join(players.select("id", "payer", "race_id"), "id", "inner")
    activity = per_entity_activity(
        per_player, ["race_id", "payer"], entities="count_users", events_col="purchases", value_col="spend")
    return activity.select(
        "race_id", "payer", "count_users",
        F.col("purchases_per_entity").alias("avg_count_per_user"),
        F.col("spend_per_entity").alias("avg_sum_per_user"),
    )


def _player_item_sales(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Sales per (player, item) for ids found in ``players``, with the player's race id."""
    per_pair = sales(purchases).groupBy("id", "item_code").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.join(players.select("id", "race_id"), "id", "inner")


def item_reach_by_race(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per (race id, item code): buyers, sales and the share of the race's buyers reached."""
    pairs = _player_item_sales(purchases, players)
    per_item = pairs.groupBy("race_id", "item_code").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_n").alias("purchases")
    )
    race_buyers = pairs.select("race_id", "id").distinct().groupBy("race_id").agg(
        F.count(F.lit(1)).alias("_race_buyers")
    )
    joined = per_item.join(race_buyers, per_item["race_id"].eqNullSafe(race_buyers["race_id"]), "inner").drop(
        race_buyers["race_id"])
    return joined.select(
        "race_id", "item_code", "buyers", "purchases",
        safe_ratio("buyers", "_race_buyers").alias("reach"),
    )


def top_items_per_race(players: DataFrame, purchases: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most sold items of each race, ties to the lower item code."""
    pairs = _player_item_sales(
        purchases.where(F.col("item_code").isNotNull()), players.where(F.col("race_id").isNotNull())
    )
    per_item = pairs.groupBy("race_id", "item_code").agg(
        F.sum("_n").alias("purchases"), F.count(F.lit(1)).alias("buyers")
    )
    top = top_n_per_group(per_item, ["race_id"], [F.col("purchases").desc(), F.col("item_code").asc()], k,
                          rank_col="item_rank")
    return top.select("race_id", "item_rank", "item_code", "purchases", "buyers")


def monthly_payer_mix(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per calendar month: buyers, paying buyers and their share, and spend by payer kind."""
    per_pair = dated_sales(purchases).groupBy(month_start("day").alias("month"), "id").agg(
        F.sum("amount").alias("_spend")
    )
    joined = per_pair.join(players.select("id", "payer"), "id", "inner")
    paying = F.col("payer") == 1
    agg = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(paying).alias("paying_buyers"),
        F.sum(F.when(paying, F.col("_spend"))).alias("payer_spend"),
        F.sum(F.when(~F.coalesce(paying, F.lit(False)), F.col("_spend"))).alias("other_spend"),
    )
    return agg.select(
        "month", "buyers", "paying_buyers",
        round_ratio("paying_buyers", "buyers", 2).alias("share_paying"),
        F.col("payer_spend").cast("decimal(22,2)"),
        F.col("other_spend").cast("decimal(22,2)"),
    )
