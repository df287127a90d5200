"""Reports over the purchase log alone: items, days, months, buyers, spend and log quality.

Each report aggregates the log by its key with Spark's partial aggregation;
distinct buyers are counted from (key, player) pairs aggregated once, so a
player or item holding a large share of the log collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import month_start, round_ratio, safe_ratio, valid_day
from marketlens.operators import (
    entity_cadence,
    equal_count_tiers,
    event_gaps,
    expand_counts,
    numeric_profile,
)
from marketlens.plans.game import dated_sales, per_player_sales, sales

#: Rows of the log that one task compares with each other.
ROWS_AT_ONCE = 500_000


def amount_profile_by_item(purchases: DataFrame) -> DataFrame:
    """Amount statistics per item code (NULL code its own row), over every row.

    The mean is the exact quotient of the decimal sum; the median is exact
    (distributed rank selection per item) and unrounded.
    """
    return numeric_profile(purchases, "amount", by=["item_code"]).select(
        "item_code",
        F.col("rows").alias("count_amount"),
        F.col("sum").cast("decimal(22,2)").alias("sum_amount"),
        F.col("max").alias("max_amount"),
        F.col("min").alias("min_amount"),
        F.col("mean").alias("avg_amount"),
        F.col("median").cast("double").alias("median_amount"),
        F.col("stddev").alias("stddev_amount"),
    )


def zero_share_by_item(purchases: DataFrame) -> DataFrame:
    """Zero-cost rows and rows with a known amount per item code, and their ratio."""
    agg = purchases.groupBy("item_code").agg(
        F.count_if(F.col("amount") == 0).alias("zero_amount"),
        F.count("amount").alias("known_amount"),
    )
    return agg.withColumn("share_zero_amount", safe_ratio("zero_amount", "known_amount"))


def daily_buyer_activity(purchases: DataFrame) -> DataFrame:
    """Per purchase day: distinct buyers, sales, spend, and sales and spend per buyer."""
    per_pair = dated_sales(purchases).groupBy("day", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s")
    )
    agg = per_pair.groupBy("day").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_n").alias("purchases"),
        F.sum("_s").cast("decimal(22,2)").alias("spend"),
    )
    return agg.select(
        "day", "buyers", "purchases", "spend",
        safe_ratio("purchases", "buyers").alias("purchases_per_buyer"),
        safe_ratio("spend", "buyers").alias("spend_per_buyer"),
    )


def item_monthly_sales(purchases: DataFrame) -> DataFrame:
    """Sales, spend and distinct buyers per item and calendar month."""
    per_pair = dated_sales(purchases).groupBy(month_start("day").alias("month"), "item_code", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s")
    )
    return per_pair.groupBy("month", "item_code").agg(
        F.sum("_n").alias("purchases"),
        F.sum("_s").cast("decimal(22,2)").alias("spend"),
        F.count(F.lit(1)).alias("buyers"),
    )


def unsold_items(item_catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Catalogue items without a single sale at a positive price.

    The sold codes are reduced to their distinct set before the anti join, so
    only one row per code is shuffled.
    """
    sold = sales(purchases).where(F.col("item_code").isNotNull()).select("item_code").distinct()
    return item_catalog.join(sold, "item_code", "left_anti").select("item_code", "game_items")


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Every dated sale with the days since the same player's previous sale.

    Sales are first counted per (player, day), which bounds a player's window
    by the days they bought on, however many sales they made.  Of ``k`` sales
    on one day, one carries the gap to the previous day (NULL for the first
    day) and the other ``k - 1`` carry 0.
    """
    per_day = dated_sales(purchases).groupBy("id", "day").agg(F.count(F.lit(1)).alias("_k"))
    gaps = event_gaps(per_day, "id", "day", gap_col="_gap")
    first = gaps.select("id", "day", F.col("_gap").cast("int").alias("gap_days"))
    # The same-day repeats, copied in bounded chunks however many a player made that day.
    repeats = expand_counts(gaps.select("id", "day", (F.col("_k") - 1).alias("_n")), "_n").select(
        "id", "day", F.lit(0).alias("gap_days")
    )
    return first.unionByName(repeats)


def buyer_cadence(purchases: DataFrame, min_purchases: int = 25) -> DataFrame:
    """Per buyer with at least ``min_purchases`` dated sales: count, first and last day, mean gap."""
    return entity_cadence(dated_sales(purchases), "id", "day", min_purchases,
                          count_col="purchases", mean_gap_col="mean_gap_days").select(
        "id", "purchases", "first_day", "last_day", "mean_gap_days")


def spend_tiers(purchases: DataFrame, tiers: int = 10) -> DataFrame:
    """Every buyer with sales, spend and a spend tier (1 = biggest spenders, equal-count tiers)."""
    per_player = per_player_sales(purchases)
    tiered = equal_count_tiers(per_player, [F.col("spend").desc(), F.col("id").asc()], tiers)
    return tiered.select("id", "purchases", F.col("spend").cast("decimal(22,2)"), "tier")


def spend_concentration(purchases: DataFrame, bands: int = 100) -> DataFrame:
    """Buyers cut into equal-count spend bands, with each band's and the cumulative share of spend."""
    tiered = equal_count_tiers(per_player_sales(purchases), [F.col("spend").desc(), F.col("id").asc()],
                               bands, tier_col="band")
    per_band = tiered.groupBy("band").agg(F.count(F.lit(1)).alias("buyers"), F.sum("spend").alias("spend"))
    # At most ``bands`` rows: a window without partitioning is fine here.
    w = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("spend").over(Window.partitionBy())
    return per_band.select(
        "band", "buyers", F.col("spend").cast("decimal(22,2)"),
        safe_ratio(F.col("spend"), total).alias("spend_share"),
        safe_ratio(F.sum("spend").over(w), total).alias("cumulative_share"),
    )


def item_revenue_share(purchases: DataFrame) -> DataFrame:
    """Per item code with sales: sales, spend, share of all spend, and spend rank.

    Ranks are taken over one row per item code, a catalogue-sized table.
    """
    per_item = sales(purchases).groupBy("item_code").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("spend")
    )
    total = F.sum("spend").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("item_code").asc_nulls_last()))
    return per_item.select(
        "item_code", "purchases", F.col("spend").cast("decimal(22,2)"),
        safe_ratio(F.col("spend"), total).alias("spend_share"),
        rank.alias("spend_rank"),
    )


def purchase_seasonality(purchases: DataFrame) -> DataFrame:
    """Month-of-year profile of dated sales, years pooled: volume, share, spend, mean, rank."""
    per_month = dated_sales(purchases).groupBy(F.month("day").alias("number_month")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("spend")
    )
    # At most 12 rows.
    total = F.sum("purchases").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("purchases").desc(), F.col("number_month").asc()))
    return per_month.select(
        F.col("number_month").cast("int"), "purchases",
        round_ratio(F.col("purchases"), total, 2).alias("share"),
        F.col("spend").cast("decimal(22,2)"),
        round_ratio("spend", "purchases", 2).alias("avg_amount"),
        rank.alias("rank_month"),
    )


def micro_purchases(purchases: DataFrame, micro_limit: float = 1.00) -> DataFrame:
    """The micro-transaction segment: sales of at most ``micro_limit``, their share of sales and spend."""
    is_micro = F.col("amount") <= F.lit(micro_limit)
    agg = sales(purchases).agg(
        F.count_if(is_micro).alias("micro_purchases"),
        F.count(F.lit(1)).alias("positive_purchases"),
        F.sum(F.when(is_micro, F.col("amount"))).alias("micro_spend"),
        F.sum("amount").alias("_spend"),
    )
    return agg.select(
        "micro_purchases", "positive_purchases",
        safe_ratio("micro_purchases", "positive_purchases").alias("micro_share"),
        F.col("micro_spend").cast("decimal(22,2)"),
        safe_ratio(F.coalesce("micro_spend", F.when(F.col("positive_purchases") > 0, 0)), "_spend").alias("spend_share"),
    )


def dealt_out(purchases: DataFrame, by: list[str]) -> DataFrame:
    """The log with rows equal in ``by`` in one partition, and about ``ROWS_AT_ONCE`` rows or fewer in each."""
    tasks = purchases.sparkSession.sparkContext.defaultParallelism + purchases.count() // ROWS_AT_ONCE
    return purchases.repartition(tasks, *by)


def duplicate_purchase_audit(purchases: DataFrame) -> DataFrame:
    """Per day of receipt: rows, distinct rows, extra copies and rows that repeat.

    Copies are equal in all five columns, NULL equal to NULL.  Rows are counted
    per distinct row first; copies share ``received_at``, so each distinct row
    belongs to exactly one day.  Nearly all rows are distinct, and a task keeps
    each of its distinct rows in memory.  So the log is dealt out first, to more
    tasks the longer it is.
    """
    row = ["id", "date", "item_code", "amount", "received_at"]
    copies = dealt_out(purchases, row).groupBy(*row).agg(F.count(F.lit(1)).alias("_copies"))
    agg = copies.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).alias("repeated_groups"),
    )
    return agg.select(
        "received_day", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
        "repeated_groups",
    )


def purchase_arrival_lag(purchases: DataFrame) -> DataFrame:
    """How many days after the purchase day the log received each dated row."""
    dated = purchases.select(valid_day("date").alias("day"), "received_at").where(F.col("day").isNotNull())
    per_lag = dated.groupBy(
        F.datediff(F.to_date("received_at"), F.col("day")).cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    # One row per distinct lag value: bounded by the log's lateness, not its size.
    return per_lag.select("lag_days", "rows", safe_ratio(F.col("rows"), total).alias("share"))


def buyer_retention_by_cohort(purchases: DataFrame) -> DataFrame:
    """Per month of a buyer's first dated sale and each later month: buyers active and their share of the cohort.

    Sales are first reduced to one row per (buyer, month), so a buyer with a
    third of all sales is a few dozen rows.  Each buyer's cohort is the
    earliest of those months; ``months_after`` counts calendar months from it
    (0 is the cohort month itself, whose share is 1).
    """
    active = dated_sales(purchases).select("id", month_start("day").alias("month")).distinct()
    first = active.groupBy("id").agg(F.min("month").alias("cohort_month"))
    spans = active.join(first, "id", "inner").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_after"),
    )
    per_offset = spans.groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = per_offset.where(F.col("months_after") == 0).select(
        "cohort_month", F.col("buyers").alias("cohort_buyers")
    )
    return per_offset.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_after", "buyers", "cohort_buyers",
        safe_ratio("buyers", "cohort_buyers").alias("retention"),
    )
