"""How likely each buyer is to buy again soon.

A buyer's history up to a day is summed up in a few numbers: when they last
bought, for how long they have been buying, and on how many days and how often
they bought lately and ever.  The model learns from histories that end 30, 60
and 90 days before the day asked for, where it is known who came back in the
30 days after each, and then reads the histories up to that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.chances import learned_chances
from marketlens.plans.game import dated_sales
from marketlens.sources.storage import reliable_checkpoint

DAYS = 30
LOOKS_BACK = 3
RECENT = (30, 90, 365)
FEATURES = ["since_last", "since_first", "days_ever", "sales_ever", "rate", *(f"days_{n}" for n in RECENT)]


def buyer_histories(per_day: DataFrame, ends: list) -> DataFrame:
    """One row per buyer and day in ``ends`` with a sale before it; ``label`` tells whether they bought in the ``DAYS`` from then on.

    ``per_day`` has one row per buyer and day with their number of ``sales``.
    """
    rows = per_day.withColumn("end", F.explode(F.array(*ends)))
    ago = F.datediff("end", "day")
    before = ago > 0
    summed = rows.groupBy("id", "end").agg(
        F.min(F.when(before, ago)).alias("last"), F.max(F.when(before, ago)).alias("first"), F.count_if(before).alias("days"),
        F.sum(F.when(before, F.col("sales"))).alias("sales"), *(F.count_if(before & (ago <= n)).alias(f"_{n}") for n in RECENT),
        F.max((~before & (ago > -DAYS)).cast("double")).alias("label"),
    ).where("days > 0")
    return summed.select(
        "id", "end", "label", F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"), F.log1p("days").alias("days_ever"),
        F.log1p("sales").alias("sales_ever"), F.log1p(F.col("days") * DAYS / (F.col("first") + DAYS)).alias("rate"),
        *(F.log1p(f"_{n}").alias(f"days_{n}") for n in RECENT))


def buyer_return_model(purchases: DataFrame, as_of: str = "2024-12-01") -> DataFrame:
    """One row per buyer with a dated sale before ``as_of``: the chance of another in the 30 days from then on."""
    today = F.lit(as_of).cast("date")
    per_day = reliable_checkpoint(
        dated_sales(purchases).where(F.col("day") < today).groupBy("id", "day").agg(F.count(F.lit(1)).alias("sales")))
    past = buyer_histories(per_day, [F.date_sub(today, DAYS * k) for k in range(1, LOOKS_BACK + 1)])
    now = buyer_histories(per_day, [today])
    return learned_chances(reliable_checkpoint(past.select(*FEATURES, "label")), now, FEATURES).select("id", "chance")
