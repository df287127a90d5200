"""Streaming jobs over the purchase log.

Each aggregating job is a pair: ``partial`` aggregates one micro-batch at a
grain fine enough to merge later (a buyer-level grain wherever distinct
buyers are counted), and ``final`` merges all partials into the report.  The
runner in ``marketlens.streaming.runner`` writes partials per batch, so a
batch re-run after a failure replaces its own partials.  Late rows need no
watermark: a row adds to its own day's partials whenever it arrives.

The ingest job appends tagged rows with Spark's exactly-once file sink.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import valid_day
from marketlens.operators import running_max_before
from marketlens.plans.game import payer_activity_of_totals
from marketlens.sources.ingest import CLEAN, PURCHASE_COLUMNS, STATUS, tag_purchases
from marketlens.sources.schemas import PURCHASES
from marketlens.sources.storage import reliable_checkpoint
from marketlens.streaming.folds import FoldedBatches, adding_up
from marketlens.streaming.runner import finish, finished_batches, partial_schema, start_partials

MONEY = "decimal(22,2)"


@dataclass(frozen=True)
class AggregatingStream:
    """A streaming report: per-batch ``partial`` and ``final`` over all partials.

    ``sums`` names the columns of the partials that add up; partials equal in all others are folded into one.
    After each batch the report so far is written to ``<work_dir>/result/batch=<id>``, unless ``publish`` is off.
    """

    partial: Callable[[DataFrame], DataFrame]
    final: Callable[[DataFrame], DataFrame]
    sums: tuple[str, ...] = ()
    publish: bool = True

    def partials(self, work_dir: str) -> FoldedBatches:
        return FoldedBatches(f"{work_dir}/partials", adding_up(*self.sums))

    def run(self, stream: DataFrame, work_dir: str, available_now: bool = True):
        """Start (or resume) the query; returns it.  Partials go to ``<work_dir>/partials``."""
        def write_result(spark: SparkSession, batch_id: int) -> None:
            result = self.result(spark, stream, work_dir, batch_id + 1)
            result.write.mode("overwrite").parquet(f"{work_dir}/result/batch={batch_id}")

        return start_partials(
            stream, self.partial, self.partials(work_dir), f"{work_dir}/progress", available_now=available_now,
            after_batch=write_result if self.publish else None,
        )

    def result(self, spark: SparkSession, stream: DataFrame, work_dir: str, batches: int | None = None) -> DataFrame:
        """The report over the first ``batches`` batches, by default over every batch finished so far."""
        if batches is None:
            batches = finished_batches(spark, f"{work_dir}/progress")
        return self.final(self.partials(work_dir).read(spark, batches, partial_schema(stream, self.partial)))

    def run_to_end(self, spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
        finish(self.run(stream, work_dir))
        return self.result(spark, stream, work_dir)


def _dated_sales(batch: DataFrame) -> DataFrame:
    return batch.select("id", valid_day("date").alias("day"), "item_code", "amount").where(
        (F.col("amount") > 0) & F.col("day").isNotNull()
    )


# --------------------------------------------------------- daily item revenue

def _item_day_partial(batch: DataFrame) -> DataFrame:
    return _dated_sales(batch).groupBy("day", "item_code", "id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("spend")
    )


def _item_day_final(parts: DataFrame) -> DataFrame:
    buyer = parts.groupBy("day", "item_code", "id").agg(
        F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend")
    )
    return buyer.groupBy("day", "item_code").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("spend").cast(MONEY).alias("spend"),
        F.count(F.lit(1)).alias("buyers"),
    )


DAILY_ITEM_REVENUE = AggregatingStream(_item_day_partial, _item_day_final, ("purchases", "spend"))


# ------------------------------------------------------------- spend per race

def race_spend(players: DataFrame) -> AggregatingStream:
    """Spend, purchases and buyers per race; each batch's buyer totals are joined to the fixed player table."""
    roster = players.select("id", "race_id")

    def partial(batch: DataFrame) -> DataFrame:
        per_buyer = batch.where(F.col("amount") > 0).groupBy("id").agg(
            F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("spend")
        )
        return per_buyer.join(roster, "id", "inner").select("race_id", "id", "purchases", "spend")

    def final(parts: DataFrame) -> DataFrame:
        buyer = parts.groupBy("race_id", "id").agg(F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend"))
        return buyer.groupBy("race_id").agg(
            F.sum("purchases").cast("bigint").alias("purchases"),
            F.sum("spend").cast(MONEY).alias("spend"),
            F.count(F.lit(1)).alias("buyers"),
        )

    return AggregatingStream(partial, final, ("purchases", "spend"))


# ---------------------------------------------------------- payer activity

def payer_activity_stream(players: DataFrame) -> AggregatingStream:
    """The payer against non-payer report; batches keep per-buyer totals, the join is at the end."""

    def partial(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("amount") > 0).groupBy("id").agg(
            F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("spend")
        )

    def final(parts: DataFrame) -> DataFrame:
        totals = parts.groupBy("id").agg(F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend"))
        return payer_activity_of_totals(players, totals)

    return AggregatingStream(partial, final, ("purchases", "spend"))


# ------------------------------------------------------------ feed monitor

_HOURLY_COUNTS = ("received", "invalid_day", "late", "zero_or_less", "null_amount")


def _hourly_partial(batch: DataFrame) -> DataFrame:
    day = valid_day("date")
    # ``window`` cuts timestamps without a time zone as they stand; ``date_trunc`` would pass through the session's zone.
    return batch.groupBy(F.window("received_at", "1 hour")["start"].alias("hour")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(day.isNull()).alias("invalid_day"),
        F.count_if(day.isNotNull() & (F.datediff(F.to_date("received_at"), day) >= 1)).alias("late"),
        F.count_if(F.col("amount") <= 0).alias("zero_or_less"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
    )


def _hourly_final(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hour").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in _HOURLY_COUNTS]
    )


HOURLY_ARRIVALS = AggregatingStream(_hourly_partial, _hourly_final, _HOURLY_COUNTS)


# ------------------------------------------------------------ top items

def top_items(item_catalog: DataFrame, k: int = 10) -> AggregatingStream:
    """The ``k`` most bought item codes, ties to the lower code, with catalogue names."""

    def partial(batch: DataFrame) -> DataFrame:
        sold = batch.where((F.col("amount") > 0) & F.col("item_code").isNotNull())
        return sold.groupBy("item_code", "id").agg(F.count(F.lit(1)).alias("purchases"))

    def final(parts: DataFrame) -> DataFrame:
        buyer = parts.groupBy("item_code", "id").agg(F.sum("purchases").alias("purchases"))
        per_item = buyer.groupBy("item_code").agg(
            F.sum("purchases").cast("bigint").alias("purchases"), F.count(F.lit(1)).alias("buyers")
        )
        # A distributed top-k: each partition keeps its k best before one merge.
        leaders = per_item.orderBy(F.desc("purchases"), F.asc("item_code")).limit(k)
        ranked = leaders.withColumn(
            "item_rank", F.row_number().over(Window.orderBy(F.desc("purchases"), F.asc("item_code"))).cast("int")
        )
        names = item_catalog.select("item_code", "game_items")
        return ranked.join(names, "item_code", "left").select("item_rank", "item_code", "game_items", "purchases", "buyers")

    return AggregatingStream(partial, final, ("purchases",))


# --------------------------------------------------- on-time daily spend

def _considered_partial(batch: DataFrame) -> DataFrame:
    return batch.select("id", valid_day("date").alias("day"), "item_code", "amount", "received_at").where(
        F.col("day").isNotNull()
    )


def on_time_rows(rows: DataFrame, lateness_days: int = 3, limits: DataFrame | None = None) -> DataFrame:
    """Rows with a day, each flagged ``too_late`` against the day high-water mark before it.

    A row's limit is the greatest day among rows received strictly earlier,
    minus ``lateness_days``; it is too late when its day is before that limit.
    The high-water mark is taken per distinct ``received_at`` and carried
    forward with the distributed ``running_max_before``, so the result depends
    only on receive times, never on how the rows were batched.  ``limits`` is
    ``lateness_limits(rows, lateness_days)``, computed here unless given.  Which
    (receive time, day) pairs are late is settled first, so that a receive time
    with many rows meets its limit once.
    """
    limits = lateness_limits(rows, lateness_days) if limits is None else limits
    late = _flag_late(rows.select("received_at", "day").distinct(), limits).where("too_late")
    return rows.join(late, ["received_at", "day"], "left").withColumn("too_late", F.coalesce("too_late", F.lit(False)))


def lateness_limits(rows: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Per receive time the first day that is still on time."""
    per_instant = rows.groupBy("received_at").agg(F.max("day").alias("_latest"))
    return running_max_before(per_instant, "received_at", "_latest", "_mark").select(
        "received_at", F.date_sub("_mark", lateness_days).alias("_limit")
    )


def _flag_late(rows: DataFrame, limits: DataFrame) -> DataFrame:
    return rows.join(limits, "received_at", "inner").withColumn(
        "too_late", F.coalesce(F.col("day") < F.col("_limit"), F.lit(False))
    ).drop("_limit")


def daily_spend_on_time(rows: DataFrame, lateness_days: int = 3, limits: DataFrame | None = None) -> DataFrame:
    """Per day with a positive row: on-time purchases and spend, and too-late purchases.

    Positive rows are first counted per (receive time, day), so a receive time
    or day holding a third of the rows is one row per task before the join to
    the limits.
    """
    positive = rows.where(F.col("amount") > 0).groupBy("received_at", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s")
    )
    flagged = _flag_late(positive, lateness_limits(rows, lateness_days) if limits is None else limits)
    on_time = ~F.col("too_late")
    return flagged.groupBy("day").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("_n"))), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum(F.when(on_time, F.col("_s"))), F.lit(0)).cast(MONEY).alias("spend"),
        F.coalesce(F.sum(F.when(F.col("too_late"), F.col("_n"))), F.lit(0)).cast("bigint").alias("too_late"),
    )


CONSIDERED_ROWS = AggregatingStream(_considered_partial, lambda parts: parts, publish=False)


def run_daily_spend_on_time(spark: SparkSession, stream: DataFrame, work_dir: str, lateness_days: int = 3) -> DataFrame:
    """Stream the dated rows in, then write the too-late rows aside and return the daily report."""
    rows = CONSIDERED_ROWS.run_to_end(spark, stream, work_dir)
    limits = reliable_checkpoint(lateness_limits(rows, lateness_days))
    flagged = on_time_rows(rows, lateness_days, limits)
    flagged.where(F.col("too_late")).drop("too_late").write.mode("overwrite").parquet(f"{work_dir}/too_late")
    return daily_spend_on_time(rows, lateness_days, limits)


# ------------------------------------------------------------ ingest

def start_purchase_ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Append every streamed purchase, tagged clean or with its quarantine reason, exactly once."""
    writer = (
        tag_purchases(stream).writeStream.format("parquet")
        .partitionBy(STATUS)
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every purchase the stream wrote; declared, because a feed without a row leaves no file to tell the schema."""
    return spark.read.schema(tag_purchases(spark.createDataFrame([], PURCHASES)).schema).parquet(out_dir)


def ingested_purchases(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean purchase table written by the stream (read through the sink's commit log)."""
    return _ingested(spark, out_dir).where(F.col(STATUS) == CLEAN).select(*PURCHASE_COLUMNS)


def ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _ingested(spark, out_dir).where(F.col(STATUS) != CLEAN).withColumnRenamed(STATUS, "reason")
