"""Postings and removals per settlement and day, kept current while listings change.

A change can move a removal to another day or cancel it, so every batch takes
back what it makes outdated: for each listing it touches, minus one on the old
removal day and plus one on the new.  A batch costs what it touches, however
many listings there are.

Under ``work_dir``: ``listings`` and ``published`` hold the listings with their
settlement and the counts before any change; ``latest`` the newest change of
every listing, ``corrections`` the counts added and taken back, both folded
over batches; ``result/batch=<id>`` the report after each batch; ``progress``
what Spark needs to resume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import removal_day
from marketlens.sources.schemas import ADVERT_CHANGES
from marketlens.streaming.folds import FoldedBatches, adding_up
from marketlens.streaming.runner import finished_batches

_PLACE_DAY = ["city_id", "city", "day"]
_LATEST = T.StructType([ADVERT_CHANGES[c] for c in ("id", "changed_at", "change_id", "days_exposition")])
_COUNTS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("postings", T.LongType()),
    T.StructField("removals", T.LongType()),
])


def _newest(changes: DataFrame) -> DataFrame:
    """The latest change per listing: greatest ``changed_at``, then ``change_id``."""
    return changes.groupBy("id").agg(
        F.max(F.struct("changed_at", "change_id", "days_exposition")).alias("_c")).select("id", "_c.*")


def _counted(rows: DataFrame, day: Column, postings: Column, removals: Column) -> DataFrame:
    return rows.select("city_id", "city", day.alias("day"), postings.cast("long").alias("postings"), removals.cast("long").alias("removals")).where(
        "day IS NOT NULL")


class ListingActivity:
    """The report under ``work_dir``; the same folder resumes it."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark, self.work_dir = spark, work_dir.rstrip("/")
        self.latest = FoldedBatches(f"{self.work_dir}/latest", _newest)
        self.corrections = FoldedBatches(f"{self.work_dir}/corrections", adding_up("postings", "removals"))

    def start(self, adverts: DataFrame, flats: DataFrame, cities: DataFrame, changes: DataFrame, available_now: bool = True):
        """Count the listings as published and start to apply the streamed ``changes``; returns the query."""
        place = flats.select("id", "city_id").join(cities, "city_id").select("id", "city_id", "city")
        listings = adverts.join(place, "id", "left").select("id", "city_id", "city", "first_day_exposition", "days_exposition")
        listings.write.mode("overwrite").parquet(f"{self.work_dir}/listings")
        self.listings = self.spark.read.schema(listings.schema).parquet(f"{self.work_dir}/listings")
        posted = _counted(self.listings, F.col("first_day_exposition"), F.lit(1), F.lit(0))
        removed = _counted(self.listings, removal_day("first_day_exposition", "days_exposition"), F.lit(0), F.lit(1))
        adding_up("postings", "removals")(posted.union(removed)).write.mode("overwrite").parquet(f"{self.work_dir}/published")
        writer = changes.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.work_dir}/progress")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Count one batch of changes, or count it again."""
        number = batch_id + 1
        touched = _newest(batch.select(*_LATEST.names)).join(self.listings.withColumnRenamed("days_exposition", "_published"), "id")
        before = self.latest.read(self.spark, number - 1, _LATEST).select("id", F.struct("changed_at", "change_id", "days_exposition").alias("_old"))
        newer = F.col("_old").isNull() | (F.struct("changed_at", "change_id") > F.struct("_old.changed_at", "_old.change_id"))
        moved = touched.join(before, "id", "left").where(newer)
        was = F.when(F.col("_old").isNull(), F.col("_published")).otherwise(F.col("_old.days_exposition"))
        taken_back = _counted(moved, removal_day("first_day_exposition", was), F.lit(0), F.lit(-1))
        added = _counted(moved, removal_day("first_day_exposition", "days_exposition"), F.lit(0), F.lit(1))
        self.corrections.write(adding_up("postings", "removals")(taken_back.union(added)), number)
        self.latest.write(touched.select(*_LATEST.names), number)
        self.after(number).write.mode("overwrite").parquet(f"{self.work_dir}/result/batch={batch_id}")

    def after(self, number: int) -> DataFrame:
        """The report after the first ``number`` batches."""
        published = self.spark.read.schema(_COUNTS).parquet(f"{self.work_dir}/published")
        counts = published.union(self.corrections.read(self.spark, number, _COUNTS))
        return adding_up("postings", "removals")(counts).where("postings > 0 OR removals > 0")

    def result(self) -> DataFrame:
        """The report after every batch finished so far."""
        return self.after(finished_batches(self.spark, f"{self.work_dir}/progress"))
