"""The history of every listing: which price and state held from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["last_price", "days_exposition"]


def listing_versions(adverts: DataFrame, advert_changes: DataFrame) -> DataFrame:
    """One row per listing and distinct state in time order, valid from ``valid_from`` up to ``valid_to``.

    The published state comes first, with no ``valid_from``.  Of several
    changes of a listing at one moment the greatest ``change_id`` counts, and
    a state equal to the one before continues it.  The last version of a
    listing has no ``valid_to``.  Changes of unknown listings are left out.
    """
    changed = (
        advert_changes.groupBy("id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by(F.struct(*STATE), "change_id").alias("_state"))
        .join(adverts.select("id"), "id", "left_semi")
        .select("id", "valid_from", "_state.*")
    )
    published = adverts.select("id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *STATE)
    in_time = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    same = F.struct(*STATE).eqNullSafe(F.lag(F.struct(*STATE)).over(in_time))
    begun = published.unionByName(changed).withColumn("_same", same).where(F.col("valid_from").isNull() | ~F.col("_same"))
    return begun.select(
        "id", F.row_number().over(in_time).cast("int").alias("version"), *STATE,
        "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def write_listing_versions(adverts: DataFrame, advert_changes: DataFrame, out_dir: str) -> None:
    """Write the history to ``<out_dir>/versions`` and changes of unknown listings, each once, to ``<out_dir>/quarantine``."""
    listing_versions(adverts, advert_changes).write.parquet(f"{out_dir}/versions")
    unknown = advert_changes.join(adverts.select("id"), "id", "left_anti").dropDuplicates(["change_id"])
    unknown.write.parquet(f"{out_dir}/quarantine")
