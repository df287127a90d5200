"""The listings table kept current by the listing change feed.

The table lives in a folder of its own:

``versions/v=<n>/``
    the listings after batch ``n``; version 0 is the listings as published.
``applied/batch=<n>/``
    the change ids batch ``n`` applied, so that a change repeated in a later
    batch is not counted twice.
``quarantine/batch=<n>/``
    changes of batch ``n`` whose listing does not exist, each change once over all batches.
``commits/v=<n>/``
    one row written last, once version ``n`` and its side tables are complete.

Applying batch ``b`` reads the newest committed version below ``b`` and the
change ids applied below ``b``, and overwrites every folder of batch ``b``.
So the outcome of a batch depends only on the batches before it: a batch run
twice (a replay after a lost executor or a restarted stream) writes the same
files again, and applying a feed a second time under a new number changes
nothing.  Each version is a full rewrite of the table, joined to the batch's
changes on the listing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketlens.sources.schemas import ADVERT_CHANGES

LISTING_COLUMNS = ["id", "first_day_exposition", "days_exposition", "last_price", "changes"]
CHANGE_COLUMNS = ["change_id", "id", "changed_at", "last_price", "days_exposition"]


class ListingStore:
    """A versioned listings table under ``root``; see the module notes for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ reading

    def committed(self) -> list[int]:
        """Committed version numbers, oldest first (a handful of rows, one per batch)."""
        try:
            rows = self.spark.read.parquet(f"{self.root}/commits").select("v").distinct().collect()
        except AnalysisException:
            return []
        return sorted(int(r["v"]) for r in rows)

    def version(self, n: int) -> DataFrame:
        """The full state of version ``n``, with the key of each listing's latest applied change."""
        return self.spark.read.parquet(f"{self.root}/versions/v={n}")

    def current(self) -> DataFrame:
        """The listings as of the newest committed version."""
        done = self.committed()
        if not done:
            raise RuntimeError(f"no committed listings version under {self.root}")
        return self.version(done[-1]).select(*LISTING_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")

    # ------------------------------------------------------------ writing

    def create(self, adverts: DataFrame) -> None:
        """Write version 0 from the published listings, unless it is already committed."""
        if 0 in self.committed():
            return
        state = adverts.select(
            "id", "first_day_exposition", "days_exposition", "last_price",
            F.lit(0).cast("bigint").alias("changes"),
            F.lit(None).cast("timestamp_ntz").alias("_changed_at"),
            F.lit(None).cast("bigint").alias("_change_id"),
        )
        state.write.mode("overwrite").parquet(f"{self.root}/versions/v=0")
        none = self.spark.createDataFrame([], ADVERT_CHANGES).select(*CHANGE_COLUMNS)
        none.select("change_id").write.mode("overwrite").parquet(f"{self.root}/applied/batch=0")
        none.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch=0")
        self._commit(0)

    def apply(self, feed: DataFrame, batch: int | None = None) -> int:
        """Apply one batch of changes as version ``batch`` (next number by default); returns it."""
        done = self.committed()
        if not done:
            raise RuntimeError("create the listings version 0 before applying changes")
        if batch is None:
            batch = done[-1] + 1
        below = [v for v in done if v < batch]
        if not below:
            raise ValueError(f"batch {batch} has no committed version before it")
        state = self.version(below[-1])
        applied = self._changes_before("applied", batch)
        set_aside = self._changes_before("quarantine", batch)
        merged, fresh, unknown = merge_changes(state, feed.select(*CHANGE_COLUMNS), applied)
        merged.write.mode("overwrite").parquet(f"{self.root}/versions/v={batch}")
        fresh.select("change_id").write.mode("overwrite").parquet(f"{self.root}/applied/batch={batch}")
        unknown = unknown.dropDuplicates(["change_id"]).join(set_aside, "change_id", "left_anti")
        unknown.select(*CHANGE_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch}")
        self._commit(batch)
        return batch

    def _changes_before(self, folder: str, batch: int) -> DataFrame:
        """Ids of the changes that batches below ``batch`` wrote to ``folder``; :meth:`create` starts it as batch 0."""
        log = self.spark.read.schema("change_id bigint, batch int").parquet(f"{self.root}/{folder}")
        return log.where(F.col("batch") < batch).select("change_id")

    def _commit(self, n: int) -> None:
        self.spark.range(1).select(F.lit(n).alias("n")).write.mode("overwrite").parquet(f"{self.root}/commits/v={n}")


def merge_changes(state: DataFrame, feed: DataFrame, applied: DataFrame | None = None):
    """The listings after one batch of changes, the changes applied and the changes set aside.

    ``state`` carries ``_changed_at`` and ``_change_id``, the key of the latest
    change already applied to each listing.  Repeated change rows are one
    change; changes already in ``applied`` are skipped.  Per listing, the
    newest remaining change (greatest ``changed_at``, then ``change_id``) wins
    over the state only if it is newer than the state's own latest change, so
    a change that arrives after a newer one does not undo it.
    """
    ids = state.select("id")
    known = feed.join(ids, "id", "left_semi")
    unknown = feed.join(ids, "id", "left_anti")
    fresh = known.dropDuplicates(["change_id"])
    if applied is not None:
        fresh = fresh.join(applied, "change_id", "left_anti")
    per_listing = fresh.groupBy("id").agg(
        F.count(F.lit(1)).alias("_new"),
        F.max_by(
            F.struct("changed_at", "change_id", "last_price", "days_exposition"),
            F.struct("changed_at", "change_id"),
        ).alias("_c"),
    )
    joined = state.join(per_listing, "id", "left")
    newer = F.col("_c").isNotNull() & (
        F.col("_changed_at").isNull()
        | (F.struct(F.col("_c.changed_at"), F.col("_c.change_id")) > F.struct("_changed_at", "_change_id"))
    )
    merged = joined.select(
        "id",
        "first_day_exposition",
        F.when(newer, F.col("_c.days_exposition")).otherwise(F.col("days_exposition")).alias("days_exposition"),
        F.when(newer, F.col("_c.last_price")).otherwise(F.col("last_price")).alias("last_price"),
        (F.col("changes") + F.coalesce(F.col("_new"), F.lit(0))).cast("bigint").alias("changes"),
        F.when(newer, F.col("_c.changed_at")).otherwise(F.col("_changed_at")).alias("_changed_at"),
        F.when(newer, F.col("_c.change_id")).otherwise(F.col("_change_id")).alias("_change_id"),
    )
    return merged, fresh, unknown
