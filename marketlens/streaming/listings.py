"""The listing change feed applied as a stream.

Each micro-batch of changes becomes one version of the ``ListingStore``:
batch id ``b`` writes version ``b + 1`` (version 0 is the published
listings).  A batch re-run after a failure rewrites its own version from the
versions before it, and a restarted query resumes after the last batch Spark
committed, so stopping at any point gives the same final table as one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.sources.listing_store import ListingStore


def start_change_merge(store: ListingStore, adverts: DataFrame, changes: DataFrame, checkpoint: str,
                       available_now: bool = True):
    """Create the listings table if needed and start applying the streamed ``changes`` to it."""
    store.create(adverts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id + 1)

    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
