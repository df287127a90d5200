"""Items to offer to each buyer: the ones they lack that are bought together with what they have.

Two items are alike if many of their buyers have both.  The counts behind that
are a product of the sparse buyer-by-item table with itself; buyers with very
many items have their pairs made slice by slice, so that no task makes them
all.  Scores are the product of the same table with the likeness of items.
That second table is sent to the tasks in blocks of bounded size, each holding
all entries of some of the items on offer, so a larger catalogue takes more
passes but no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import top_n_per_group
from marketlens.plans.game import sales
from marketlens.sources.storage import reliable_checkpoint

#: Items of one buyer that are paired in one row.
SLICE = 256
#: Entries of the likeness table sent to the tasks at once (24 bytes each).
BLOCK_ENTRIES = 2_000_000
_OFFERS = "id long, item_code long, score double"


def owned_items(item_catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per buyer: the catalogue items bought at a positive price, each once, in order."""
    bought = sales(purchases).where(F.col("item_code").isNotNull()).select("id", "item_code").distinct()
    return bought.join(item_catalog.select("item_code"), "item_code", "left_semi").groupBy("id").agg(
        F.sort_array(F.collect_list("item_code")).alias("items"))


def _pairs(owned: DataFrame) -> DataFrame:
    """(a, b) with a < b for every two items of every buyer."""
    last = F.floor((F.size("items") - 1) / SLICE).cast("int")
    few = owned.where(F.size("items") <= SLICE).select(F.col("items").alias("left"), F.col("items").alias("right"))
    one = owned.where(F.size("items") > SLICE).select("id", "items", last.alias("last"), F.posexplode(F.sequence(F.lit(0), last)).alias("i", "_i"))
    two = one.select("id", "items", "i", F.explode(F.sequence("i", "last")).alias("j"))
    cut = (F.slice("items", F.col(k) * SLICE + 1, SLICE).alias(side) for k, side in (("i", "left"), ("j", "right")))
    many = two.select("id", "i", "j", *cut).repartition("id", "i", "j")
    return few.union(many.select("left", "right")).select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")


def item_likeness(owned: DataFrame) -> DataFrame:
    """(item, other, likeness) for all items with a common buyer: common buyers over the root of the product of each one's."""
    buyers = owned.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
    common = _pairs(owned).groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    both = common.join(buyers.toDF("a", "n_a"), "a").join(buyers.toDF("b", "n_b"), "b").select(
        "a", "b", (F.col("common") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("likeness"))
    return both.select(F.col("a").alias("item"), F.col("b").alias("other"), "likeness").union(both.select("b", "a", "likeness"))


def best_scores(buyer: np.ndarray, item: np.ndarray, likeness: tuple[np.ndarray, ...], offers: int) -> tuple[np.ndarray, ...]:
    """(buyer, item, score) of each buyer's best items among those in a block of the likeness table.

    ``buyer`` and ``item`` list what buyers have; the block is sorted by item.
    """
    items, others, values = likeness
    if not len(items):
        return buyer[:0], items, values
    first, end = np.searchsorted(items, item), np.searchsorted(items, item, "right")
    count = end - first
    entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    on_offer, column = np.unique(others, return_inverse=True)
    people, row = np.unique(buyer, return_inverse=True)
    shape = len(people), len(on_offer)
    scores = np.bincount(np.repeat(row, count) * shape[1] + column[entry], values[entry], shape[0] * shape[1]).reshape(shape)
    scores = np.floor(scores * 1e6 + 0.5) / 1e6
    place = np.minimum(np.searchsorted(on_offer, item), shape[1] - 1)
    has = on_offer[place] == item
    scores[row[has], place[has]] = 0
    best = np.argsort(-scores, axis=1, kind="stable")[:, :offers]
    found = np.take_along_axis(scores, best, 1)
    keep = found > 0
    return np.repeat(people, keep.sum(1)), on_offer[best[keep]], found[keep]


def _score(owned: DataFrame, block: DataFrame, offers: int) -> DataFrame:
    """Each buyer's best offers among the items of one block of the likeness table."""
    table = block.orderBy("item").toArrow()
    sent = owned.sparkSession.sparkContext.broadcast(tuple(c.to_numpy() for c in table.columns))
    width = max(1, len(np.unique(sent.value[1])))
    at_once = max(1, 4_000_000 // width)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                lists = part.column("items")
                buyer = np.repeat(part.column("id").to_numpy(), lists.value_lengths().to_numpy())
                found = best_scores(buyer, lists.flatten().to_numpy(), sent.value, offers)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["id", "item_code", "score"])

    return owned.mapInArrow(score, _OFFERS)


def item_offers(item_catalog: DataFrame, purchases: DataFrame, offers: int = 5, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Up to ``offers`` items per buyer that they lack, best score first, ties to the lower code.

    An item's score is the sum of its likeness to everything the buyer has.
    """
    owned = reliable_checkpoint(owned_items(item_catalog, purchases))
    likeness = reliable_checkpoint(item_likeness(owned))
    blocks = 1 + likeness.count() // block_entries
    found = None
    for k in range(blocks):
        part = _score(owned, likeness.where(F.pmod(F.xxhash64("other"), F.lit(blocks)) == k), offers)
        found = part if found is None else found.union(part)
    order = [F.desc("score"), F.asc("item_code")]
    ranked = top_n_per_group(found, ["id"], order, offers, "offer_rank")
    return ranked.join(item_catalog.select("item_code", "game_items"), "item_code").select("id", "offer_rank", "item_code", "game_items", "score")
