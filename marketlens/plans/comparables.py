"""The most similar sold flats for every flat on sale, exactly, without comparing all pairs.

Flats are points: area, rooms, building height and publication day, each scaled.
A settlement's flats are put in an order that keeps near ones mostly together,
and its sold flats are cut along it into blocks of about equal number, however
densely they lie.  The nearest sold flats in its own block tell how far a flat
on sale has to look.  It is then compared with the blocks that reach into that
distance, one block of sold flats at a time.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators import top_n_per_group
from marketlens.sources.storage import reliable_checkpoint

#: Sold flats in a block; a settlement's last block has up to twice as many.
BLOCK = 1000
#: Flats on sale that are compared with a block at once.
SEARCHES = 1000
#: Widths at which space is halved to put flats in order.
WIDTHS = tuple(2.0 ** k for k in range(7, -7, -1))
#: Distances are rounded to six places, so flats this much farther can still tie.
_SLACK = 1e-6
_AXES = ["x0", "x1", "x2", "x3"]
_KEY = ["city_id", "block"]


def _points(adverts: DataFrame, flats: DataFrame, cities: DataFrame, scales: tuple[float, float, float, float]) -> DataFrame:
    area, rooms, floors, days = scales
    known = flats.join(cities.select("city_id"), "city_id", "left_semi").dropna(subset=["total_area", "rooms", "floors_total"])
    return adverts.join(known, "id").select(
        "id", "city_id", "days_exposition", "last_price", (F.col("total_area") / area).alias("x0"), (F.col("rooms") / rooms).alias("x1"),
        (F.col("floors_total") / floors).alias("x2"), (F.datediff("first_day_exposition", F.lit("1970-01-01").cast("date")) / days).alias("x3"))


def _sum(parts) -> Column:
    return reduce(Column.__add__, parts)


def _place(x0: pd.Series, x1: pd.Series, x2: pd.Series, x3: pd.Series) -> pd.Series:
    """The halves of space that a flat lies in, from the widest to the narrowest, read as one binary number."""
    place = np.zeros(len(x0), np.int64)
    for width in WIDTHS:
        for x in (x0, x1, x2, x3):
            place = place * 2 + np.floor(x.to_numpy() / width % 2).astype(np.int64)
    return pd.Series(place)


def in_blocks(points: DataFrame, size: int) -> DataFrame:
    """Adds ``block``, numbered within each settlement: ``size`` sold flats (those with a price) and what is on sale among them."""
    ordered = points.withColumn("_place", F.pandas_udf(_place, "long")(*_AXES)).orderBy("city_id", "_place", "id").drop("_place")
    ordered = reliable_checkpoint(ordered.withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    # One row per partition of the sort and settlement in it: a small table.
    counts = ordered.groupBy("_part", "city_id").agg(F.count("last_price").alias("_sold"))
    earlier = Window.partitionBy("city_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_part", "city_id", F.coalesce(F.sum("_sold").over(earlier), F.lit(0)).alias("_earlier"),
                           F.sum("_sold").over(Window.partitionBy("city_id")).alias("_all"))
    inside = Window.partitionBy("_part", "city_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_earlier") + F.col("_before")
    last = F.greatest(F.floor(F.col("_all") / size) - 1, F.lit(0))
    return ordered.withColumn("_before", F.count("last_price").over(inside)).join(F.broadcast(counts), ["_part", "city_id"]).select(
        *points.columns, F.least(F.floor(before / size), last).alias("block"))


def _distances(searches: pd.DataFrame, sold: pd.DataFrame) -> np.ndarray:
    return np.sqrt(sum((searches[x].to_numpy()[:, None] - sold[x].to_numpy()) ** 2 for x in _AXES))


def _with_reach(searches: DataFrame, sold: DataFrame, matches: int) -> DataFrame:
    """Adds ``reach``, a distance within which there are enough sold flats, or infinity if the settlement has too few."""
    def measure(searches: pd.DataFrame, sold: pd.DataFrame) -> pd.DataFrame:
        enough = len(sold) >= matches
        return searches[columns].assign(reach=np.partition(_distances(searches, sold), matches - 1, 1)[:, matches - 1] if enough else np.inf)

    columns = [*_KEY, "id", *_AXES]
    return _compare(searches, sold, measure, "city_id long, block long, id long, x0 double, x1 double, x2 double, x3 double, reach double")


def _compare(searches: DataFrame, sold: DataFrame, compare, schema: str) -> DataFrame:
    """Runs ``compare`` on flats on sale and the sold flats of their block; a block that many meet goes to several tasks."""
    # One row per block: a small table.
    parts = F.broadcast(searches.groupBy(*_KEY).agg(F.ceil(F.count(F.lit(1)) / SEARCHES).alias("_parts")))
    dealt = searches.join(parts, _KEY).withColumn("_part", F.pmod(F.xxhash64("id"), F.col("_parts"))).drop("_parts")
    copied = sold.join(parts, _KEY).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    keys = [*_KEY, "_part"]
    dealt = dealt.toDF(*dealt.columns)  # both sides come from one table, and Spark would take their columns for the same
    return dealt.groupBy(*keys).cogroup(copied.groupBy(*keys)).applyInPandas(compare, schema)


def blocks_in_reach(searches: DataFrame, sold: DataFrame) -> DataFrame:
    """One row per flat on sale and block that may hold one of its matches."""
    def gap(low, high) -> Column:
        apart = (F.greatest(F.col(f"low_{x}") - high(x), low(x) - F.col(f"high_{x}"), F.lit(0.0)) for x in _AXES)
        return F.sqrt(_sum(d * d for d in apart))

    boxes = sold.groupBy(*_KEY).agg(*(f(x).alias(f"{name}_{x}") for x in _AXES for f, name in ((F.min, "low"), (F.max, "high"))))
    areas = searches.groupBy(*_KEY).agg(
        F.max("reach").alias("_reach"), *(f(x).alias(f"{name}_{x}") for x in _AXES for f, name in ((F.min, "_from"), (F.max, "_to"))))
    areas = areas.repartition(searches.sparkSession.sparkContext.defaultParallelism)
    met = areas.join(F.broadcast(boxes.withColumnRenamed("block", "_met")), "city_id").where(
        gap(lambda x: F.col(f"_from_{x}"), lambda x: F.col(f"_to_{x}")) <= F.col("_reach") + _SLACK)
    met = met.select(*_KEY, "_met", *(f"{name}_{x}" for x in _AXES for name in ("low", "high")))
    return searches.join(met, _KEY).where(gap(F.col, F.col) <= F.col("reach") + _SLACK).select(
        "city_id", F.col("_met").alias("block"), "id", *_AXES, "reach")


def _nearest(searches: DataFrame, sold: DataFrame, matches: int) -> DataFrame:
    """(id, match_id, distance, match_price) of the nearest sold flats in each block, with all that may tie."""
    def find(searches: pd.DataFrame, sold: pd.DataFrame) -> pd.DataFrame:
        distances = _distances(searches, sold)
        row, column = np.nonzero(distances <= searches["reach"].to_numpy()[:, None] + _SLACK)
        distance = distances[row, column]
        order = np.lexsort((distance, row))
        row, column, distance = row[order], column[order], distance[order]
        first, end = np.searchsorted(row, row), np.searchsorted(row, row, "right")
        near = distance <= distance[np.minimum(first + matches, end) - 1] + _SLACK
        row, column = row[near], column[near]
        return pd.DataFrame({"id": searches["id"].to_numpy()[row], "match_id": sold["id"].to_numpy()[column],
                             "distance": distance[near], "match_price": sold["last_price"].to_numpy()[column]})

    return _compare(searches, sold, find, "id long, match_id long, distance double, match_price double")


def comparable_listings(adverts: DataFrame, flats: DataFrame, cities: DataFrame, matches: int = 5,
                        scales: tuple[float, float, float, float] = (10.0, 1.0, 5.0, 365.0), block: int = BLOCK) -> DataFrame:
    """Up to ``matches`` sold flats per flat on sale, nearest first, ties to the lower id.

    ``scales`` divides area, rooms, floors of the building and days of publication before distances are taken.
    ``block`` is the number of sold flats that are compared at once.
    """
    points = _points(adverts, flats, cities, scales)
    columns = ["id", "city_id", "last_price", *_AXES]
    sold = points.where("days_exposition IS NOT NULL AND last_price IS NOT NULL")
    # Of flats that are alike in everything only the first few can be matches.
    sold = top_n_per_group(sold, ["city_id", *_AXES], [F.asc("id")], matches, "_same").select(columns)
    searches = points.where("days_exposition IS NULL").withColumn("last_price", F.lit(None).cast("double")).select(columns)
    placed = reliable_checkpoint(in_blocks(sold.union(searches), max(block, matches)))
    sold, searches = placed.where("last_price IS NOT NULL"), placed.where("last_price IS NULL").drop("last_price")
    searches = reliable_checkpoint(_with_reach(searches, sold, matches))
    found = _nearest(blocks_in_reach(searches, sold), sold, matches).withColumn("distance", F.round("distance", 6))
    return top_n_per_group(found, ["id"], [F.asc("distance"), F.asc("match_id")], matches, "match_rank").select(
        "id", "match_rank", "match_id", "distance", "match_price")
