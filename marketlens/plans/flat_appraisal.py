"""What each listed flat should cost, judged by other listings only.

The listings are dealt into five groups by their id, and each group's prices
are estimated by a model learned from the other four (cross-fitting), so an
asking price never takes part in its own estimate.

A model explains the logarithm of the price by the flat's attributes and by its
settlement.  Attributes are weighed by how price follows them within
settlements; what they leave unexplained is each place's level.  Places with
few listings borrow from settlements of their kind.  Everything a model needs
are sums over its listings, taken per settlement in one aggregate; only one row
of sums per model reaches the driver, where a few equations are solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.plans.realty import trimmed_listing_rows, with_places
from marketlens.sources.storage import reliable_checkpoint

FOLDS = 5
#: Listings a place needs before its own level counts as much as that of its kind.
BORROWED = 5
#: Log prices are cut this far from the median, so that a price typed in thousands doesn't count as such.
LONGEST_STRAY = 1.0
ATTRIBUTES = ["log_area", "rooms", "balcony", "ceiling_height", "floors_total", "floor", "parks_around3000", "ponds_around3000",
              "is_apartment", "open_plan", "years"]
_PLACE = ["fold", "type", "city_id"]


def _attribute_rows(flats: DataFrame, adverts: DataFrame, cities: DataFrame, place_types: DataFrame) -> DataFrame:
    """Every trimmed listing with its attributes as numbers around 0; a missing one is taken as average."""
    rows = with_places(trimmed_listing_rows(flats, adverts), cities, place_types)
    rows = rows.withColumn("log_area", F.when(F.col("total_area") > 0, F.log("total_area"))).withColumn(
        "years", F.datediff("first_day_exposition", F.lit("2000-01-01").cast("date")) / 365.25)
    rows = reliable_checkpoint(rows.select(
        "id", "last_price", "type", F.when(F.col("city").isNotNull(), F.col("city_id")).alias("city_id"),
        F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold"), *(F.col(c).cast("double").alias(c) for c in ATTRIBUTES)))
    usual = rows.agg(*(F.avg(c).alias(c) for c in ATTRIBUTES)).first()
    return rows.select(
        "id", "last_price", "type", "city_id", "fold", F.when((F.col("last_price") > 0) & F.col("log_area").isNotNull(), F.log("last_price")).alias("y"),
        *(F.coalesce(F.col(c) - F.lit(usual[c] or 0.0), F.lit(0.0)).alias(c) for c in ATTRIBUTES))


def _sums(rows: DataFrame) -> DataFrame:
    """Per model (named by the group it leaves out) and place: the sums of all attributes, prices and their products."""
    priced = rows.where("y IS NOT NULL")
    middle = priced.agg(*(F.percentile_approx(F.when(F.col("fold") != k, F.col("y")), 0.5, 1000).alias(str(k)) for k in range(FOLDS))).first()
    middles = F.array(*(F.lit(middle[str(k)]).cast("double") for k in range(FOLDS)))
    learned = priced.withColumnRenamed("fold", "own").withColumn("fold", F.explode(F.array(*(F.lit(k).cast("long") for k in range(FOLDS))))).where("fold != own")
    at = F.get(middles, F.col("fold").cast("int"))
    learned = learned.withColumn("y", F.least(F.greatest("y", at - LONGEST_STRAY), at + LONGEST_STRAY))
    names = [*ATTRIBUTES, "y"]
    return learned.groupBy(*_PLACE).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in names),
        *(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for k, a in enumerate(names) for b in names[k:] if a != "y"))


def _weights(sums: DataFrame) -> list[list[float]]:
    """Per model the effect of every attribute within places, by least squares with a slight pull to zero."""
    names, size = [*ATTRIBUTES, "y"], len(ATTRIBUTES)
    pairs = [(k, k + j) for k, a in enumerate(ATTRIBUTES) for j in range(size + 1 - k)]
    within = sums.groupBy("fold").agg(F.sum("n").alias("n"), *(
        F.sum(F.col(f"{names[a]}*{names[b]}") - F.col(names[a]) * F.col(names[b]) / F.col("n")).alias(f"_{a}_{b}") for a, b in pairs))
    weights = [[0.0] * size for _ in range(FOLDS)]
    for row in within.collect():  # one row per model
        products = np.zeros((size, size + 1))
        for a, b in pairs:
            products[a, b] = row[f"_{a}_{b}"]
            if b < size:
                products[b, a] = products[a, b]
        pull = np.diag(1 + 1e-3 * np.diag(products[:, :size]))
        weights[row["fold"]] = np.linalg.solve(products[:, :size] + pull, products[:, size]).tolist()
    return weights


def _explained(weights: list[list[float]]) -> Column:
    """What a row's attributes add to its log price in the model ``fold``."""
    per_model = F.array(*(F.array(*map(F.lit, w)) for w in weights))
    mine = F.get(per_model, F.col("fold").cast("int"))
    return sum((F.get(mine, F.lit(k)) * F.col(c) for k, c in enumerate(ATTRIBUTES)), F.lit(0.0))


def _level(rest: DataFrame, by: list[str], name: str) -> DataFrame:
    """The mean of what is left of the log prices per group, drawn to 0 where there are few."""
    return rest.groupBy(*by).agg((F.sum("left") / (F.sum("n") + (BORROWED if len(by) > 1 else 0))).alias(name))


def flat_appraisal(flats: DataFrame, adverts: DataFrame, cities: DataFrame, place_types: DataFrame) -> DataFrame:
    """One row per trimmed listing: asking price, estimate from other listings, and their ratio (above 1: dear).

    The estimate is 0 only if no other listing has a price and an area.
    """
    rows = _attribute_rows(flats, adverts, cities, place_types)
    sums = reliable_checkpoint(_sums(rows))
    weights = _weights(sums)
    rest = sums.select(*_PLACE, "n", (F.col("y") - _explained(weights)).alias("left"))
    priced = rows
    for by, name in ((["fold"], "overall"), (["fold", "type"], "kind"), (["fold", "city_id"], "place")):
        level = _level(rest, by, name)
        keys = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in by]

        def attach(df: DataFrame) -> DataFrame:
            return df.alias("l").join(level.alias("r"), keys, "left").select("l.*", F.coalesce(f"r.{name}", F.lit(0.0) if len(by) > 1 else F.lit(None)).alias(name))

        priced = attach(priced)
        rest = attach(rest).withColumn("left", F.col("left") - F.col("n") * F.col(name)).drop(name)
    estimate = F.coalesce(F.exp(_explained(weights) + F.col("overall") + F.col("kind") + F.col("place")), F.lit(0.0))
    return priced.withColumn("estimate", estimate).select(
        "id", "last_price", "estimate", F.try_divide("last_price", "estimate").alias("price_ratio"))
