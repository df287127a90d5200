"""Appraisals, price-cut advice and returning buyers: accuracy on known outcomes, and what a model must not know."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.functions import valid_day
from marketlens.plans.buyer_return import buyer_return_model
from marketlens.plans.chances import learned_chances
from marketlens.plans.flat_appraisal import flat_appraisal
from marketlens.plans.price_cut_advice import price_cut_advice
from marketlens.sources import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    def read(*names, table_set="sf0.01"):
        return [read_table(spark, os.path.join(data_dir, table_set), n) for n in names]

    return read


def _auc(happened: pd.Series, chance: pd.Series) -> float:
    yes = happened.sum()
    return (chance.rank()[happened].sum() - yes * (yes + 1) / 2) / (yes * (len(happened) - yes))


def _largest_move(a, b, key, value) -> float:
    both = a.toPandas().merge(b.toPandas(), on=key)
    assert len(both) > 0
    return (both[f"{value}_x"] - both[f"{value}_y"]).abs().max()


# ------------------------------------------------------------ appraisal

def test_estimates_are_close_and_never_missing(tables):
    found = flat_appraisal(*tables("flats", "adverts", "cities", "place_types")).toPandas()
    assert found["id"].is_unique and found["estimate"].notna().all() and (found["estimate"] > 0).all()
    priced = found[found["last_price"] > 0]
    assert ((priced["estimate"] - priced["last_price"]).abs() / priced["last_price"]).median() <= 0.22
    assert (priced["price_ratio"] * priced["estimate"] / priced["last_price"]).between(1 - 1e-9, 1 + 1e-9).all()


def test_an_asking_price_plays_no_part_in_its_own_estimate(tables):
    flats, adverts, cities, kinds = tables("flats", "adverts", "cities", "place_types", table_set="sf0.001")
    before = flat_appraisal(flats, adverts, cities, kinds).toPandas().set_index("id")["estimate"]
    for id in before.index[[0, 100, 300]].tolist():
        dearer = adverts.withColumn("last_price", F.when(F.col("id") == id, F.col("last_price") * 40).otherwise(F.col("last_price")))
        after = flat_appraisal(flats, dearer, cities, kinds).where(F.col("id") == id).first()["estimate"]
        assert after == pytest.approx(before[id], rel=1e-9)


def test_odd_listings_are_appraised(spark, tables):
    flats, adverts, cities, kinds = tables("flats", "adverts", "cities", "place_types", table_set="sf0.001")
    bare = flats.select(*(F.col(c) if c in ("id", "total_area") else F.lit(None).cast(t).alias(c) for c, t in flats.dtypes))
    found = flat_appraisal(bare, adverts, cities, kinds)
    assert found.where("estimate IS NULL OR estimate <= 0").isEmpty() and not found.isEmpty()
    unpriced = flat_appraisal(flats, adverts.withColumn("last_price", F.lit(None).cast("double")), cities, kinds)
    assert [tuple(r) for r in unpriced.select("estimate", "price_ratio").distinct().collect()] == [(0.0, None)]
    assert flat_appraisal(flats, adverts.limit(0), cities, kinds).isEmpty()


# ------------------------------------------------------------ price cuts

def test_advice_tells_quick_sales_from_slow_ones(tables):
    relistings, flats, cities = tables("relistings", "flats", "cities")
    found = price_cut_advice(relistings, flats, cities).toPandas()
    gone = relistings.select("id", F.expr("date_add(first_day_exposition, int(bround(days_exposition)))").alias("gone")).toPandas()
    now = found[found["cut_percent"] == 0].merge(gone, on="id")
    sold = pd.to_datetime(now["gone"]) < pd.Timestamp("2021-09-29")
    assert _auc(sold, now["chance"]) >= 0.65 and abs(now["chance"].mean() - sold.mean()) <= 0.1
    chance = found.pivot(index="id", columns="cut_percent", values="chance")
    assert (chance[5] >= chance[0]).all() and (chance[10] >= chance[5]).all() and chance.stack().between(0, 1).all()
    price = found.pivot(index="id", columns="cut_percent", values="price").dropna()
    assert (price[10] / price[0]).between(0.9 - 1e-9, 0.9 + 1e-9).all()


def test_advice_knows_nothing_of_later_days(tables):
    relistings, flats, cities = tables("relistings", "flats", "cities")
    day = F.lit("2021-07-01").cast("date")
    gone = F.date_add("first_day_exposition", F.bround("days_exposition").cast("int"))
    later = relistings.withColumn("days_exposition", F.when(gone >= day, F.col("days_exposition") + F.col("id") % 200).otherwise(F.col("days_exposition")))
    later = later.withColumn("first_day_exposition", F.when(
        F.col("first_day_exposition") >= day, F.date_add("first_day_exposition", 60)).otherwise(F.col("first_day_exposition")))
    before, after = price_cut_advice(relistings, flats, cities), price_cut_advice(later, flats, cities)
    assert _largest_move(before, after, ["id", "cut_percent"], "chance") <= 0.01


# ------------------------------------------------------------ returning buyers

def test_returning_buyers_are_told_apart(tables):
    (purchases,) = tables("purchases")
    found = buyer_return_model(purchases).toPandas()
    days = purchases.where("amount > 0").select("id", valid_day("date").alias("day"))
    known = days.groupBy("id").agg(F.min("day").alias("first"), F.max(F.col("day").between("2024-12-01", "2024-12-30")).alias("back")).where(
        "first < '2024-12-01'").toPandas()
    both = found.merge(known, on="id")
    assert len(both) == len(found) == len(known) and found["chance"].between(0, 1).all()
    back = both["back"].astype(bool)
    assert _auc(back, both["chance"]) >= 0.75 and abs(both["chance"].mean() - back.mean()) <= 0.1


def test_later_purchases_change_no_chance(tables):
    (purchases,) = tables("purchases", table_set="sf0.001")
    earlier = purchases.where(F.coalesce(valid_day("date") < "2024-12-01", F.lit(False)))
    assert _largest_move(buyer_return_model(purchases), buyer_return_model(earlier), "id", "chance") <= 0.01


def test_chances_are_even_without_a_past(spark):
    now = spark.createDataFrame([(1, 2.0)], "id long, x double")
    assert [tuple(r) for r in learned_chances(now.limit(0).withColumn("label", F.lit(0.0)), now, ["x"]).collect()] == [(1, 2.0, 0.5)]
