"""Item offers in small blocks and slices, price levels against all possible cuts, and comparable flats among many alike."""

from __future__ import annotations

import datetime
import itertools
import os
from decimal import Decimal

import numpy as np
import pytest

from marketlens.plans import comparables, item_offers, reference_sql
from marketlens.plans.comparables import comparable_listings
from marketlens.plans.price_breaks import cut_into_runs, price_level_breaks
from marketlens.sources import read_table
from marketlens.sources.schemas import ADVERTS, CITIES, FLATS, RELISTINGS
from tests.compare import assert_same_rows, duckdb_rows


def test_offers_do_not_depend_on_blocks_and_slices(spark, data_dir, monkeypatch):
    monkeypatch.setattr(item_offers, "SLICE", 7)
    tables = os.path.join(data_dir, "sf0.001")
    catalog, purchases = (read_table(spark, tables, t) for t in ("item_catalog", "purchases"))
    found = item_offers.item_offers(catalog, purchases, block_entries=2_000)
    assert_same_rows(found.collect(), found.columns, *duckdb_rows(tables, reference_sql("item_offers")))


def test_nothing_to_offer(spark, data_dir):
    catalog, purchases = (read_table(spark, os.path.join(data_dir, "sf0.001"), t) for t in ("item_catalog", "purchases"))
    assert item_offers.item_offers(catalog, purchases.limit(0)).isEmpty()
    one = spark.createDataFrame([(1, "2024-01-01", 5, Decimal("1.00"), None)], purchases.schema)
    assert item_offers.item_offers(catalog, one).isEmpty()


@pytest.mark.parametrize("seed", range(8))
def test_cuts_are_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    level, weight = rng.choice([0.0, 0.3, 1.0], 9), rng.integers(5, 30, 9).astype(float)

    def cost(starts):
        runs = zip(np.split(level, starts[1:]), np.split(weight, starts[1:]))
        return sum((w * (y - np.average(y, weights=w)) ** 2).sum() + 3 for y, w in runs)

    ways = [[0, *cuts] for n in range(9) for cuts in itertools.combinations(range(1, 9), n)]
    assert cut_into_runs(level, weight, 3.0) == min(ways, key=lambda s: (round(cost(s), 6), len(s), s))


def _published(spark, unit_prices):
    """Ten made-up flats of 50 square metres a month in settlement 1, at these prices per square metre."""
    flats, adverts = [], []
    for k, price in enumerate(p for p in unit_prices for _ in range(10)):
        flats.append((k, 1, 1, 50.0, 2, 0, 2.7, 9, 1, 0, 0, 0, 0))
        adverts.append((k, datetime.date(2017 + k // 120, 1 + k // 10 % 12, 3), None, 50.0 * price))
    return [spark.createDataFrame(adverts, ADVERTS), spark.createDataFrame([], RELISTINGS), spark.createDataFrame(flats, FLATS),
            spark.createDataFrame([(1, "A"), (2, "B")], CITIES)]


def test_a_lasting_shift_is_found_and_a_flat_series_has_none(spark):
    shifted = price_level_breaks(*_published(spark, [100.0] * 14 + [200.0] * 10)).collect()
    assert [(r.city_id, r.city, r.month) for r in shifted] == [(1, "A", datetime.date(2018, 3, 1))]
    assert (shifted[0].price_before, shifted[0].price_after) == pytest.approx((100, 200))
    assert price_level_breaks(*_published(spark, [100.0] * 24)).isEmpty()
    assert price_level_breaks(*_published(spark, [])).isEmpty()


def test_matches_among_many_flats_alike(spark):
    """Sixty equal flats tie, and a much larger one still has its neighbours."""
    size = {**{k: 50.0 for k in range(60)}, 60: 300.0, 61: 310.0, 62: 900.0}
    flats = spark.createDataFrame([(k, 1, 1, a, 2, 0, 2.7, 9, 1, 0, 0, 0, 0) for k, a in size.items()], FLATS)
    day = datetime.date(2018, 1, 1)
    adverts = spark.createDataFrame([(k, day, None if k in (7, 60) else 10.0, None if k == 62 else 1.0 + k) for k in size], ADVERTS)
    found = comparable_listings(adverts, flats, spark.createDataFrame([(1, "A")], CITIES)).orderBy("id", "match_rank").collect()
    assert [tuple(r) for r in found if r.id == 7] == [(7, n + 1, n, 0.0, 1.0 + n) for n in range(5)]
    assert [(r.match_id, r.distance) for r in found if r.id == 60] == [(61, 1.0), (0, 25.0), (1, 25.0), (2, 25.0), (3, 25.0)]


def test_flats_close_together_are_compared_in_small_blocks(spark, monkeypatch):
    """Among 900 made-up flats of nearly one size, those on sale meet few of the sold ones and still find the nearest."""
    rng = np.random.default_rng(5)
    size, day, on_sale = np.round(rng.uniform(50, 52, 900), 2), rng.integers(0, 60, 900), rng.random(900) < 0.1
    first = datetime.date(2018, 1, 1)
    flats = spark.createDataFrame([(k, 1, 1, float(a), 2, 0, 2.7, 9, 1, 0, 0, 0, 0) for k, a in enumerate(size)], FLATS)
    adverts = spark.createDataFrame(
        [(k, first + datetime.timedelta(int(d)), None if s else 10.0, 1.0 + k) for k, (d, s) in enumerate(zip(day, on_sale))], ADVERTS)
    met = []
    in_reach = comparables.blocks_in_reach
    monkeypatch.setattr(comparables, "blocks_in_reach", lambda searches, sold: met.extend([in_reach(searches, sold), sold]) or met[0])
    found = comparable_listings(adverts, flats, spark.createDataFrame([(1, "A")], CITIES), block=20).collect()

    sold = np.flatnonzero(~on_sale)
    for k in np.flatnonzero(on_sale):
        distance = np.round(np.hypot((size[sold] - size[k]) / 10, (day[sold] - day[k]) / 365), 6)
        nearest = sorted(zip(distance, sold))[:5]
        mine = sorted((r.match_rank, r.match_id) for r in found if r.id == k)
        assert mine == [(n + 1, s) for n, (_, s) in enumerate(nearest)]
    blocks = {r.block: r["count"] for r in met[1].groupBy("block").count().collect()}
    assert min(blocks.values()) >= 20 and max(blocks.values()) < 40
    compared = sum(blocks[r.block] for r in met[0].collect())
    assert compared < 0.3 * len(sold) * on_sale.sum()
