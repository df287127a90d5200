"""Reports on hand-built tables against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marketlens.plans import game, realty
from tests.fixtures import game_tables, realty_tables

N = None


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def g(spark):
    return game_tables(spark)


@pytest.fixture(scope="module")
def r(spark):
    return realty_tables(spark)


def test_payer_share(g):
    players, _, _, _ = g
    assert rows(game.payer_share(players)) == [(4, 2, 0.5)]


def test_payer_share_by_race(g):
    players, races, _, _ = g
    assert rows(game.payer_share_by_race(players, races)) == [("A", 2, 1, 0.5), ("B", 2, 1, 0.5)]


def test_purchase_stats_counts_null_and_averages_zero(g):
    _, _, purchases, _ = g
    assert rows(game.purchase_stats(purchases)) == [
        (6, Decimal("100.00"), Decimal("40.00"), Decimal("0.00"), 20.0, 20.0, 15.81)
    ]


def test_zero_purchases_leaves_null_out_of_denominator(g):
    _, _, purchases, _ = g
    assert rows(game.zero_purchases(purchases)) == [(1, 0.2)]


def test_payer_activity(g):
    players, _, purchases, _ = g
    assert rows(game.payer_activity(players, purchases)) == sorted(
        [("платящий игрок", 1, 3.0, 60.0), ("неплатящий игрок", 1, 1.0, 40.0)], key=repr)


def test_item_popularity_zero_fills_only_the_count(g):
    _, _, purchases, items = g
    assert rows(game.item_popularity(items, purchases)) == sorted(
        [(1, "x", 3, 0.75, 1.0), (2, "y", 1, 0.25, 0.5), (3, "z", 0, N, N)], key=repr)


def test_race_without_paying_buyer_vanishes(g):
    players, races, purchases, _ = g
    assert rows(game.race_activity(players, purchases, races)) == [
        (1, "A", 2, 1, 0.5, 1.0, 3.0, 60.0, 20.0)
    ]


def test_race_activity_all_races_keeps_it(g):
    players, races, purchases, _ = g
    out = dict((row[0], row) for row in rows(game.race_activity_all_races(players, purchases, races)))
    assert out[2] == (2, "B", 2, 1, 0, 0.5, 0.0, 1.0, 40.0, 40.0)


def test_purchase_frequency_small_threshold(g):
    players, _, purchases, _ = g
    assert rows(game.purchase_frequency(purchases, players, min_purchases=2)) == [
        ("высокая частота", 1, 1, 1.0, 3.0, 2.0)
    ]


def test_listing_fences_and_trim(r):
    flats, _, _, _ = r
    assert rows(realty.listing_fences(flats)) == [(200.0, 5, 4, 5.0, 2.0)]
    assert sorted(x[0] for x in rows(realty.trimmed_listings(flats))) == [1, 2, 3, 4, 5, 8]


def test_listing_duration_segments(r):
    flats, adverts, cities, types = r
    out = rows(realty.listing_duration_segments(flats, adverts, cities, types))
    assert out == sorted([
        ("до месяца", "Санкт-Петербург", 2, 0.5, 150.0, 42.0, 1, 1.5, 0.0, 11.0, 1.5, 0.5, 1.0, 1.0),
        ("до месяца", "Ленинградская область", 1, 0.25, 50.0, 50.0, N, N, 1.0, 5.0, 0.0, 0.0, 0.0, 0.0),
        (N, "Ленинградская область", 1, 0.25, 100.0, 60.0, N, 2.0, 1.0, 9.0, 1.0, 1.0, 0.0, 0.0),
    ], key=repr)


def _months(df):
    return sorted((tuple(x for i, x in enumerate(row) if i not in (0, 7)) for row in df.collect()), key=repr)


def test_seasonality_as_written_copies_the_posting_side(r):
    flats, adverts, _, types = r
    assert _months(realty.listing_seasonality_as_written(flats, adverts, types)) == sorted([
        (1, 2, 0.5, 150.0, 42.0, 1, 1, 2, 0.67, 150.0, 42.0, 1),
        (4, 1, 0.25, 50.0, 40.0, 2, 4, 1, 0.33, 50.0, 40.0, 2),
        (12, 1, 0.25, 50.0, 50.0, 3, 12, 1, 0.33, 50.0, 50.0, 3),
    ], key=repr)


def test_seasonality_reads_real_removals(r):
    flats, adverts, _, types = r
    assert _months(realty.listing_seasonality(flats, adverts, types)) == sorted([
        (1, 2, 0.5, 150.0, 42.0, 1, 1, 2, 0.67, 75.0, 45.0, 1),
        (N, N, N, N, N, N, 2, 1, 0.33, 200.0, 45.0, 2),
        (4, 1, 0.25, 50.0, 40.0, 2, N, N, N, N, N, N),
        (12, 1, 0.25, 50.0, 50.0, 3, N, N, N, N, N, N),
    ], key=repr)


def test_settlement_market_mean_between_bands_is_on_sale(r):
    flats, adverts, cities, _ = r
    assert rows(realty.settlement_market(flats, adverts, cities, min_listings=1)) == [
        ("N", 3, 2, 0.67, 50.0, 40.0, 1.0, 1.0, 30.5, "в продаже")
    ]
