"""Small hand-built tables whose report results were worked out by hand.

All names, prices and players here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from marketlens.sources.schemas import (
    ADVERTS, CITIES, FLATS, ITEM_CATALOG, PLACE_TYPES, PLAYERS, PURCHASES, RACES,
)


def game_tables(spark):
    races = spark.createDataFrame([(1, "A"), (2, "B")], RACES)
    items = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], ITEM_CATALOG)
    players = spark.createDataFrame([(1, 1, 1), (2, 0, 1), (3, 0, 2), (4, 1, 2)], PLAYERS)
    ts = datetime.datetime(2024, 2, 1)
    rows = [
        (1, "2024-01-01", 1, "10"),
        (1, "2024-01-01", 2, "20"),
        (1, "2024-01-05", 1, "30"),
        (2, "2024-01-02", 1, "0"),
        (3, "2024-01-03", 1, "40"),
        (4, "2024-01-04", 2, None),
    ]
    purchases = spark.createDataFrame(
        [(i, d, c, Decimal(a) if a is not None else None, ts) for i, d, c, a in rows], PURCHASES
    )
    return players, races, purchases, items


def realty_tables(spark):
    cities = spark.createDataFrame([(0, "Санкт-Петербург"), (1, "N")], CITIES)
    types = spark.createDataFrame([(1, "город"), (2, "посёлок")], PLACE_TYPES)
    n = None
    flats = spark.createDataFrame([
        (1, 0, 1, 40.0, 1, 0, 2.75, 10, 1, 1, 0, 1, 0),
        (2, 0, 1, 45.0, 2, n, n, 12, 1, 0, 1, 2, 1),
        (3, 1, 1, 50.0, n, 1, 2.75, 5, 1, 0, 0, 0, 0),
        (4, 1, 2, 30.0, 1, 0, n, 5, 1, 1, 1, n, n),
        (5, 9, 1, 60.0, 2, 1, 3.0, 9, 1, 0, 0, 1, 1),
        (6, 0, 1, 200.0, 5, 4, 5.0, 20, 1, 0, 0, 0, 0),
        (7, 0, 1, 35.0, 1, 0, 2.0, 9, 1, 0, 0, 0, 0),
        (8, 1, 1, 40.0, 1, 0, n, 5, 1, 0, 0, 0, 0),
    ], FLATS)
    d = datetime.date
    adverts = spark.createDataFrame([
        (1, d(2015, 1, 1), 10.0, 4000.0),
        (2, d(2016, 1, 20), 30.0, 9000.0),
        (3, d(2018, 12, 31), 30.0, 2500.0),
        (4, d(2017, 6, 1), 31.0, 1500.0),
        (5, d(2014, 12, 31), 0.0, 6000.0),
        (6, d(2016, 5, 1), 5.0, 99999.0),
        (7, d(2016, 5, 1), 5.0, 3500.0),
        (8, d(2017, 4, 10), n, 2000.0),
    ], ADVERTS)
    return flats, adverts, cities, types
