"""The listings table under the change feed: latest change wins, copies count once, reruns change nothing.

All listings, prices and change ids here are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from marketlens.sources.listing_store import ListingStore
from marketlens.sources.schemas import ADVERT_CHANGES, ADVERTS
from marketlens.streaming.listings import start_change_merge
from marketlens.streaming.runner import finish, read_stream

D = datetime.date
T = datetime.datetime
N = None


@pytest.fixture()
def adverts(spark):
    return spark.createDataFrame([
        (1, D(2020, 1, 1), N, 100.0),
        (2, D(2020, 2, 1), 30.0, 200.0),
        (3, D(2020, 3, 1), N, 300.0),
    ], ADVERTS)


def _changes(spark, rows):
    return spark.createDataFrame(rows, ADVERT_CHANGES)


# (change_id, id, changed_at, last_price, days_exposition)
EARLY = (10, 1, T(2020, 1, 5), 90.0, N)
LATE = (11, 1, T(2020, 1, 9), 80.0, 12.0)
SAME_TIME_HIGHER_ID = (13, 2, T(2020, 2, 9), N, N)
SAME_TIME_LOWER_ID = (12, 2, T(2020, 2, 9), 150.0, 40.0)
UNKNOWN = (14, 99, T(2020, 1, 1), 1.0, 1.0)


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def _store(spark, adverts):
    store = ListingStore(spark, tempfile.mkdtemp(prefix="listings-"))
    store.create(adverts)
    return store


EXPECTED = [
    (1, D(2020, 1, 1), 12.0, 80.0, 2),
    (2, D(2020, 2, 1), N, N, 2),
    (3, D(2020, 3, 1), N, 300.0, 0),
]


def test_latest_change_wins_with_its_nulls(spark, adverts):
    store = _store(spark, adverts)
    store.apply(_changes(spark, [EARLY, LATE, SAME_TIME_LOWER_ID, SAME_TIME_HIGHER_ID, LATE, UNKNOWN]))
    assert _table(store.current()) == EXPECTED
    assert [r["change_id"] for r in store.quarantine().collect()] == [14]


def test_older_change_arriving_later_does_not_undo(spark, adverts):
    store = _store(spark, adverts)
    store.apply(_changes(spark, [LATE, SAME_TIME_HIGHER_ID]))
    store.apply(_changes(spark, [EARLY, SAME_TIME_LOWER_ID, LATE]))
    assert _table(store.current()) == EXPECTED


def test_applying_the_same_feed_again_changes_nothing(spark, adverts):
    store = _store(spark, adverts)
    feed = _changes(spark, [EARLY, LATE, SAME_TIME_LOWER_ID, SAME_TIME_HIGHER_ID, UNKNOWN])
    store.apply(feed)
    first = _table(store.current())
    store.apply(feed)
    assert _table(store.current()) == first == EXPECTED


def test_replayed_batch_writes_the_same_version(spark, adverts):
    store = _store(spark, adverts)
    store.apply(_changes(spark, [EARLY]), 1)
    store.apply(_changes(spark, [LATE, SAME_TIME_LOWER_ID]), 2)
    store.apply(_changes(spark, [LATE, SAME_TIME_LOWER_ID]), 2)
    store.apply(_changes(spark, [SAME_TIME_HIGHER_ID]), 3)
    assert _table(store.current()) == EXPECTED


def test_stream_merge_survives_restart(spark, adverts):
    staging = tempfile.mkdtemp(prefix="changes-staging-")
    watched = tempfile.mkdtemp(prefix="changes-")
    work = tempfile.mkdtemp(prefix="work-")
    store = ListingStore(spark, f"{work}/listings")
    waves = [[LATE, UNKNOWN], [EARLY, SAME_TIME_HIGHER_ID], [SAME_TIME_LOWER_ID, LATE]]
    for i, wave in enumerate(waves):
        _changes(spark, wave).coalesce(1).write.parquet(f"{staging}/wave-{i}")

    def arrive(i):
        part = next(f for f in os.listdir(f"{staging}/wave-{i}") if f.endswith(".parquet"))
        os.link(f"{staging}/wave-{i}/{part}", f"{watched}/wave-{i}.parquet")

    arrive(0)
    finish(start_change_merge(store, adverts, read_stream(spark, watched, ADVERT_CHANGES, 1), f"{work}/progress"))
    first = store.committed()
    arrive(1)
    arrive(2)
    finish(start_change_merge(store, adverts, read_stream(spark, watched, ADVERT_CHANGES, 1), f"{work}/progress"))
    assert store.committed()[: len(first)] == first and len(store.committed()) == len(first) + 2
    assert _table(store.current()) == EXPECTED
