"""Price cuts, listing histories and resumed jobs on hand-worked rows.

All listings, prices and purchases here are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest

from marketlens import jobs
from marketlens.plans.listings import price_cut_effect
from marketlens.sources.listing_history import listing_versions
from marketlens.sources.schemas import ADVERT_CHANGES, ADVERTS, CITIES, PURCHASES
from marketlens.sources.listing_store import ListingStore
from marketlens.streaming.purchases import HOURLY_ARRIVALS

D = datetime.date
T = datetime.datetime


def test_only_cuts_before_the_sale_count(spark):
    adverts = spark.createDataFrame([
        (1, D(2019, 6, 1), None, 100.0),   # cut in July, sold 10 days after the period
        (2, D(2019, 6, 1), 20.0, 100.0),   # sold in June; the later cut is no cause
        (3, D(2019, 6, 1), None, 100.0),   # cut in August only: not a cut of the period
        (4, D(2019, 6, 1), None, 100.0),   # cut in July, never sold
        (5, D(2019, 7, 5), None, 100.0),   # published too late
    ], ADVERTS)
    changes = spark.createDataFrame([
        (1, 1, T(2019, 7, 3), 90.0, None), (2, 1, T(2019, 8, 10), 90.0, 70.0),
        (3, 2, T(2019, 7, 3), 90.0, 20.0),
        (4, 3, T(2019, 8, 3), 80.0, None),
        (5, 4, T(2019, 7, 30), 80.0, None), (5, 4, T(2019, 7, 30), 80.0, None),
        (6, 5, T(2019, 7, 9), 80.0, None),
    ], ADVERT_CHANGES)
    flats = spark.createDataFrame([(i, 1) for i in range(1, 6)], "id long, city_id long")
    cities = spark.createDataFrame([(1, "Санкт-Петербург")], CITIES)
    got = {r["price_cut"]: r for r in price_cut_effect(flats, adverts, changes, cities).collect()}
    assert (got[True]["listings"], got[True]["sold"], got[True]["median_days"]) == (2, 1, 10.0)
    assert (got[False]["listings"], got[False]["sold"], got[False]["avg_days"]) == (1, 0, None)


def test_history_continues_equal_states_and_takes_the_last_change_of_a_moment(spark):
    adverts = spark.createDataFrame([(1, D(2019, 6, 1), None, 100.0), (2, D(2019, 6, 1), 5.0, None)], ADVERTS)
    changes = spark.createDataFrame([
        (9, 1, T(2019, 7, 9), 80.0, 38.0),
        (7, 1, T(2019, 7, 1), 100.0, None),
        (8, 1, T(2019, 7, 5), 80.0, None), (3, 1, T(2019, 7, 5), 70.0, None), (8, 1, T(2019, 7, 5), 80.0, None),
        (4, 99, T(2019, 7, 5), 70.0, None),
    ], ADVERT_CHANGES)
    assert sorted(tuple(r) for r in listing_versions(adverts, changes).collect()) == [
        (1, 1, 100.0, None, None, T(2019, 7, 5)),
        (1, 2, 80.0, None, T(2019, 7, 5), T(2019, 7, 9)),
        (1, 3, 80.0, 38.0, T(2019, 7, 9), None),
        (2, 1, None, 5.0, None, None),
    ]


def test_merging_a_feed_again_changes_neither_listings_nor_quarantine(spark, tmp_path):
    spark.createDataFrame([(1, D(2019, 6, 1), None, 100.0)], ADVERTS).write.parquet(f"{tmp_path}/in/adverts.parquet")
    feed = [(1, 1, T(2019, 7, 3), 90.0, None), (2, 99, T(2019, 7, 3), 1.0, None), (2, 99, T(2019, 7, 3), 1.0, None)]
    spark.createDataFrame(feed, ADVERT_CHANGES).write.parquet(f"{tmp_path}/in/advert_changes.parquet")
    seen = []
    for _ in range(2):
        merged = jobs.advert_changes_merge(spark, f"{tmp_path}/in", f"{tmp_path}/work").collect()
        aside = ListingStore(spark, f"{tmp_path}/work").quarantine().select("change_id").collect()
        seen.append((merged, aside))
    assert seen[0] == seen[1] and len(seen[0][1]) == 1


def _purchases(spark, received):
    return spark.createDataFrame([(1, "2024-03-10", 5, None, at) for at in received], PURCHASES).coalesce(1)


def test_a_stream_job_resumes_in_its_folder(spark, tmp_path):
    table, work = f"{tmp_path}/in/purchases.parquet", f"{tmp_path}/work"
    _purchases(spark, [T(2024, 3, 10, 2, 30)]).write.parquet(table)
    jobs.stream_hourly_arrivals(spark, f"{tmp_path}/in", work).collect()
    _purchases(spark, [T(2024, 3, 10, 2, 59), T(2024, 3, 10, 3, 0)]).write.mode("append").parquet(table)
    rows = jobs.stream_hourly_arrivals(spark, f"{tmp_path}/in", work).collect()
    assert sorted((r["hour"].hour, r["received"]) for r in rows) == [(2, 2), (3, 1)]
    published = spark.read.parquet(f"{work}/result")
    assert {r["batch"] for r in published.select("batch").distinct().collect()} == {0, 1}, "the second run read only new files"
    assert sorted((r["hour"].hour, r["received"]) for r in published.where("batch = 1").collect()) == [(2, 2), (3, 1)]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_hours_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = HOURLY_ARRIVALS.partial(_purchases(spark, [T(2024, 3, 10, 2, 30)])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["hour"] for r in rows] == [T(2024, 3, 10, 2)]
