"""Properties of the reports: partition-count invariance, funnel order, shared season sides, plans, empty input."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from marketlens import jobs
from marketlens.operators import quantiles
from marketlens.plans import game, realty
from marketlens.sources.schemas import FLATS, PLAYERS, PURCHASES

STABLE = ["purchase_frequency", "spend_tiers", "item_popularity", "listing_duration_segments",
          "purchase_gaps", "settlement_market", "days_on_market_by_settlement"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", STABLE)
def test_results_do_not_depend_on_partition_count(spark, data_dir, name):
    tables = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(getattr(jobs, name)(spark, tables))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(getattr(jobs, name)(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_funnel_narrows(spark, data_dir, table_set):
    for r in jobs.race_activity_all_races(spark, os.path.join(data_dir, table_set)).collect():
        assert 0 <= r["count_payer_buyers"] <= r["count_users_buy_item"] <= r["count_total_id"]


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_both_seasonality_tables_share_the_posting_side(spark, data_dir, table_set):
    tables = os.path.join(data_dir, table_set)
    cols = [c for c in jobs.listing_seasonality(spark, tables).columns if c.startswith("posting_")]
    fixed = {tuple(r) for r in jobs.listing_seasonality(spark, tables).select(*cols).dropna(how="all").collect()}
    written = {tuple(r) for r in jobs.listing_seasonality_as_written(spark, tables).select(*cols).collect()}
    assert fixed == written


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_no_python_in_any_report_plan(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    # Offers are a sparse matrix product and price breaks a search over short series: both are numpy's work.
    skip = ("stream_", "_ingest", "_merge", "_suite", "sale_speed", "item_offers", "price_level_breaks")
    for name in dir(jobs):
        job = getattr(jobs, name)
        if name.startswith("_") or not callable(job) or getattr(job, "__module__", "") != jobs.__name__:
            continue
        if any(s in name for s in skip) or name in ("read_table", "new_run_dir", "finish", "read_table_stream"):
            continue
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert not any(n in plan for n in PYTHON_NODES), name


def _read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sorted(set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)))


def test_scans_read_only_the_columns_they_use(spark, data_dir, monkeypatch):
    tables = os.path.join(data_dir, "sf0.001")
    assert _read_schemas(jobs.zero_purchases(spark, tables)) == ["struct<amount:decimal(12,2)>"]
    assert _read_schemas(jobs.payer_share(spark, tables)) == ["struct<payer:int>"]
    # The fences are computed when the report is built, so look at what is about to be checkpointed.
    scanned = []
    checkpoint = quantiles.reliable_checkpoint
    monkeypatch.setattr(quantiles, "reliable_checkpoint", lambda df: scanned.extend(_read_schemas(df)) or checkpoint(df))
    jobs.listing_fences(spark, tables)
    assert scanned == ["struct<total_area:double,rooms:bigint,balcony:bigint,ceiling_height:double>"]


def test_whole_table_reports_give_one_row_on_empty_input(spark):
    players = spark.createDataFrame([], PLAYERS)
    purchases = spark.createDataFrame([], PURCHASES)
    flats = spark.createDataFrame([], FLATS)
    for df in [game.payer_share(players), game.purchase_stats(purchases), game.zero_purchases(purchases),
               realty.listing_fences(flats)]:
        rows = df.collect()
        assert len(rows) == 1
    assert game.purchase_stats(purchases).collect()[0]["count_amount"] == 0
    assert all(v is None for v in realty.listing_fences(flats).collect()[0])
