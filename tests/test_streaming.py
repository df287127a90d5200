"""Streaming jobs: restarts from saved progress, replayed batches, and the batch answer at the end.

The purchase log of the ``odd`` table set (NULLs, repeated rows, receive times
out of file order) is cut into several Parquet files that reach the watched
folder in two waves; the job is stopped between the
waves and restarted with the same progress folder.  The final tables must
equal the batch statement of the same report, with no row lost or doubled.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions import valid_day
from marketlens.plans import reference_sql
from marketlens.sources import read_table
from marketlens.sources.schemas import ADVERT_CHANGES, PURCHASES
from marketlens.streaming import purchases as ps
from marketlens.streaming.folds import folders_up_to
from marketlens.streaming.listing_activity import ListingActivity
from marketlens.streaming.runner import finish, partials_sink, read_stream
from tests.compare import assert_same_rows, duckdb_rows

PARTS = 4


@pytest.fixture(scope="module")
def log_parts(data_dir):
    """The odd table set's purchase log cut into ``PARTS`` files, in file order."""
    src = pq.read_table(os.path.join(data_dir, "odd", "purchases.parquet"))
    folder = tempfile.mkdtemp(prefix="log-parts-")
    step = -(-src.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(src.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(paths, watched):
    for p in paths:
        os.link(p, os.path.join(watched, os.path.basename(p)))


def _stream(spark, watched):
    return read_stream(spark, watched, PURCHASES, files_per_batch=1)


def _expected(data_dir, name):
    return duckdb_rows(os.path.join(data_dir, "odd"), reference_sql(name))


def _two_waves(spark, log_parts, job, name, data_dir):
    watched = tempfile.mkdtemp(prefix="watched-")
    work = tempfile.mkdtemp(prefix="work-")
    _arrive(log_parts[:2], watched)
    finish(job.run(_stream(spark, watched), work))
    _arrive(log_parts[2:], watched)
    result = job.run_to_end(spark, _stream(spark, watched), work)
    dc, dr = _expected(data_dir, name)
    assert_same_rows(result.collect(), result.columns, dc, dr)
    return work


def test_race_spend_survives_restart(spark, data_dir, log_parts):
    players = read_table(spark, os.path.join(data_dir, "odd"), "players")
    _two_waves(spark, log_parts, ps.race_spend(players), "stream_race_spend", data_dir)


def test_hourly_arrivals_survive_restart(spark, data_dir, log_parts):
    _two_waves(spark, log_parts, ps.HOURLY_ARRIVALS, "stream_hourly_arrivals", data_dir)


def test_top_items_survive_restart(spark, data_dir, log_parts):
    catalog = read_table(spark, os.path.join(data_dir, "odd"), "item_catalog")
    _two_waves(spark, log_parts, ps.top_items(catalog), "stream_top_items", data_dir)


def test_on_time_spend_survives_restart_and_sets_late_rows_aside(spark, data_dir, log_parts):
    watched = tempfile.mkdtemp(prefix="watched-")
    work = tempfile.mkdtemp(prefix="work-")
    _arrive(log_parts[:1], watched)
    finish(ps.CONSIDERED_ROWS.run(_stream(spark, watched), work))
    _arrive(log_parts[1:], watched)
    result = ps.run_daily_spend_on_time(spark, _stream(spark, watched), work)
    dc, dr = _expected(data_dir, "stream_daily_spend_on_time")
    assert_same_rows(result.collect(), result.columns, dc, dr)
    too_late = spark.read.parquet(f"{work}/too_late").where(F.col("amount") > 0).count()
    assert too_late == sum(r["too_late"] for r in result.collect())


def test_replayed_batch_replaces_its_partials(spark, data_dir, log_parts):
    work = tempfile.mkdtemp(prefix="work-")
    batch = spark.read.schema(PURCHASES).parquet(log_parts[0])
    sink = partials_sink(ps.DAILY_ITEM_REVENUE.partial, ps.DAILY_ITEM_REVENUE.partials(work))
    sink(batch, 0)
    sink(batch, 0)
    once = ps.DAILY_ITEM_REVENUE.result(spark, batch, work, batches=1).agg(F.sum("purchases")).collect()[0][0]
    direct = batch.where((F.col("amount") > 0)).select(valid_day("date").alias("d")).where("d IS NOT NULL").count()
    assert once == direct


def test_registered_stream_jobs_read_the_whole_table(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    ingested = jobs.purchases_stream_ingest(spark, tables).count()
    dc, dr = duckdb_rows(tables, reference_sql("purchases_ingest"))
    assert ingested == len(dr)


def test_an_empty_purchase_log_is_ingested_to_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], PURCHASES).write.parquet(f"{tmp_path}/purchases.parquet")
    ingested = jobs.purchases_stream_ingest(spark, str(tmp_path))
    assert ingested.count() == 0 and ingested.columns == jobs.purchases_ingest(spark, str(tmp_path)).columns


def test_folders_hold_every_batch_once_and_are_few():
    held = {}
    for n in range(1, 200):
        held[n] = {n}.union(*(held[k] for k in folders_up_to(n - 1) if k > n & (n - 1)))
        together = [batch for k in folders_up_to(n) for batch in held[k]]
        assert sorted(together) == list(range(1, n + 1)) and len(list(folders_up_to(n))) <= 8


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_listing_activity_in_any_batches_equals_the_sql(spark, data_dir, files_per_batch):
    tables = os.path.join(data_dir, "odd")
    adverts, flats, cities = (read_table(spark, tables, t) for t in ("adverts", "flats", "cities"))
    changes = pq.read_table(os.path.join(tables, "advert_changes.parquet"))
    changes = changes.take(np.random.default_rng(1).permutation(changes.num_rows))  # arrival order must not matter
    watched, work = tempfile.mkdtemp(prefix="watched-"), tempfile.mkdtemp(prefix="work-")
    step = -(-changes.num_rows // 5)
    for wave in (range(3), range(3, 6)):  # stopped in between; the last file repeats the first
        for k in wave:
            pq.write_table(changes.slice(k % 5 * step, step), f"{watched}/part-{k}.parquet")
        activity = ListingActivity(spark, work)
        finish(activity.start(adverts, flats, cities, read_stream(spark, watched, ADVERT_CHANGES, files_per_batch)))
    found = activity.result()
    assert_same_rows(found.collect(), found.columns, *_expected(data_dir, "stream_listing_activity"))
