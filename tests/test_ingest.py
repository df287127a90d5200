"""Ingest jobs: every raw row ends up kept or set aside, with a reason, in one written table."""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from marketlens.sources import ingest, read_table


def test_purchase_ingest_keeps_or_quarantines_every_row(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="ingest-") + "/purchases"
    report = ingest.write_purchases(read_table(spark, tables, "purchases"), out)
    total = duckdb.sql(f"SELECT count(*) FROM '{tables}/purchases.parquet'").fetchall()[0][0]
    assert report.read == total == report.kept + report.set_aside
    assert ingest.read_clean_purchases(spark, out).count() == report.kept
    quarantine = ingest.read_quarantine(spark, out)
    assert quarantine.count() == report.set_aside
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"date is NULL", "date is blank", "date is not a valid YYYY-MM-DD day"}
    assert quarantine.where(F.col("date").isNull()).count() == quarantine.where(F.col("reason") == "date is NULL").count()


def test_listing_ingest_sets_orphans_aside(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="ingest-") + "/listings"
    names = ["adverts", "flats", "cities", "place_types"]
    report = ingest.write_listings(*[read_table(spark, tables, n) for n in names], out)
    both, adverts_only, flats_only = duckdb.sql(f"""
        SELECT count(*) FILTER (WHERE a.id IS NOT NULL AND f.id IS NOT NULL),
               count(*) FILTER (WHERE f.id IS NULL), count(*) FILTER (WHERE a.id IS NULL)
        FROM '{tables}/adverts.parquet' a FULL JOIN '{tables}/flats.parquet' f ON a.id = f.id
    """).fetchall()[0]
    assert report.kept == both
    assert report.set_aside == adverts_only + flats_only
    tagged = spark.read.parquet(out).groupBy(ingest.STATUS).count().collect()
    by_status = {r[ingest.STATUS]: r["count"] for r in tagged}
    assert by_status.get("listing without flat", 0) == adverts_only
    assert by_status.get("flat without listing", 0) == flats_only


def test_ingest_of_no_rows_reads_back_empty(spark, data_dir):
    tables, out = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="ingest-")
    report = ingest.write_purchases(read_table(spark, tables, "purchases").limit(0), f"{out}/purchases")
    assert (report.read, report.kept, report.set_aside) == (0, 0, 0)
    assert ingest.read_clean_purchases(spark, f"{out}/purchases").count() == 0
    names = ["adverts", "flats", "cities", "place_types"]
    ingest.write_listings(*[read_table(spark, tables, n).limit(0) for n in names], f"{out}/listings")
    assert ingest.read_clean_listings(spark, f"{out}/listings").count() == 0
