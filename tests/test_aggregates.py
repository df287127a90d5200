"""The grouped building blocks on hand-worked rows with NULLs and empty input."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import condition_share, conversion_funnel, flag_rate, per_entity_activity, per_entity_totals
from marketlens.plans import purchases as log_reports
from marketlens.sources.schemas import PURCHASES


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_flag_rate_skips_unknown_flags_in_the_rate_only(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", None), ("b", None)], "k string, flag int")
    assert _rows(flag_rate(df, "flag", ["k"])) == [("a", 3, 1, 0.5), ("b", 1, None, None)]
    assert _rows(flag_rate(df.limit(0), "flag")) == [(0, None, None)]


def test_condition_share_counts_known_rows(spark):
    df = spark.createDataFrame([(0,), (0,), (5,), (None,)], "x int")
    assert _rows(condition_share(df, F.col("x") == 0, "x", scale=2)) == [(2, 0.67)]
    assert _rows(condition_share(df, F.col("x") == 0, "x")) == [(2, 2 / 3)]
    assert _rows(condition_share(df.limit(0), F.col("x") == 0, "x", scale=2)) == [(0, None)]


def test_activity_per_entity(spark):
    events = spark.createDataFrame([("a", 1, 2), ("a", 1, 3), ("a", 2, 4), ("b", 1, None)], "k string, who int, v int")
    totals = per_entity_totals(events, "who", "v", by=["k"])
    assert _rows(totals) == [("a", 1, 2, 5), ("a", 2, 1, 4), ("b", 1, 1, None)]
    assert _rows(per_entity_activity(totals, ["k"])) == [("a", 2, 1.5, 4.5), ("b", 1, 1.0, None)]


def test_funnel_counts_each_stage_and_adds_sums(spark):
    people = spark.createDataFrame([("a", 3, True), ("a", None, True), ("a", 1, None), ("b", None, False)], "k string, bought int, paid boolean")
    stages = {"all": F.lit(True), "buyers": F.col("bought") > 0, "payers": (F.col("bought") > 0) & F.col("paid")}
    assert _rows(conversion_funnel(people, stages, ["k"], sums={"n": "bought"})) == [("a", 3, 2, 1, 4), ("b", 1, 0, 0, None)]


def test_repeated_purchases_are_sought_in_bounded_parts_of_the_log(spark, monkeypatch):
    monkeypatch.setattr(log_reports, "ROWS_AT_ONCE", 50)
    first = datetime.datetime(2024, 1, 1)
    rows = [(k, None if k % 7 == 0 else "2024-01-01", k % 5, Decimal("1.00"), first + datetime.timedelta(minutes=k)) for k in range(2000)]
    log = spark.createDataFrame([*rows, *rows[:30], rows[0]], PURCHASES).coalesce(1)
    parts = log_reports.dealt_out(log, log.columns).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in parts) <= 100
    found = log_reports.duplicate_purchase_audit(log)
    assert _rows(found) == [(datetime.date(2024, 1, 1), 1471, 1440, 31, 30), (datetime.date(2024, 1, 2), 560, 560, 0, 0)]
