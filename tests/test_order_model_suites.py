"""The receive-order high-water mark against brute force, the sale-speed model, and the suites.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import running_max_before
from marketlens.plans import suites
from marketlens.sources.schemas import ADVERTS, CITIES, FLATS, PLACE_TYPES
from marketlens.streaming.purchases import daily_spend_on_time, on_time_rows

T = datetime.datetime
D = datetime.date


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice([None, *range(20)])) for k in rng.sample(range(10_000), 3_000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    got = {r["k"]: r["m"] for r in running_max_before(df, "k", "v", "m").collect()}
    ordered = sorted(rows)
    best, want = None, {}
    for k, v in ordered:
        want[k] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


def test_on_time_rule_matches_brute_force(spark):
    rng = random.Random(5)
    start = D(2024, 1, 1)
    rows = []
    for i in range(400):
        at = T(2024, 1, 1) + datetime.timedelta(hours=rng.randrange(0, 24 * 40))
        day = start + datetime.timedelta(days=rng.randrange(0, 40))
        amount = Decimal(rng.choice(["0", "-1", "5.25", "10.00"]))
        rows.append((i % 17, day, amount, at))
    rows += rows[:30]  # exact repeats count each time
    df = spark.createDataFrame(rows, "id long, day date, amount decimal(12,2), received_at timestamp_ntz")
    got = {r["day"]: (r["purchases"], r["spend"], r["too_late"]) for r in daily_spend_on_time(df).collect()}
    want: dict = {}
    for _, day, amount, at in rows:
        earlier = [d for _, d, _, a in rows if a < at]
        late = bool(earlier) and day < max(earlier) - datetime.timedelta(days=3)
        if amount > 0:
            n, s, t = want.get(day, (0, Decimal("0.00"), 0))
            want[day] = (n + (not late), s + (amount if not late else 0), t + late)
    assert got == want
    flagged = on_time_rows(df).where(F.col("too_late")).count()
    assert flagged == sum(1 for _, d, _, a in rows if any(a2 < a for *_, a2 in rows)
                          and d < max(d2 for _, d2, _, a2 in rows if a2 < a) - datetime.timedelta(days=3))


def _listing_tables(spark, n=600):
    """Flats whose sale speed follows their price per square metre, plus noise."""
    rng = random.Random(11)
    flats, adverts = [], []
    for i in range(n):
        area = rng.uniform(30, 90)
        unit = rng.uniform(50_000, 150_000)
        flats.append((i, 1, 1, round(area, 1), rng.randint(1, 3), rng.randint(0, 2), round(rng.uniform(2.5, 3.0), 2), 9, rng.randint(1, 9),
                      0, 0, rng.randint(0, 3), rng.randint(0, 3)))
        sold = unit < 130_000  # the dearest flats never sell
        days = (20 + (unit - 50_000) / 1_000 + rng.uniform(-15, 15)) if sold else None
        adverts.append((i, D(2018, 1, 1 + i % 28), days, round(area, 1) * unit))
    return (
        spark.createDataFrame(flats, FLATS),
        spark.createDataFrame(adverts, ADVERTS),
        spark.createDataFrame([(1, "Санкт-Петербург")], CITIES),
        spark.createDataFrame([(1, "город")], PLACE_TYPES),
    )


def test_suites_write_every_report_whole(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for run, reports in [(suites.game_report_suite, suites.GAME_REPORTS),
                         (suites.realty_report_suite, suites.REALTY_REPORTS)]:
        out = tempfile.mkdtemp(prefix="suite-") + "/reports"
        summary = {r["report"]: r["rows"] for r in run(spark, tables, out).collect()}
        assert set(summary) == set(reports)
        for name in reports:
            assert summary[name] == getattr(jobs, name)(spark, tables).count(), name


def test_expand_counts_makes_exact_copies_in_chunks(spark):
    from marketlens.operators import expand_counts

    rows = [("a", 0), ("b", 1), ("c", 7), ("d", 23), ("e", -2), ("c", 3)]
    df = spark.createDataFrame(rows, "k string, n long")
    got = sorted(tuple(r) for r in expand_counts(df, "n", chunk=5).collect())
    want = sorted((k, n) for k, n in rows for _ in range(max(n, 0)))
    assert got == want
