"""Exact distributed percentiles against brute force, with groups spread over one or many sort partitions.

Values are made up for the test and carry heavy ties and NULLs.
"""

from __future__ import annotations

import math
import random
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from marketlens.operators import exact_percentiles, percentile_fences

# No partition is merged with its neighbour and no side is broadcast, as with large tables.
SPREAD = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
LEVELS = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}


@contextmanager
def _settings(spark, changed):
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _disc(xs, p):
    return xs[max(math.ceil(p * len(xs)), 1) - 1]


def _cont(xs, p):
    pos = p * (len(xs) - 1)
    lo, hi = xs[math.floor(pos)], xs[math.ceil(pos)]
    return lo + (hi - lo) * (pos - math.floor(pos))


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(17)
    rows = []
    for g, n in [("big", 3000), ("mid", 700), ("small", 9), (None, 400), ("one", 1)]:
        for _ in range(n):
            v = rng.choice([None, rng.randint(0, 40), round(rng.gauss(100, 30), 2)])
            rows.append((g, None if v is None else float(v)))
    rows.append(("nulls_only", None))
    return rows, spark.createDataFrame(rows, "g string, v double").repartition(6)


@pytest.mark.parametrize("kind", ["disc", "cont"])
@pytest.mark.parametrize("partitions", [1, 40])
def test_matches_brute_force(spark, values, kind, partitions):
    rows, df = values
    with _settings(spark, {**SPREAD, "spark.sql.shuffle.partitions": partitions}):
        got = {r["g"]: r for r in exact_percentiles(df, "v", LEVELS, by=["g"], kind=kind).collect()}
    groups: dict = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups), "groups without a value are absent"
    pick = _disc if kind == "disc" else _cont
    for g, xs in groups.items():
        xs.sort()
        for name, p in LEVELS.items():
            assert got[g][name] == pytest.approx(pick(xs, p), rel=1e-12, abs=1e-9), (g, name)


def test_whole_table_without_groups(spark, values):
    rows, df = values
    xs = sorted(v for _, v in rows if v is not None)
    with _settings(spark, {**SPREAD, "spark.sql.shuffle.partitions": 40}):
        row = exact_percentiles(df, "v", LEVELS, kind="disc").collect()
    assert len(row) == 1
    for name, p in LEVELS.items():
        assert row[0][name] == _disc(xs, p)


def test_no_values_give_no_groups_and_null_fences(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_percentiles(df, "v", LEVELS, by=["g"]).collect() == []
    assert percentile_fences(df, {"top": ("v", 0.99)}).collect()[0]["top"] is None


def test_raw_rows_are_counted_before_any_shuffle(spark):
    """A group that holds every row reaches the shuffle as one count per task and value."""
    df = spark.range(0, 200_000, 1, 8).select(F.lit("only").alias("g"), (F.col("id") % 5).cast("double").alias("v"))
    shuffled = []
    counts = exact_percentiles.__globals__["reliable_checkpoint"]

    def watch(ordered):
        shuffled.append(ordered._jdf.queryExecution().executedPlan().toString())
        return counts(ordered)

    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(exact_percentiles.__globals__, "reliable_checkpoint", watch)
        row = exact_percentiles(df, "v", {"mid": 0.5}, by=["g"]).collect()[0]
    assert row["mid"] == 2.0
    first_exchange = shuffled[0].split("Exchange hashpartitioning")[1]
    assert "partial_count" in first_exchange, "the partial count lies below the first shuffle"
