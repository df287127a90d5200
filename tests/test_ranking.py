"""Distributed global ranks and equal-count tiers against a sorted list, at several sizes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import equal_count_tiers, global_rank


def _ntile(n_rows: int, tiers: int) -> list[int]:
    q, r = divmod(n_rows, tiers)
    out = []
    for t in range(tiers):
        out += [t + 1] * (q + (1 if t < r else 0))
    return out


@pytest.mark.parametrize("n_rows,tiers", [(1, 3), (2, 3), (10, 3), (1000, 7), (4001, 100)])
def test_tiers_follow_ntile(spark, n_rows, tiers):
    rng = random.Random(n_rows)
    rows = [(i, rng.choice([1.0, 2.0, 2.0, 3.5, rng.random()])) for i in range(n_rows)]
    df = spark.createDataFrame(rows, "id long, metric double").repartition(5)
    got = {r["id"]: r["tier"] for r in equal_count_tiers(df, [F.col("metric").desc(), F.col("id")], tiers).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    want = dict(zip([r[0] for r in order], _ntile(n_rows, tiers)))
    assert got == want


def test_global_rank_is_a_permutation_in_order(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, m long").repartition(9)
    got = {r["id"]: r["rank"] for r in global_rank(df, [F.col("m"), F.col("id")]).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
