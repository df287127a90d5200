"""Exact ratio rounding against Python's decimal arithmetic, including exact halves and signs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.functions import round_ratio, safe_ratio

money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)
counts = st.integers(min_value=-10**9, max_value=10**9)


def _half_away(a: Decimal, b: Decimal, scale: int) -> float:
    q = (a / b).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=40, deadline=None)
@given(pairs=st.lists(st.tuples(money, counts), min_size=1, max_size=40), scale=st.sampled_from([0, 2, 5]))
def test_round_ratio_matches_decimal(spark, pairs, scale):
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a decimal(12,2), b long")
    got = [r[0] for r in df.select(round_ratio("a", "b", scale)).collect()]
    want = [None if b == 0 else _half_away(Decimal(a), Decimal(b), scale) for a, b in pairs]
    assert got == want


def test_exact_halves_round_away_from_zero(spark):
    rows = [(Decimal("0.05"), 1, 1), (Decimal("-0.05"), 1, 1), (Decimal("2.85"), 2, 2), (Decimal("1.00"), 8, 3)]
    df = spark.createDataFrame(rows, "a decimal(12,2), b long, s int")
    got = [r[0] for r in df.select(round_ratio("a", "b", 1)).collect()]
    assert got == [0.1, -0.1, 1.4, 0.1]


@settings(max_examples=20, deadline=None)
@given(pairs=st.lists(st.tuples(money, counts.filter(lambda b: b != 0)), min_size=1, max_size=30))
def test_unrounded_ratio_is_the_quotient_however_small(spark, pairs):
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a decimal(12,2), b long")
    got = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    want = [float(Decimal(a) / Decimal(b)) for a, b in pairs]
    for g, w in zip(got, want):
        assert abs(g - w) <= abs(w) * 1e-15
