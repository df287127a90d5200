"""Outlier trimming against percentile fences."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.aggregates import attach_row


def inside_fences(rules: Mapping[str, tuple]) -> Column:
    """True when every rule holds.

    ``rules`` maps a column to ``(lower, upper, keep_null)``: the value must lie
    strictly between the bounds (a bound of None is not checked), and a NULL
    value passes only when ``keep_null``.  A NULL bound makes the comparison
    fail, so then only NULL values (with ``keep_null``) pass.
    """
    cond = F.lit(True)
    for col, (lo, hi, keep_null) in rules.items():
        c = F.col(col)
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (c > lo)
        if hi is not None:
            inside = inside & (c < hi)
        inside = F.coalesce(inside, F.lit(False))
        cond = cond & ((c.isNull() & F.lit(bool(keep_null))) | (c.isNotNull() & inside))
    return cond


def trim_outliers(df: DataFrame, fences: DataFrame, rules: Mapping[str, tuple]) -> DataFrame:
    """Rows of ``df`` inside the fences.

    ``fences`` is a one-row table; ``rules`` maps a column to
    ``(lower fence column or None, upper fence column or None, keep_null)``.
    The one-row table is broadcast to every task, so trimming moves no row of
    ``df``.
    """
    resolved = {
        col: (F.col(lo) if lo else None, F.col(hi) if hi else None, keep)
        for col, (lo, hi, keep) in rules.items()
    }
    fence_cols = fences.columns
    return attach_row(df, fences).where(inside_fences(resolved)).drop(*fence_cols)
