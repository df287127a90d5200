"""Exact ratio and rounding expressions.

Money is decimal and counts are integers, so a rounded ratio of the two can be
computed exactly.  Dividing first (in double or in Spark's scale-limited decimal
division) and rounding afterwards can land on the wrong side of a half, for
example 0.284999... rounded at six places becomes 0.285 and then 0.29.  Here the
rounding is done in integer arithmetic instead:

    round_half_away(a / b, s) = sign(a*b) * ((2 * 10**s * |a| + |b|) div (2 * |b|)) / 10**s

``div`` on decimals is Spark's exact integral division, so no digit is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Work type for exact ratios: 20 integer digits (sums of money and counts at
# any realistic scale) and 18 fractional digits (means of per-entity ratios).
_WORK_TYPE = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded to ``scale`` places, halves away from zero, as double.

    Exact for integer and decimal inputs.  NULL when either side is NULL or the
    denominator is zero.
    """
    n = _col(num).cast(_WORK_TYPE)
    d = _col(den).cast(_WORK_TYPE)
    # A narrow literal type keeps Spark from cutting the product's scale.
    factor_digits = len(str(2 * 10**scale))
    factor = F.lit(2 * 10**scale).cast(f"decimal({factor_digits},0)")
    q = F.call_function("div", factor * F.abs(n) + F.abs(d), F.lit(2).cast("decimal(1,0)") * F.abs(d))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**scale)))


def safe_ratio(num, den) -> Column:
    """Unrounded ``num / den`` in double; NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_even(value, scale: int = 0) -> Column:
    """A double rounded to ``scale`` places with halves to even (banker's rounding)."""
    return F.bround(_col(value).cast("double"), scale)
