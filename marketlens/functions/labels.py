"""Label expressions and the label texts used by the reports.

The reports label their segments in Russian, as the analysts who use them do.
Every label set can be overridden by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payer flag value -> label: 0 non-paying player, 1 paying player.
PAYER_LABELS = {0: "неплатящий игрок", 1: "платящий игрок"}

# Purchase-frequency tier -> label: 1 high, 2 moderate, 3 low frequency.
TIER_LABELS = {1: "высокая частота", 2: "умеренная частота", 3: "низкая частота"}

# The metro (Saint Petersburg) and the label for everything around it (Leningrad Oblast).
METRO = "Санкт-Петербург"
OBLAST = "Ленинградская область"

# The settlement kind "town".
TOWN = "город"

# Days on market -> period label: up to a month, 1-3 months, 3-6 months (closed ranges), and above 180 days.
PERIOD_BANDS = (
    (1, 30, "до месяца"),
    (31, 90, "от 1 до 3 месяцев"),
    (91, 180, "от 3 до 6 месяцев"),
    (180, None, "от 6 месяцев и более"),
)

# Fallback period label for a settlement whose mean lies in no band: "on sale".
ON_SALE = "в продаже"

# Seasonality side tags: sellers (postings) and buyers (removals).
SELLERS_TAG = "продавцы"
BUYERS_TAG = "покупатели"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_values(col, mapping: Mapping, default=None) -> Column:
    """Map values to labels with ``=``; unmatched values and NULL get ``default``."""
    c = _col(col)
    expr = None
    for key, label in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(label)) if expr is None else expr.when(c == F.lit(key), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def range_bucket(col, ranges: Sequence[tuple], default=None) -> Column:
    """Label a number by ranges ``(lo, hi, label)``: closed ``[lo, hi]``, or strictly above ``lo`` when ``hi`` is None.

    Values in no range (gaps between ranges, NULL) get ``default``.  The first
    matching range wins.
    """
    c = _col(col)
    expr = None
    for lo, hi, label in ranges:
        cond = c > F.lit(lo) if hi is None else c.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def sales_period(days, default=None) -> Column:
    """The period band of a days-on-market value (see ``PERIOD_BANDS``)."""
    return range_bucket(days, PERIOD_BANDS, default)


def region_label(city, metro: str = METRO, other: str = OBLAST) -> Column:
    """``metro`` when the settlement name is exactly ``metro``, else ``other`` (NULL city too)."""
    return F.when(_col(city) == F.lit(metro), F.lit(metro)).otherwise(F.lit(other))
