"""Date expressions: parsing the purchase log's day text, months, removal days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A purchase day is accepted only in one of these two text shapes; the calendar has no year 0.
DAY_TEXT_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_day(text) -> Column:
    """The calendar day named by ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` text.

    The time of day is ignored.  Any other shape, an impossible day such as
    ``2024-02-30``, blank text or NULL gives NULL.
    """
    t = _col(text)
    return F.when(
        t.rlike(DAY_TEXT_PATTERN),
        F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
    )


def month_start(day) -> Column:
    """First day of the day's calendar month, as a date."""
    return F.trunc(_col(day), "month")


def removal_day(first_day, days) -> Column:
    """Publication day plus a day count rounded to whole days, halves to even."""
    return F.date_add(_col(first_day), F.bround(_col(days), 0).cast("int"))
