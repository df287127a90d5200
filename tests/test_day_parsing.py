"""The purchase-day rule against a plain-Python statement of it, on generated date text.

The texts are made up for the test: valid days, impossible days, other
shapes, blanks and stray characters.
"""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.functions import valid_day

SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")


def _day(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return datetime.date.fromisoformat(text[:10])
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
day_like = st.builds(
    lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}" + t,
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", " 00:00:00", " 23:59:59", " 99:99:99", "T10:00:00", " 1:2:3", " ", "  12:00:00"]),
)
texts = st.one_of(st.none(), day_like, st.text(max_size=20), st.builds(lambda a, b: f"{a}-{b}", digits, digits))


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_valid_day_matches_the_rule(spark, rows):
    df = spark.createDataFrame([(t,) for t in rows], "date string")
    got = [r[0] for r in df.select(valid_day("date")).collect()]
    assert got == [_day(t) for t in rows]


def test_fixed_cases(spark):
    cases = ["2024-02-29", "2023-02-29", "2024-13-01", "2024-01-01 10:00:00", "2024-01-01T10:00:00",
             " 2024-01-01", "2024-1-01", "", None, "0001-01-01", "9999-12-31 23:59:59"]
    df = spark.createDataFrame([(t,) for t in cases], "date string")
    got = [r[0] for r in df.select(valid_day("date")).collect()]
    assert got == [_day(t) for t in cases]
    assert got[0] == datetime.date(2024, 2, 29) and got[1] is None


def test_only_the_exact_text_names_a_day(spark):
    rows = [("2024-01-01\n",), ("0000-01-01",), ("2024-01-01",)]
    days = [r[0] for r in spark.createDataFrame(rows, "t string").select(valid_day("t")).collect()]
    assert days == [None, None, datetime.date(2024, 1, 1)]
