"""Period bands on their edges, fractions in the gaps included (values made up for the test)."""

from __future__ import annotations

from marketlens.functions import sales_period

CASES = [
    (None, None), (0.0, None), (0.5, None), (1.0, "до месяца"), (30.0, "до месяца"), (30.5, None),
    (31.0, "от 1 до 3 месяцев"), (90.0, "от 1 до 3 месяцев"), (90.5, None), (91.0, "от 3 до 6 месяцев"),
    (180.0, "от 3 до 6 месяцев"), (180.4, "от 6 месяцев и более"), (181.0, "от 6 месяцев и более"),
    (5000.0, "от 6 месяцев и более"), (-3.0, None),
]


def test_period_bands_on_their_edges(spark):
    df = spark.createDataFrame([(d,) for d, _ in CASES], "d double")
    got = [r[0] for r in df.select(sales_period("d")).collect()]
    assert got == [label for _, label in CASES]
