"""Estimated reports stay within their stated error of the exact answer.

Quantile estimates must be a value of the column whose rank range overlaps
the allowed rank window; distinct-count estimates must be within a relative
bound of the exact count.  Exact figures come from DuckDB over the same files.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from marketlens import jobs

TABLE_SETS = ["odd", "sf0.01"]
DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
    "THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END"
)


def _rank_range(values_sql: str, v) -> tuple[int, int]:
    lo, hi = duckdb.sql(
        f"SELECT count(*) FILTER (WHERE x < {v}) + 1, count(*) FILTER (WHERE x <= {v}) FROM ({values_sql})"
    ).fetchall()[0]
    return lo, hi


def _in_window(values_sql: str, v, p: float, eps: float) -> bool:
    n = duckdb.sql(f"SELECT count(*) FROM ({values_sql})").fetchall()[0][0]
    lo, hi = _rank_range(values_sql, v)
    w_lo, w_hi = math.ceil((p - eps) * n), math.ceil((p + eps) * n)
    return hi >= lo and lo <= w_hi and hi >= w_lo


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_listing_fences_within_rank_window(spark, data_dir, table_set):
    d = os.path.join(data_dir, table_set)
    row = jobs.approx_listing_fences(spark, d).collect()[0]
    flats = f"'{d}/flats.parquet'"
    checks = {
        "total_area_limit": ("total_area", 0.99),
        "rooms_limit": ("rooms", 0.99),
        "balcony_limit": ("balcony", 0.99),
        "ceiling_height_limit_h": ("ceiling_height", 0.99),
        "ceiling_height_limit_l": ("ceiling_height", 0.01),
    }
    for name, (col, p) in checks.items():
        values = f"SELECT {col} AS x FROM {flats} WHERE {col} IS NOT NULL"
        assert _in_window(values, row[name], p, 0.001), name


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_amount_deciles_within_rank_window_and_rising(spark, data_dir, table_set):
    d = os.path.join(data_dir, table_set)
    rows = sorted(jobs.approx_amount_quantiles(spark, d).collect(), key=lambda r: r["q"])
    assert [r["q"] for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    values = f"SELECT amount AS x FROM '{d}/purchases.parquet' WHERE amount > 0"
    for r in rows:
        assert _in_window(values, r["amount"], r["q"], 0.01), r
    amounts = [r["amount"] for r in rows]
    assert amounts == sorted(amounts)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_unit_price_median_within_rank_window(spark, data_dir, table_set):
    d = os.path.join(data_dir, table_set)
    trimmed = {r["id"] for r in jobs.trimmed_listings(spark, d).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE TABLE keep AS SELECT unnest({sorted(trimmed)}::BIGINT[]) AS id")
    per_city = con.execute(f"""
        SELECT c.city, a.last_price / f.total_area AS x
        FROM '{d}/flats.parquet' f JOIN keep USING (id) JOIN '{d}/adverts.parquet' a USING (id)
        JOIN '{d}/cities.parquet' c ON f.city_id = c.city_id
        WHERE a.last_price IS NOT NULL
    """).fetchall()
    groups: dict[str, list[float]] = {}
    for city, x in per_city:
        groups.setdefault(city, []).append(x)
    out = jobs.approx_unit_price_median_by_settlement(spark, d).collect()
    assert {r["city"] for r in out} == set(groups)
    for r in out:
        xs = sorted(v for v in groups[r["city"]] if v is not None)
        assert r["listings"] == len(groups[r["city"]])
        v = r["median_estimate"]
        n = len(xs)
        lo = sum(1 for x in xs if x < v) + 1
        hi = sum(1 for x in xs if x <= v)
        assert hi >= lo, "the estimate is a value of the column"
        assert lo <= math.ceil(0.51 * n) and hi >= math.ceil(0.49 * n), r


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_item_reach_within_relative_error(spark, data_dir, table_set):
    d = os.path.join(data_dir, table_set)
    exact = dict(
        ((code, (n, b)) for code, n, b in duckdb.sql(
            f"SELECT item_code, count(*), count(DISTINCT id) FROM '{d}/purchases.parquet' "
            "WHERE amount > 0 GROUP BY item_code"
        ).fetchall())
    )
    buyers_all = duckdb.sql(
        f"SELECT count(DISTINCT id) FROM '{d}/purchases.parquet' WHERE amount > 0"
    ).fetchall()[0][0]
    out = jobs.approx_item_reach(spark, d).collect()
    assert {r["item_code"] for r in out} == set(exact)
    for r in out:
        n, b = exact[r["item_code"]]
        assert r["purchases"] == n
        assert abs(r["buyers_estimate"] - b) <= 0.05 * b
        assert abs(r["reach_estimate"] - b / buyers_all) <= 0.10 * (b / buyers_all)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_daily_buyers_within_relative_error(spark, data_dir, table_set):
    d = os.path.join(data_dir, table_set)
    exact = {
        day: (n, b)
        for day, n, b in duckdb.sql(
            f"SELECT day, count(*), count(DISTINCT id) FROM (SELECT id, amount, {DAY} AS day "
            f"FROM '{d}/purchases.parquet') WHERE amount > 0 AND day IS NOT NULL GROUP BY day"
        ).fetchall()
    }
    out = jobs.approx_distinct_buyers_daily(spark, d).collect()
    assert {r["day"] for r in out} == set(exact)
    for r in out:
        n, b = exact[r["day"]]
        assert r["purchases"] == n
        assert abs(r["buyers_estimate"] - b) <= 0.05 * b
