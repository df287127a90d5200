"""Helpers to compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "players", "races", "purchases", "item_catalog",
    "flats", "adverts", "cities", "place_types", "advert_changes",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0.0)
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if v is None:
        return ("null", 0.0)
    return ("str", str(v))


def _key(row):
    return tuple((t, x if t != "num" else round(x, 6)) for t, x in row)


def _close(a, b, rel=1e-9):
    (ta, xa), (tb, xb) = a, b
    if ta != tb:
        return False
    if ta == "num":
        return math.isclose(xa, xb, rel_tol=rel, abs_tol=1e-12)
    return xa == xb


def assert_same_rows(spark_rows: list, spark_cols: list[str], duck_cols: list[str], duck_rows: list,
                     rel: float = 1e-9) -> None:
    """Order-insensitive comparison; numbers compared with a relative tolerance."""
    assert spark_cols == duck_cols, f"columns differ: {spark_cols} vs {duck_cols}"
    assert len(spark_rows) == len(duck_rows), f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for col, va, vb in zip(spark_cols, ra, rb):
            assert _close(va, vb, rel), f"{col}: {va} != {vb}\nspark row {ra}\nsql row   {rb}"
