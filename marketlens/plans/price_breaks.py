"""The months in which a settlement's price level shifted for good.

Each settlement's months are cut into runs with one price level each, so that
the levels fit the monthly medians closely with few runs.  Listings are reduced
to one median per settlement and month in Spark; what is cut afterwards is one
short series per settlement, at most as long as the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import month_start
from marketlens.operators.quantiles import exact_percentiles


def cut_into_runs(level: np.ndarray, weight: np.ndarray, run_cost: float) -> list[int]:
    """Where each run begins, for the cheapest cut: weighted squares around each run's mean, plus ``run_cost`` a run.

    Ties go to fewer runs, then to earlier cuts.
    """
    n = len(level)
    centred = level - level.mean()
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (weight, weight * centred, weight * centred**2)]
    # Best way to cut what follows each month: (cost, runs, where the runs begin).
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])] * (n + 1)
    for start in range(n - 1, -1, -1):
        w, wy, wyy = (s[start + 1:] - s[start] for s in sums)
        spread = np.maximum(wyy - wy**2 / w, 0.0)
        ways = [(spread[end - start - 1] + run_cost + best[end][0], 1 + best[end][1], [start, *best[end][2]]) for end in range(start + 1, n + 1)]
        cheapest = min(way[0] for way in ways)
        best[start] = min((w for w in ways if w[0] <= cheapest + 1e-9), key=lambda way: way[1:])
    return best[0][2]


def _breaks(months: pd.DataFrame, run_cost: float) -> pd.DataFrame:
    """All runs of one settlement but the first."""
    months = months.sort_values("month", ignore_index=True)
    level, weight = months["y"].to_numpy(), months["n"].to_numpy(float)
    starts = cut_into_runs(level, weight, run_cost)
    levels = np.exp(np.add.reduceat(level * weight, starts) / np.add.reduceat(weight, starts))
    return months.loc[starts[1:], ["city_id", "month"]].assign(price_before=levels[:-1], price_after=levels[1:])


def monthly_unit_prices(adverts: DataFrame, relistings: DataFrame, flats: DataFrame, cities: DataFrame, least: int = 5) -> DataFrame:
    """(city_id, month, n, y): publications with a price, and the log of their median price per square metre."""
    places = flats.where("total_area > 0").join(cities.select("city_id"), "city_id", "left_semi").select("id", "city_id", "total_area")
    listed = adverts.union(relistings.select(*adverts.columns)).where("last_price > 0").join(places, "id")
    priced = listed.select("city_id", month_start("first_day_exposition").alias("month"), (F.col("last_price") / F.col("total_area")).alias("unit"))
    counts = priced.groupBy("city_id", "month").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    medians = exact_percentiles(priced, "unit", {"median": 0.5}, by=["city_id", "month"], kind="cont")
    return counts.join(medians, ["city_id", "month"]).select("city_id", "month", "n", F.log("median").alias("y"))


def price_level_breaks(adverts: DataFrame, relistings: DataFrame, flats: DataFrame, cities: DataFrame,
                       least: int = 5, run_cost: float = 3.0) -> DataFrame:
    """One row per settlement and month in which a new price level begins, with the levels before and after.

    Months with fewer than ``least`` priced publications are left out; a higher ``run_cost`` finds fewer breaks.
    """
    months = monthly_unit_prices(adverts, relistings, flats, cities, least)
    found = months.groupBy("city_id").applyInPandas(
        lambda m: _breaks(m, run_cost), "city_id long, month date, price_before double, price_after double")
    return found.join(cities, "city_id").select("city_id", "city", "month", "price_before", "price_after")
