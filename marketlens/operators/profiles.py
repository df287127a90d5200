"""Profiles of a measure per group: summary statistics, unit prices, month-of-year seasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_even, round_ratio, safe_ratio
from marketlens.operators.aggregates import attach_row
from marketlens.operators.quantiles import exact_percentiles


def numeric_profile(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group (one row without groups): rows, non-NULL values, sum, max, min, exact mean and median, sample deviation.

    ``rows`` counts every row, ``known`` the non-NULL values.  The mean is the
    exact quotient of the sum (decimal sums stay decimal); the median is the
    interpolated middle found by distributed rank selection, never by gathering
    a group in one task; the deviation is taken over doubles.
    """
    by = list(by)
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(col).alias("known"),
        F.sum(col).alias("sum"),
        F.max(col).alias("max"),
        F.min(col).alias("min"),
        F.stddev_samp(F.col(col).cast("double")).alias("stddev"),
    )
    med = exact_percentiles(df, col, {"_med": 0.5}, by=by, kind="cont", keep_bounds=True)
    middle = F.when(F.col("_med_frac") == 0, F.col("_med_lo")).otherwise(
        (F.col("_med_lo") + F.col("_med_hi")) / F.lit(2)
    )
    if by:
        medians = med.select(*by, middle.alias("median"))
        joined = stats.join(
            medians.select(*[F.col(c).alias(f"_m_{c}") for c in by], "median"),
            _null_safe_on(stats, by),
            "left",
        ).drop(*[f"_m_{c}" for c in by])
    else:
        # A global aggregate always has one row, also without any value.
        joined = attach_row(stats, med.agg(F.max(middle).alias("median")))
    return joined.select(
        *by, "rows", "known", "sum", "max", "min",
        safe_ratio("sum", "known").alias("mean"), "median", "stddev",
    )


def _null_safe_on(stats: DataFrame, by: Sequence[str]) -> Column:
    cond = None
    for c in by:
        eq = stats[c].eqNullSafe(F.col(f"_m_{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def unit_price_profile(df: DataFrame, price: str, size: str, by: Sequence, medians: Sequence[str] = (),
                       scale: int | None = 0) -> DataFrame:
    """Per segment: rows, mean of row-level ``price / size``, mean ``size``, and exact medians of ``medians``.

    The unit price is a mean of per-row ratios, not a ratio of sums; a row
    without a price or size adds nothing to it.  Means are rounded to
    ``scale`` places, halves to even (``None`` keeps them unrounded).  The
    medians use Spark's exact ``median``, which keeps one count per distinct
    value: meant for small domains such as room counts and storeys.
    """
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.try_divide(F.col(price), F.col(size))).alias("_unit"),
        F.avg(size).alias("_size"),
        *[F.median(m).alias(f"median_{m}") for m in medians],
    )
    keep = (lambda c: round_even(c, scale)) if scale is not None else F.col
    return agg.select(
        *by, "listings",
        keep("_unit").alias("avg_cost_per_square_meter"),
        keep("_size").alias(f"avg_{size}"),
        *[f"median_{m}" for m in medians],
    )


def seasonal_profile(df: DataFrame, day: str | Column, metrics: Mapping[str, Column] | None = None,
                     offset_days: str | Column | None = None, count: Column | None = None, count_col: str = "count_advert",
                     share_col: str = "share_advert", rank_col: str = "rank_month") -> DataFrame:
    """Month-of-year profile of ``day`` (plus ``offset_days``, rounded whole, halves to even, if given).

    One row per month 1 to 12 that has rows: ``number_month``, the row count,
    its exact share of all rows (2 places), each metric in ``metrics``
    (output name -> aggregate Column) and the month's rank by count (ties to
    the earlier month).  ``count`` replaces the row count where ``df`` is
    aggregated already.  The result has at most 12 rows, so the share total
    and the rank are windows over that small table.
    """
    d = F.col(day) if isinstance(day, str) else day
    if offset_days is not None:
        off = F.col(offset_days) if isinstance(offset_days, str) else offset_days
        d = F.date_add(d, F.bround(off, 0).cast("int"))
    metrics = dict(metrics or {})
    per_month = df.groupBy(F.month(d).cast("int").alias("number_month")).agg(
        (F.count(F.lit(1)) if count is None else count).alias(count_col), *[agg.alias(name) for name, agg in metrics.items()]
    )
    every = Window.partitionBy()
    return per_month.select(
        "number_month", count_col,
        round_ratio(F.col(count_col), F.sum(count_col).over(every), 2).alias(share_col),
        *metrics,
        F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col("number_month").asc()))
        .cast("int").alias(rank_col),
    )
