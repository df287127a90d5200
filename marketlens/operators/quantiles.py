"""Exact percentiles that stay distributed.

Spark's exact ``percentile`` aggregate keeps a map of every distinct value of a
group in one buffer and merges a global percentile in one task.  That suits
small domains (room counts, day counts) but not values whose distinct count
grows with the data (prices per square metre, areas, amounts over a whole
log).  ``exact_percentiles`` never gathers a group, whatever its size:

1. rows are counted per (group, value), so a group or value that holds a third
   of the rows is collapsed by each task before anything is shuffled;
2. the counts are range-sorted by group and value, which spreads a large group
   over many sort partitions, and checkpointed, because the sampled ranges are
   not repeatable;
3. the counts summed per (group, sort partition), a small table, tell which
   partition holds each wanted rank and where that partition starts;
4. a running sum inside just those partitions finds the value at the rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.storage import reliable_checkpoint


def exact_percentiles(
    df: DataFrame,
    value: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    kind: str = "disc",
    keep_bounds: bool = False,
) -> DataFrame:
    """One row per group of ``by`` with one column per entry of ``levels``.

    ``kind="disc"``: the value at 1-based rank ``ceil(p * n)`` of the ``n``
    non-NULL values in ascending order (at least rank 1).

    ``kind="cont"``: linear interpolation at 0-based position ``p * (n - 1)``:
    ``lo + (hi - lo) * frac`` in double.  With ``keep_bounds`` the two
    neighbours and the fraction are returned as ``<name>_lo``, ``<name>_hi``
    and ``<name>_frac``, the neighbours in the value's own type, for exact
    decimal arithmetic.

    Groups without a non-NULL value are absent; NULL group keys form groups.
    """
    if kind not in ("disc", "cont"):
        raise ValueError("kind must be 'disc' or 'cont'")
    by = list(by)
    counts = (
        df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
        .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    ordered = reliable_checkpoint(counts.orderBy(*by, "_v").withColumn("_part", F.spark_partition_id()))

    # A group's rows per sort partition: about one row per group and one per partition.
    sizes = ordered.groupBy(*by, "_part").agg(F.sum("_c").alias("_size"))
    group = Window.partitionBy(*by)
    placed = sizes.select(
        *by, "_part",
        F.sum("_size").over(group).alias("_n"),
        F.sum("_size").over(group.orderBy("_part")).alias("_end"),
        (F.sum("_size").over(group.orderBy("_part")) - F.col("_size")).alias("_start"),
    )
    wanted = F.filter(
        F.array(*[_rank(i, p, kind) for i, p in enumerate(levels.values())]),
        lambda r: (r["last"] > F.col("_start")) & (r["first"] <= F.col("_end")),
    )
    holding = placed.select(*by, "_part", "_start", wanted.alias("_ranks")).where(F.size("_ranks") > 0)

    inside = Window.partitionBy(*by, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = _join_groups(ordered, holding, [*by, "_part"]).withColumn("_to", F.col("_start") + F.sum("_c").over(inside))
    above = F.col("_to") - F.col("_c")
    hits = ranked.select(
        *by, "_v", "_to", above.alias("_above"),
        F.explode(F.filter("_ranks", lambda r: (r["last"] > above) & (r["first"] <= F.col("_to")))).alias("_r"),
    )

    def at(level: int, rank: str) -> Column:
        covers = (F.col(f"_r.{rank}") > F.col("_above")) & (F.col(f"_r.{rank}") <= F.col("_to"))
        return F.max(F.when((F.col("_r.level") == level) & covers, F.col("_v")))

    picked = hits.groupBy(*by).agg(*[
        column
        for i, name in enumerate(levels)
        for column in (
            at(i, "first").alias(f"{name}_lo"),
            at(i, "last").alias(f"{name}_hi"),
            F.max(F.when(F.col("_r.level") == i, F.col("_r.frac"))).alias(f"{name}_frac"),
        )
    ])
    columns = []
    for name in levels:
        lo, hi, frac = F.col(f"{name}_lo"), F.col(f"{name}_hi"), F.col(f"{name}_frac")
        if kind == "disc":
            columns.append(lo.alias(name))
            continue
        low, high = lo.cast("double"), hi.cast("double")
        columns.append(F.when(frac == 0, low).otherwise(low + (high - low) * frac).alias(name))
        if keep_bounds:
            columns += [lo, hi, frac]
    return picked.select(*by, *columns)


def _rank(level: int, p: float, kind: str) -> Column:
    """The 1-based ranks a level lies between, and how far it is from the first to the last.

    In exact decimal arithmetic: 0.99 * n must not step over an integer through binary rounding.
    """
    n, exact_p = F.col("_n"), F.lit(Decimal(repr(float(p))))
    if kind == "disc":
        first = last = F.greatest(F.ceil(exact_p * n), F.lit(1)).cast("long")
        frac = F.lit(0.0)
    else:
        position = exact_p * (n - 1)
        first, last = F.floor(position).cast("long") + 1, F.ceil(position).cast("long") + 1
        frac = (position - F.floor(position)).cast("double")
    return F.struct(F.lit(level).alias("level"), first.alias("first"), last.alias("last"), frac.alias("frac"))


def _join_groups(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Inner join on the group columns where NULL matches NULL (a NULL key is a group too)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by])
    same = reduce(Column.__and__, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in by])
    return left.join(r, same, "inner").drop(*[f"_r_{c}" for c in by])


def percentile_fences(df: DataFrame, fences: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Exact discrete percentiles of several columns, as exactly one row.

    ``fences`` maps an output name to ``(column, p)``.  The columns are stacked
    into (column, value) pairs so that one ``exact_percentiles`` run serves all
    of them; each fence is cast back to its column's type (the stacked values
    are doubles, so the columns must be integer or double).  A column without a
    non-NULL value gives a NULL fence.
    """
    columns = sorted({c for c, _ in fences.values()})
    types = dict(df.dtypes)
    levels = sorted({float(p) for _, p in fences.values()})
    level_name = {p: f"_p{j}" for j, p in enumerate(levels)}
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_x")) for c in columns])
        ).alias("_s")
    ).select("_s._col", "_s._x")
    res = exact_percentiles(stacked, "_x", {level_name[p]: p for p in levels}, by=["_col"], kind="disc")
    # ``res`` has one row per stacked column; a global aggregate always yields one row.
    return res.agg(*[
        F.max(F.when(F.col("_col") == c, F.col(level_name[float(p)]))).cast(types[c]).alias(name)
        for name, (c, p) in fences.items()
    ])
