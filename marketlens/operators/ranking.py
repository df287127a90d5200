"""Global ranks and equal-count tiers without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
rows are range-partitioned and sorted by Spark's distributed sort instead; the
sort's sampled ranges split even a heavily repeated metric value across tasks
because the order key includes the entity id.  Each row's position inside its
partition comes from ``monotonically_increasing_id`` and each partition's start
from a running sum over the partition sizes (one row per partition).

The sorted rows are checkpointed to the shared checkpoint folder first: the
range sampling is not repeatable, and the ids must come from one evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.aggregates import attach_row
from marketlens.sources.storage import reliable_checkpoint

_POSITION_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``rank_col`` following ``order``; ties must be broken by ``order``."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition of the sort: a bounded table, fine in one task and to broadcast.
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(starts), "_part", "inner")
        .withColumn(rank_col, F.col("_start") + pos + 1)
        .drop("_mid", "_part", "_start")
    )


def tier_of_rank(rank, total, tiers: int) -> Column:
    """Tier 1..``tiers`` of a 1-based rank among ``total`` rows, sizes differing by at most 1.

    Earlier tiers take the extra rows.  With fewer rows than tiers, each row is
    its own tier.
    """
    i = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / F.lit(tiers)).cast("long")
    r = (n - q * F.lit(tiers)).cast("long")
    head = r * (q + 1)
    return (
        F.when(i <= head, F.floor((i - 1) / (q + 1)) + 1)
        .otherwise(F.floor(F.try_divide(i - 1 - r, q)) + 1)
        .cast("int")
    )


def equal_count_tiers(
    df: DataFrame, order: Sequence[Column], tiers: int, tier_col: str = "tier"
) -> DataFrame:
    """Cut ``df`` in ``order`` into ``tiers`` consecutive tiers of near-equal size (like NTILE)."""
    ranked = global_rank(df, order, "_rank")
    total = ranked.agg(F.count(F.lit(1)).alias("_total"))
    return (
        attach_row(ranked, total)
        .withColumn(tier_col, tier_of_rank("_rank", "_total", tiers))
        .drop("_rank", "_total")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group in ``order`` (``row_number``; ties broken by ``order``).

    Meant for aggregated input; Spark plans the ``rank <= n`` filter as a
    per-group limit before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def running_max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """``df`` with ``out``: the greatest ``value`` over all rows of strictly smaller ``order``.

    ``df`` must hold one row per distinct ``order`` value (aggregate first).
    The rows are range-sorted as in ``global_rank``; each sort partition takes
    a running maximum of its own rows, and adds the maximum of all earlier
    partitions (one row per partition).  NULL for the first row, and NULL
    values are skipped.
    """
    ordered = reliable_checkpoint(df.orderBy(order).withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
    inside = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    within = ordered.withColumn("_within", F.max(value).over(inside))
    # One row per partition of the sort: a bounded table.
    earlier = ordered.groupBy("_part").agg(F.max(value).alias("_pmax")).select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    return (
        within.join(F.broadcast(earlier), "_part", "inner")
        .withColumn(out, F.greatest("_before", "_within"))
        .drop("_mid", "_part", "_within", "_before")
    )
