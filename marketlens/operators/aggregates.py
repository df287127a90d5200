"""Grouped aggregates shared by the reports.

All of them aggregate before any join, so a hot key (one player holding a
tenth of the log, two items holding a quarter) is collapsed by the map-side
partial aggregate instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import round_ratio


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_rate(df: DataFrame, flag: str, by: Sequence = (), population: str = "population",
              flagged: str = "flagged", rate: str = "rate") -> DataFrame:
    """Population, flagged count and mean flag, overall or per group.

    The population counts every row; sum and mean skip NULL flags, so a NULL
    flag stays in the population but leaves the rate's denominator.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(population),
        F.sum(F.col(flag)).cast("long").alias(flagged),
        F.avg(F.col(flag).cast("double")).alias(rate),
    )


def condition_share(df: DataFrame, cond: Column, base: str, by: Sequence = (),
                    matched: str = "matched", share: str = "share", scale: int | None = None) -> DataFrame:
    """Rows meeting ``cond`` and their share of rows with a non-NULL ``base``.

    The share is exact when ``scale`` is given (rounded halves away from zero),
    else an unrounded double; NULL when no row has a ``base`` value.
    """
    agg = df.groupBy(*by).agg(
        F.count_if(cond).alias(matched),
        F.count(F.col(base)).alias("_known"),
    )
    ratio = round_ratio(matched, "_known", scale) if scale is not None else F.try_divide(
        F.col(matched).cast("double"), F.col("_known").cast("double"))
    return agg.withColumn(share, ratio).drop("_known")


def per_entity_totals(events: DataFrame, entity: str, value: str, by: Sequence = (),
                      events_col: str = "events", value_col: str = "value") -> DataFrame:
    """One row per (``by``, entity): event count and summed value."""
    return events.groupBy(*by, entity).agg(
        F.count(F.lit(1)).alias(events_col),
        F.sum(F.col(value)).alias(value_col),
    )


def per_entity_activity(per_entity: DataFrame, by: Sequence, entities: str = "entities",
                        events_col: str = "events", value_col: str = "value", scale: int = 2) -> DataFrame:
    """Active entities, events per entity and value per entity, from per-entity totals.

    ``per_entity`` has one row per entity (and group), so counting rows counts
    distinct entities without a distinct aggregate.
    """
    agg = per_entity.groupBy(*by).agg(
        F.count(F.lit(1)).alias(entities),
        F.sum(events_col).alias("_events"),
        F.sum(value_col).alias("_value"),
    )
    return agg.select(
        *by, entities,
        round_ratio("_events", entities, scale).alias(f"{events_col}_per_entity"),
        round_ratio("_value", entities, scale).alias(f"{value_col}_per_entity"),
    )


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of a one-row table (a global aggregate) added to every row.

    ``one_row`` must be a global aggregate, which always has exactly one row,
    so broadcasting it is safe at any scale.  It is joined on a constant key:
    each task probes a one-entry hash table, with no shuffle of ``df`` and no
    pairing of rows, and the row is computed alongside the main plan.
    """
    key = "_attach_key"
    small = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return df.withColumn(key, F.lit(0)).join(small, key, "inner").drop(key)


def item_penetration(events: DataFrame, item: str, entity: str) -> DataFrame:
    """Per item: events, distinct entities, and both as shares of the whole.

    The event share's denominator is all events, the reach's denominator all
    distinct entities (reach is not additive over items).  Distinct counts are
    taken from (item, entity) pairs aggregated once; both totals come from the
    same pairs, which Spark computes once and reuses.
    """
    pairs = events.groupBy(item, entity).agg(F.count(F.lit(1)).alias("_n"))
    per_item = pairs.groupBy(item).agg(F.sum("_n").alias("events"), F.count(F.lit(1)).alias("entities"))
    per_entity = pairs.groupBy(entity).agg(F.sum("_n").alias("_n"))
    totals = per_entity.agg(F.sum("_n").alias("_all_events"), F.count(F.lit(1)).alias("_all_entities"))
    return attach_row(per_item, totals).select(
        item, "events", "entities",
        F.try_divide(F.col("events").cast("double"), F.col("_all_events").cast("double")).alias("event_share"),
        F.try_divide(F.col("entities").cast("double"), F.col("_all_entities").cast("double")).alias("reach"),
    )


def catalog_coverage(catalog: DataFrame, stats: DataFrame, key: str, zero_fill: Sequence[str]) -> DataFrame:
    """Every catalogue row with its statistics; only ``zero_fill`` columns turn NULL into 0."""
    joined = catalog.join(stats, key, "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in zero_fill else F.col(c) for c in joined.columns]
    )


def conversion_funnel(entities: DataFrame, stages: Mapping[str, Column], by: Sequence,
                      sums: Mapping[str, str] | None = None) -> DataFrame:
    """Entities reaching each stage, per segment: one ``count_if`` per stage in a single pass.

    ``sums`` (output name -> column) adds totals over a segment's entities.
    """
    return entities.groupBy(*by).agg(
        *[F.count_if(cond).alias(name) for name, cond in stages.items()],
        *[F.sum(col).alias(name) for name, col in (sums or {}).items()],
    )


def share_of_total(grouped: DataFrame, measures: Mapping[str, str], scale: int | None = 2) -> DataFrame:
    """Each group's part of the grand total of each measure.

    ``measures`` maps an output name to a measure column.  The totals are one
    aggregate row attached to every group; the shares are exact when
    ``scale`` is set, and NULL when a total is zero.
    """
    totals = grouped.agg(*[F.sum(m).alias(f"_total_{m}") for m in set(measures.values())])
    out = attach_row(grouped, totals)
    for name, m in measures.items():
        ratio = (round_ratio(m, f"_total_{m}", scale) if scale is not None
                 else F.try_divide(F.col(m).cast("double"), F.col(f"_total_{m}").cast("double")))
        out = out.withColumn(name, ratio)
    return out.drop(*[f"_total_{m}" for m in set(measures.values())])


def group_mode(col: str) -> Column:
    """Most frequent non-NULL value of a group, the lowest value winning ties."""
    return F.mode(F.col(col), True)


def expand_counts(df: DataFrame, count_col: str, chunk: int = 1 << 20) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times (rows with a count below 1 vanish).

    The copies are made in chunks of at most ``chunk`` rows: first one row per
    chunk, spread over the tasks by a shuffle of those few rows, then each
    chunk exploded on its own.  So a row whose count is a third of the output
    is still expanded by many tasks, and no array longer than ``chunk`` exists.
    """
    n = F.col(count_col).cast("long")
    chunks = df.where(n >= 1).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long")))
    )
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))
    spread = chunks.repartition(*[F.col(c) for c in df.columns], F.col("_chunk"))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop("_chunk", "_copy")
