"""Per-entity event timing: gaps between events and cadence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_gaps(events: DataFrame, entity: str, day: str, tiebreak: Sequence[str] = (),
               gap_col: str = "gap_days") -> DataFrame:
    """Calendar days since the entity's previous event (NULL for its first).

    Events of one entity on one day: one carries the gap to the previous day,
    the others 0.  The window is partitioned by entity; one entity's events are
    sorted in one task, which is the unit the gap is defined over.
    """
    w = Window.partitionBy(entity).orderBy(F.col(day), *[F.col(c) for c in tiebreak])
    return events.withColumn(gap_col, F.datediff(F.col(day), F.lag(F.col(day)).over(w)))


def entity_cadence(events: DataFrame, entity: str, day: str, min_events: int,
                   count_col: str = "events", mean_gap_col: str = "mean_gap_days") -> DataFrame:
    """Per entity with at least ``min_events`` events: count, first and last day, mean gap.

    The gaps between consecutive events telescope, so their mean is
    ``(last - first) / (n - 1)``: an aggregate, with no sort and no window.
    """
    agg = events.groupBy(entity).agg(
        F.count(F.lit(1)).alias(count_col),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    return agg.where(F.col(count_col) >= min_events).withColumn(
        mean_gap_col,
        F.try_divide(F.datediff("last_day", "first_day").cast("double"), (F.col(count_col) - 1).cast("double")),
    )
