"""Referential audit: rows whose reference to another table points nowhere.

Each reference is checked by counting the referring column per value first
(so a value held by a third of the rows becomes one row), then left-joining
those counts to the distinct keys of the referenced column.  Both sides of the
join are one row per value; the planner broadcasts the key side only when its
measured size is under the session's threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (check name, referring table, referring column, referenced table, referenced column)
REFERENCES = [
    ("purchases.id→players.id", "purchases", "id", "players", "id"),
    ("purchases.item_code→item_catalog.item_code", "purchases", "item_code", "item_catalog", "item_code"),
    ("players.race_id→races.race_id", "players", "race_id", "races", "race_id"),
    ("flats.city_id→cities.city_id", "flats", "city_id", "cities", "city_id"),
    ("flats.type_id→place_types.type_id", "flats", "type_id", "place_types", "type_id"),
    ("adverts.id→flats.id", "adverts", "id", "flats", "id"),
    ("flats.id→adverts.id", "flats", "id", "adverts", "id"),
    ("advert_changes.id→adverts.id", "advert_changes", "id", "adverts", "id"),
]


def orphan_counts(name: str, referring: DataFrame, column: str, referenced: DataFrame, key: str) -> DataFrame:
    """One row: non-NULL references checked, orphan rows and distinct orphan values."""
    counts = referring.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = referenced.where(F.col(key).isNotNull()).select(F.col(key).alias("_v")).distinct().withColumn(
        "_found", F.lit(True)
    )
    joined = counts.join(keys, "_v", "left")
    missing = F.col("_found").isNull()
    return joined.agg(
        F.lit(name).alias("check"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
        F.count_if(missing).cast("bigint").alias("orphan_values"),
    )


def referential_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per reference in ``REFERENCES``; ``tables`` maps table names to DataFrames."""
    parts = [
        orphan_counts(name, tables[src], col, tables[dst], key) for name, src, col, dst, key in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)
