"""A join of rows with a table of one row per key, when one key may hold a third of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str, how: str = "inner",
                replicas: int = 32) -> DataFrame:
    """``rows`` joined to ``per_key`` on ``key``, each key's rows dealt over ``replicas`` tasks.

    ``per_key`` is repeated once per replica; it should be much smaller than
    ``rows``.  ``spread_by`` names a column of ``rows`` with many values.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(replicas)).cast("int"))
    copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


#: A key is dealt over several tasks once it has more than this fraction of all rows; so at most as many keys are.
_MOST_SHARES = 10_000


def join_hot(rows: DataFrame, per_key: DataFrame, on: list[str], uses: str, spread_by: str) -> DataFrame:
    """``rows`` joined to ``per_key``, one row per key, where ``uses`` says how many of the rows have it.

    A key with over 1/10,000 of the rows is dealt over as many tasks as it has
    such shares.  There can be at most 10,000 such keys and 20,000 shares,
    whatever the data, so their list is broadcast; ``per_key`` is read twice.
    ``spread_by`` names a column of ``rows`` with many values.
    """
    total = per_key.agg(F.sum(uses)).first()[0] or 0
    shares = F.ceil(F.col(uses) * F.lit(_MOST_SHARES) / F.lit(max(total, 1)))
    shares = F.least(shares, F.col(uses)).cast("int")
    hot = per_key.select(*on, shares.alias("_shares")).where("_shares > 1")
    dealt = rows.join(F.broadcast(hot), on, "left").withColumn(
        "_share", F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("_shares")), F.lit(0)).cast("int")).drop("_shares")
    copies = per_key.withColumn("_share", F.explode(F.sequence(F.lit(0), F.greatest(shares, F.lit(1)) - 1)))
    return dealt.join(copies, [*on, "_share"]).drop("_share")
