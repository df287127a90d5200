"""A growing table of streamed batches that stays cheap to add to and to read.

Batch ``n`` (counted from 1) writes one folder.  It holds the batch itself and,
folded into it, as many batches before it as ``n`` can be halved into: 1 holds
1, 2 holds 1 and 2, 3 holds 3, 4 holds 1 to 4.  So everything up to a batch
lies in a handful of folders (a thousand batches in at most ten), and a row is
rewritten about as often.  What a batch writes depends only on folders of
smaller numbers: run again after a failure, it writes the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def folders_up_to(number: int) -> Iterator[int]:
    """The folders that together hold batches 1 to ``number``, newest first."""
    while number > 0:
        yield number
        number &= number - 1


class FoldedBatches:
    """Batches under ``root``; ``fold`` merges rows of several batches into rows of the same kind."""

    def __init__(self, root: str, fold: Callable[[DataFrame], DataFrame]):
        self.root = root.rstrip("/")
        self.fold = fold

    def write(self, rows: DataFrame, number: int) -> None:
        """Add batch ``number``, or write it again."""
        held = [n for n in folders_up_to(number - 1) if n > number & (number - 1)]
        if held:  # otherwise the caller's rows are folded already
            rows = self.fold(rows.unionByName(self._read(rows.sparkSession, held, rows.schema)))
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={number}")

    def read(self, spark: SparkSession, number: int, schema: StructType) -> DataFrame:
        """Everything up to batch ``number``, folded; empty for 0."""
        folders = list(folders_up_to(number))
        if not folders:
            return spark.createDataFrame([], schema)
        held = self._read(spark, folders, schema)
        return self.fold(held) if len(folders) > 1 else held

    def _read(self, spark: SparkSession, folders: list[int], schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(*(f"{self.root}/batch={n}" for n in folders))


def adding_up(*sums: str) -> Callable[[DataFrame], DataFrame]:
    """A fold that adds up the columns ``sums`` of rows that are equal in all others; without any, rows stay as they are."""

    def fold(rows: DataFrame) -> DataFrame:
        if not sums:
            return rows
        types = dict(rows.dtypes)
        added = rows.groupBy(*(c for c in rows.columns if c not in sums)).agg(*(F.sum(c).cast(types[c]).alias(c) for c in sums))
        return added.select(*rows.columns)

    return fold
