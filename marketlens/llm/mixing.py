"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of the words by its weight, and so each of its
documents an expected number of copies, mostly fractional.  Rounding each
document alone would miss the target; here two fractional documents at a time
transfer mass, in a random direction, until one of them is whole.  The transfer
is measured in words, so the source's expected words stay exact at every step,
and the probability of each document's extra copy stays what it was.

Documents are rounded in groups; each leaves at most one fractional document,
and the leftovers of up to ``FAN_IN`` groups meet in the next level of a
reduction tree, until one per source is left and rounded by chance.  All random
numbers come from the document ids and the seed, so a rerun agrees.

Nulls and odd input: a null text has no words; null is a source of its own and
comes last; documents without words take part with size 0 and are taken once;
an empty table gives an empty result.  Repeated ids are rounded separately.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.files import commit_table
from marketlens.llm.joins import join_spread

#: Documents per group of the first level, and groups that meet in one of the next.
GROUP_ROWS = 1000
FAN_IN = 64
#: A probability this close to 0 or 1 is whole; sums of doubles end there.
_WHOLE = 1e-12

_STATE = "source_key string, bucket long, doc_id long, size long, chance double, luck double"


def word_count(text: str = "text"):
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``sources`` (source_key, source_size) with ``target``: words by weight, at most ``most`` x size.

    Weights repeat along the sources in key order.  What a capped source can't
    take is shared among the others, again by weight, until none is above its
    cap; each pass reads two sums from Spark.
    """
    # One row per source: a small table in one task, whatever the number of documents.
    number = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    rate, before = 0.0, -1
    while True:
        free = F.col("_cap") > F.col("_weight") * F.lit(rate)
        left, weight_left, capped = weighed.agg(
            F.lit(total) - F.coalesce(F.sum(F.when(~free, F.col("_cap"))), F.lit(0.0)),
            F.sum(F.when(free, F.col("_weight"))), F.count(F.when(~free, 1))).first()
        if capped == before or not weight_left:
            break
        rate, before = left / weight_left, capped
    return weighed.withColumn("target", F.least("_cap", F.col("_weight") * F.lit(rate))).drop("_weight", "_cap")


def pivot_round(docs: Iterable[list]) -> Iterator[list]:
    """Round ``[size, chance, luck, ...]`` rows pairwise; yields all of them, at most one with a chance left.

    Of a pair with sizes a, b the chances move to (p + d / a, q - d / b) or
    (p - e / a, q + e / b), d and e as large as both allow; odds of e : d keep
    each expectation.  A document's ``luck`` is used once.
    """
    held = None
    for row in docs:
        if held is None or _whole(row):
            pair, held = [row] if held is None else [row, held], None
        else:
            (a, p, luck), (b, q, fresh) = held[:3], row[:3]
            up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
            move = up if luck * (up + down) < down else -down
            held[1:3], row[1:3] = (p + move / a, fresh), (q - move / b, fresh)
            pair, held = [held, row], None
        for x in pair:
            if _whole(x):
                x[1] = float(round(x[1]))
                yield x
            else:
                held = x
    if held is not None:
        yield held


def _whole(row: list) -> bool:
    return not _WHOLE < row[1] < 1 - _WHOLE


def _round_groups(state: DataFrame) -> DataFrame:
    """One level of the tree: every (source, bucket) group rounded, large documents first, so that a small one is left over."""

    def rounded(batches):
        def rows():
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        out = []
        for (source, bucket), group in groupby(rows(), key=lambda r: r[:2]):
            for size, chance, luck, doc_id in pivot_round([size, chance, luck, doc_id] for _, _, doc_id, size, chance, luck in group):
                out.append((source, bucket, doc_id, size, chance, luck))
                if len(out) == 20_000:
                    yield _batch(out)
                    out = []
        if out:
            yield _batch(out)

    keys = ["source_key", "bucket"]
    ordered = state.repartition(*keys).sortWithinPartitions(*keys, F.desc("size"), "doc_id")
    return ordered.select("source_key", "bucket", "doc_id", "size", "chance", "luck").mapInArrow(rounded, _STATE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()
    names = ["source_key", "bucket", "doc_id", "size", "chance", "luck"]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)


def mix_sources(docs: DataFrame, folder: str, weights: Sequence[float] = (1, 2, 3), most: float = 3.0,
                seed: int = 0) -> DataFrame:
    """Copies of every document of ``docs`` (doc_id, source, text) so that sources meet their targets.

    Returns doc_id, size, source_size, target, taken (copies x size) and copies.
    A source's taken words differ from its target by less than one document.
    ``folder`` takes the levels of the tree: ids and numbers, no texts.
    """
    # Sorts as the sources do, null last.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))
    sized = commit_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("source_key"), word_count().alias("size")),
        f"{folder}/sizes")
    sources = sized.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
    sources = commit_table(source_targets(commit_table(sources, f"{folder}/sources"), weights, most), f"{folder}/targets")
    groups = sources.agg(F.max("groups")).first()[0] or 1

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))
    luck = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) * F.lit(2.0 ** -53)
    state = join_spread(sized, sources, "source_key", spread_by="doc_id").select(
        "source_key", F.pmod(F.xxhash64("doc_id"), "groups").alias("bucket"), "doc_id", "size",
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("chance"), luck.alias("luck"))
    left = (F.col("chance") > 0) & (F.col("chance") < 1)
    level, decided = 0, []
    while True:
        state = commit_table(_round_groups(state), f"{folder}/level={level}")
        if groups == 1:
            break
        decided.append(state.where(~left))
        state = state.where(left).withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        groups, level = -(-groups // FAN_IN), level + 1
    last = F.when(left, (F.col("luck") < F.col("chance")).cast("double")).otherwise(F.col("chance"))
    decided.append(state.withColumn("chance", last))
    copies = F.when(F.col("size") > 0, F.floor(rate) + F.col("chance").cast("long")).otherwise(F.lit(1))
    return join_spread(reduce(DataFrame.unionByName, decided), sources, "source_key", spread_by="doc_id").select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs`` with each row repeated by its copies in ``mixed``; rows that share an id share its copies."""
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    held = docs.select("doc_id", F.struct("*").alias("doc"))
    joined = held.join(copies, held["doc_id"].eqNullSafe(copies["doc_id"]))
    return joined.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
