"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Pieces and gaps are sorted by size and matched in bulk rounds, largest pieces
first: all pieces of one length look up their successor, the smallest gap that
takes them; the first of them by rank get it, the rest go on to the next
successor, and gaps are updated before the next length.  This is what best-fit
decreasing does one piece at a time.

Sizes are whole numbers up to the capacity, so a round works on runs of equal
pieces and runs of equal gaps, never on single ones: its state depends on the
capacity, not on the number of documents.  Spark does what grows with them:
encoding, counting the runs, ranking the pieces and placing each by its rank.

Nulls and odd input: a null text is an empty document (only the end id); null
and repeated ids are packed like others; an empty table packs nothing; other
columns are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.files import commit_table
from marketlens.llm.tokens import encode_column

_PIECES = "part int, place long, doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_points(n_tokens: int, capacity: int) -> list[int]:
    """Where pieces of a document begin, and its end: all but the first have ``capacity`` tokens."""
    return [0, *range(n_tokens % capacity or capacity, n_tokens, capacity), n_tokens]


def match_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over runs of equal pieces; ``counts`` has the pieces of each length.

    Returns rows (length, first rank, first sequence, offset): from its first
    rank on, a length's pieces go to consecutive sequences at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, how many)
    sizes: list[int] = []  # those in gaps, ascending
    moves, opened = [], 0

    def leave(size: int, run: tuple[int, int]) -> None:
        if size and run[1]:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                n = -(-left // (capacity // length))
                leave(capacity, (opened, n))
                opened += n
                continue
            size = sizes[at]
            first, n = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            each = min(size // length, left)  # pieces that fit one gap of this run
            used = min(n, left // each)
            for k in range(each):
                moves.append((length, rank, first, capacity - size + k * length))
                rank += used
            left -= used * each
            leave(size - each * length, (first, used))
            leave(size, (first + used, n - used))
    return np.array(moves, np.int64).reshape(-1, 4)


def encode_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, white_space: str) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text), each with its task and its place among the task's equal pieces."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            names, rows = batch.column(0).to_pylist(), []
            for row, raw in encode_column(batch.column(1), tokenizer_path, white_space):
                raw += end
                cuts = cut_points(len(raw) // 4, capacity)
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((part, int(seen[b - a]), names[row], piece, a, b - a, zlib.crc32(raw[4 * a:4 * b])))
                    seen[b - a] += 1
            if rows:
                kinds = pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                    ["part", "place", "doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECES)


def pack_documents(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, capacity: int = 2048,
                   white_space: str = "leading") -> DataFrame:
    """Where every piece of every document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = commit_table(encode_pieces(docs, tokenizer_path, end_id, capacity, white_space), f"{folder}/pieces")
    runs = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = commit_table(runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), f"{folder}/runs")
    # At most one row per length up to the capacity.
    counts = {r.length: r.n for r in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    moves = match_runs(counts, capacity)
    moves = moves[np.lexsort((moves[:, 1], moves[:, 0]))]
    lengths = np.arange(capacity + 2)
    bounds = np.searchsorted(moves[:, 0], lengths)

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.empty(len(length), np.int64)
            for size in np.unique(length):
                rows = length == size
                own = moves[bounds[size]:bounds[size + 1], 1]
                at[rows] = bounds[size] + np.searchsorted(own, rank[rows], "right") - 1
            found = moves[at].reshape(-1, 4)
            columns = [batch.column(k) for k in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    # One row per length and task: it grows with the tasks, so it is merged, not broadcast.
    ranked = pieces.join(runs.drop("n").hint("merge"), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
