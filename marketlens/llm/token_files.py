"""Token-id files with random access to every token: directly addressable codes.

An id is cut into 8-bit chunks.  Level 0 holds the lowest chunk of every id;
a bit beside each chunk says whether the id goes on, and its next chunk then
lies in the next level at the rank of that bit.  A directory keeps the rank at
every 512th bit, so any token is found by a few small reads and no block is
decoded.  Documents lie in ascending id order across the files.

Nulls and odd input: a null text is an empty document (only the end id); a null
document id is kept and comes first; repeated ids are separate documents; an
empty table gives no file; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.files import commit_table, open_input, open_output
from marketlens.llm.tokens import encode_column

MAGIC = b"DACTOK01"
#: Bits between two entries of a rank directory.
STEP = 512
#: Stands for a null document id in a file.
NO_ID = np.iinfo(np.int64).min
#: Tokens after which a task begins a new file.
FILE_TOKENS = 1 << 23

_MANIFEST = "part int, file_no int, file string, n_docs long, n_tokens long"


def write_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(chunks, continuation bitmap, rank directory) of each level."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        on = rest > 0xFF
        blocks = np.add.reduceat(on, np.arange(0, len(on), STEP), dtype=np.int64) if len(on) else np.zeros(0, np.int64)
        directory = np.concatenate([[0], np.cumsum(blocks)]).astype("<i8")
        levels.append(((rest & 0xFF).astype(np.uint8), np.packbits(on, bitorder="little"), directory))
        rest = rest[on] >> 8
        if not len(rest):
            return levels


def write_token_file(stream, doc_ids: list[int | None], ids: list[bytes]) -> int:
    """Write one file; returns its number of tokens."""
    starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)]).astype("<i8")
    levels = write_levels(np.frombuffer(b"".join(ids), "<u4"))
    sizes = [len(chunks) for chunks, _, _ in levels]
    stream.write(MAGIC + np.array([len(doc_ids), len(levels), *sizes], "<i8").tobytes())
    stream.write(np.array([NO_ID if x is None else x for x in doc_ids], "<i8").tobytes())
    stream.write(starts.tobytes())
    for level in levels:
        for part in level:
            stream.write(part.tobytes())
    return int(starts[-1])


class TokenFile:
    """Random access to an open token file."""

    def __init__(self, source):
        self._source = source
        if source.read_at(8, 0) != MAGIC:
            raise ValueError("not a token file")
        n_docs, n_levels = self._array(8, "<i8", 2)
        sizes, at = self._array(24, "<i8", n_levels), 24 + 8 * n_levels
        self.doc_ids, at = self._array(at, "<i8", n_docs), at + 8 * n_docs
        self.starts, at = self._array(at, "<i8", n_docs + 1), at + 8 * (n_docs + 1)
        self._levels = []
        for size in map(int, sizes):
            bits, entries = -(-size // 8), -(-size // STEP) + 1
            self._levels.append((at, at + size, at + size + bits))
            at += size + bits + 8 * entries

    def _array(self, at: int, kind: str, n: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(int(n) * np.dtype(kind).itemsize, int(at)), kind)

    def _goes_on(self, level: int, start: int, stop: int) -> np.ndarray:
        first = start // 8
        packed = self._array(self._levels[level][1] + first, "u1", -(-stop // 8) - first)
        return np.unpackbits(packed, bitorder="little")[start - 8 * first:stop - 8 * first].astype(bool)

    def _rank(self, level: int, at: int) -> int:
        """How many ids before position ``at`` of the level go on in the next."""
        block = at // STEP
        before = int(self._array(self._levels[level][2] + 8 * block, "<i8", 1)[0])
        return before + int(self._goes_on(level, block * STEP, at).sum()) if at % STEP else before

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``: a run of tokens is a run in every level."""
        out = np.zeros(stop - start, "<u4")
        rows, shift = slice(None), 0
        for level in range(len(self._levels)):
            if stop <= start:
                break
            chunks = self._array(self._levels[level][0] + start, "u1", stop - start).astype("<u4")
            out[rows] |= chunks << np.uint32(shift)
            on = self._goes_on(level, start, stop)
            start = self._rank(level, start)
            stop = start + int(on.sum())
            rows, shift = np.flatnonzero(on) if level == 0 else rows[on], shift + 8
        return out

    def token(self, at: int) -> int:
        return int(self.ids(at, at + 1)[0])

    def documents(self, tokens: int = 1 << 20) -> Iterator[tuple[int | None, int, bytes]]:
        """(document id, first token, ids as bytes) in order, reading about ``tokens`` at a time."""
        first = 0
        while first < len(self.doc_ids):
            last = max(first + 1, int(np.searchsorted(self.starts, self.starts[first] + tokens, "right")) - 1)
            base = int(self.starts[first])
            raw = self.ids(base, int(self.starts[last])).tobytes()
            for k in range(first, last):
                a, b = int(self.starts[k]), int(self.starts[k + 1])
                key = int(self.doc_ids[k])
                yield (None if key == NO_ID else key), a, raw[4 * (a - base):4 * (b - base)]
            first = last


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      white_space: str = "dropped") -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files in ``folder``; returns the manifest, one row per file.

    The documents are range-partitioned and sorted by id, so partition and file
    number give the files' order.  Each task writes the files of its own range.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        part, file_no = TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def flush():
            name, stream = open_output(f"{folder}/ids", f"{part:06d}-{file_no:04d}", ".dac")
            with stream:
                n = write_token_file(stream, keys, ids)
            row = [part], [file_no], [name], [len(keys)], [n]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["part", "file_no", "file", "n_docs", "n_tokens"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, raw in encode_column(batch.column(1), tokenizer_path, white_space):
                keys.append(names[row])
                ids.append(raw + end)
                size += len(raw) // 4 + 1
                if size >= FILE_TOKENS:
                    yield flush()
                    keys, ids, size, file_no = [], [], 0, file_no + 1
        if keys:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return commit_table(ordered.mapInArrow(write, _MANIFEST), f"{folder}/manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document, from the files alone: its first token's place among all, count and checksum.

    The running total over files works on one row per file, not on documents.
    """
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("_before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_input(f"{folder}/ids", name) as source:
                    rows = [(key, base + start, len(raw) // 4, zlib.crc32(raw))
                            for key, start, raw in TokenFile(source).documents()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A task per file: the rows here are tiny, their files are not.
    files = placed.select("file", "_before").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
