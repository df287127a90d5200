"""Removes passages that occur more than once, found by parsing texts relative to an index of all texts.

Relative Lempel-Ziv parsing writes a text as factors, each a stretch that also
stands somewhere in a reference.  Here the reference is every text of the
table.  It is cut into phrases where its own words say so: a phrase is a run of
windows (of 35 words) whose smallest hash of eight words is the same, so equal
passages are cut alike wherever they stand, and phrases are indexed in blocks
by that hash.  A text is parsed against the blocks that can hold its phrases;
no other block could match.  A factor grows over every phrase that is found
whole elsewhere.  At its boundaries, where a phrase is only partly repeated,
single windows are looked up in the same way, so no repeated window is missed
and none is taken that isn't one.

Passages are compared by hashes of 128 bits.

Nulls and odd input: a null text has no words; texts shorter than a window are
kept whole; repeated rows repeat each other's passages; rows that share an id
but not a text are treated apart; other columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.files import commit_table
from marketlens.llm.joins import join_hot
from marketlens.llm.word_hashes import hash_runs, hash_words, joined_bytes

WINDOW = 35
#: Words of the hash by which phrases are cut and indexed.
SEED = 8
#: Characters that a task looks at together.
_BLOCK = 1_000_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` consecutive values stands; the first of equal ones."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        one, other = at[:-step], at[step:]
        at = np.where(values[other] < values[one], other, one)
        reach += step
    return at


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin (and the end)."""
    data, starts = joined_bytes(texts)
    begin, _, words = hash_words(data)
    return words, np.searchsorted(begin, starts)


def cut_phrases(texts: list[str]) -> tuple[np.ndarray, ...]:
    """(text number, first window, windows, seed hash, content hash) of every phrase of every text."""
    words, first = _word_hashes(texts)
    if len(words) < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashed = hash_runs(words)
    seeds = np.arange(len(words) - SEED + 1)
    seeds = hashed(seeds, seeds + SEED)
    least = _smallest(seeds, WINDOW - SEED + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = np.flatnonzero(text[:len(least)] == text[WINDOW - 1:])
    new = np.concatenate([[True], (np.diff(whole) != 1) | (np.diff(least[whole]) != 0) | (np.diff(text[whole]) != 0)])[:len(whole)]
    start = whole[new]
    count = np.diff(np.append(np.flatnonzero(new), len(whole)))
    return text[start], start - first[text[start]], count, seeds[least[start]], hashed(start, start + count + WINDOW - 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[str]]]:
    """Rows, with their texts, in pieces of about a million characters."""
    for batch in batches:
        table, texts, start, size = pa.Table.from_batches([batch]), [], 0, 0
        for row, text in enumerate(batch.column("text")):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= _BLOCK:
                yield table.slice(start, len(texts)), texts
                texts, start, size = [], row + 1, 0
        if texts:
            yield table.slice(start, len(texts)), texts


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _blocks(batches):
        text, start, count, seed, content = cut_phrases(texts)
        yield from pa.table({
            "row_key": rows["row_key"].to_numpy()[text], "start": start.astype("i4"), "windows": count.astype("i4"),
            "seed": seed.view("i8"), "content": content.view("i8"),
        }).to_batches(50_000)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the listed phrases."""
    for rows, texts in _blocks(batches):
        words, first = _word_hashes(texts)
        lists = rows["phrases"].combine_chunks()
        phrases = lists.flatten()
        start, count, seed, asked = (phrases.field(k).to_numpy(zero_copy_only=False) for k in range(4))
        text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
        each = np.repeat(np.arange(len(start)), count)
        place = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        begin = place + first[text[each]]
        yield from pa.table({
            "row_key": rows["row_key"].to_numpy()[text[each]], "start": place.astype("i4"), "asked": asked[each],
            "seed": seed[each], "content": hash_runs(words)(begin, begin + WINDOW).view("i8"),
        }).to_batches(50_000)


def _kept(text: str, factors: list[dict] | None) -> tuple[str, int, int, list[dict]]:
    """A text without the words of its factors; its words, those removed, and the factors as ranges of words."""
    words = text.translate(_BLANKS).split(" ")
    words = [w for w in words if w]
    spans: list[list[int]] = []
    for start, end in sorted((f["start"], f["start"] + f["windows"] + WINDOW - 1) for f in factors or ()):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    kept, at = [], 0
    for start, end in spans:
        kept += words[at:start]
        at = end
    kept += words[at:]
    return " ".join(kept), len(words), len(words) - len(kept), [{"start": a, "end": b} for a, b in spans]


_BLANKS = dict.fromkeys(range(0x09, 0x0E), " ")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _blocks(batches):
        kept, n_words, n_removed, spans = zip(*map(_kept, texts, rows["factors"].to_pylist()))
        yield from pa.table({
            "row": rows["row"], "kept_text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()), "spans": pa.array(spans, _SPANS),
        }).to_batches()


def _per_text(found: DataFrame, *columns: str, name: str) -> DataFrame:
    """Phrases gathered per text, which has at most one for each of its words."""
    return found.groupBy("row_key").agg(F.collect_list(F.struct(*columns)).alias(name))


def drop_repeated_passages(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` (doc_id, text and any others) with the texts' unrepeated words.

    Returns ``row``, a struct of all columns of ``docs``; kept_text, the words
    outside repeated passages joined by one space; n_words and n_removed; and
    spans, the removed ranges of words (end exclusive).
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    texts = keyed.select("row_key", "text")
    phrases = commit_table(texts.mapInArrow(
        _phrases, "row_key long, start int, windows int, seed long, content long"), f"{folder}/phrases")

    # Blocks of the reference that more than one phrase falls into.
    kinds = phrases.groupBy("seed", "content").agg(F.count(F.lit(1)).alias("n")).groupBy("seed").agg(
        F.sum("n").alias("uses"), F.count(F.lit(1)).alias("kinds")).where("uses > 1")
    kinds = commit_table(kinds, f"{folder}/kinds")
    met = commit_table(join_hot(phrases, kinds, ["seed"], "uses", "row_key"), f"{folder}/met")

    # A block of one kind of phrase is repeated whole.  In others, count each kind.
    mixed = met.where("kinds > 1").select("row_key", "start", "windows", "seed", "content")
    counts = commit_table(mixed.groupBy("seed", "content").agg(
        F.count(F.lit(1)).alias("uses"), F.min(F.struct("row_key", "start")).alias("at")), f"{folder}/counts")
    told = join_hot(mixed, counts, ["seed", "content"], "uses", "row_key")
    told = commit_table(told.where("uses > 1 OR (row_key = at.row_key AND start = at.start)").select(
        "row_key", "start", "windows", "seed", "uses", (F.struct("row_key", "start") == F.col("at")).alias("first")), f"{folder}/told")

    # At the boundaries: phrases of which there is one, window by window, against one phrase of every other kind.
    listed = _per_text(told.where("first").withColumn("asked", F.col("uses") == 1), "start", "windows", "seed", "asked", name="phrases")
    windows = commit_table(texts.dropDuplicates(["row_key"]).join(listed, "row_key").mapInArrow(
        _windows, "row_key long, start int, asked boolean, seed long, content long"), f"{folder}/windows")
    again = commit_table(windows.groupBy("seed", "content").agg(
        F.count(F.lit(1)).alias("uses")).where("uses > 1"), f"{folder}/again")
    edges = join_hot(windows, again, ["seed", "content"], "uses", "row_key").where("asked")

    factors = met.where("kinds = 1").select("row_key", "start", "windows").union(
        told.where("uses > 1").select("row_key", "start", "windows")).union(edges.select("row_key", "start", F.lit(1)))
    return keyed.join(_per_text(factors, "start", "windows", name="factors"), "row_key", "left").select(
        "row", "text", "factors").mapInArrow(_strip, _result_schema(docs))


def _result_schema(docs: DataFrame) -> str:
    return f"row {docs.schema.simpleString()}, kept_text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"
