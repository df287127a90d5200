"""Removal of repeated passages against a count of all windows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import repeated_passages


def _words(n, seed):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10_000, n)]


def _kept(texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))
    for words in split:
        gone = {k + j for k in range(len(words) - 34) if windows[tuple(words[k:k + 35])] > 1 for j in range(35)}
        yield len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def _texts():
    passage, rng = _words(80, 1), np.random.default_rng(2)
    texts = [None, "", " \n\x0b ", "one", " ".join(_words(34, 3))] + [" ".join(_words(34, 3))]
    for k in range(60):  # parts of one passage from 30 words to all, between other words
        low = int(rng.integers(0, 45))
        part = passage[low:low + int(rng.integers(30, 80))]
        texts.append(" ".join(_words(int(rng.integers(0, 50)), 100 + k) + part + _words(int(rng.integers(0, 50)), 300 + k)))
    edited = _words(300, 4)
    for k in range(12):  # copies with a few words changed
        copy = list(edited)
        for at in rng.integers(0, 300, 5):
            copy[at] = f"new{k}"
        texts.append("\t".join(copy))
    return texts + ["la " * 200, "la " * 36, "a b " * 50, " ".join(_words(36, 5) * 2), " ж é\x1c" * 40]


def test_kept_words_equal_a_count_of_all_windows(spark, folder):
    texts = _texts() + ["same row " * 3 + " ".join(_words(50, 6))] * 2
    ids = [*range(len(texts) - 1), len(texts) - 2]
    docs = spark.createDataFrame([(k, t, "x", 1.5) for k, t in zip(ids, texts)], "doc_id long, text string, n_words string, row_key double")
    found = repeated_passages.drop_repeated_passages(docs.repartition(5), folder).collect()
    assert Counter((r.row.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == Counter(
        (k, *x) for k, x in zip(ids, _kept(texts)))
    assert {(r.row.n_words, r.row.row_key) for r in found} == {("x", 1.5)}
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in found)


@pytest.mark.parametrize("width", [1, 2, 5, 28])
def test_smallest_of_a_stretch_is_the_first_of_equal_ones(width):
    values = np.random.default_rng(width).integers(0, 6, 200)
    assert repeated_passages._smallest(values, width).tolist() == [
        k + int(np.argmin(values[k:k + width])) for k in range(len(values) - width + 1)]


def test_an_empty_table_stays_empty(spark, folder):
    assert repeated_passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), folder).count() == 0
