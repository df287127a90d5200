"""Token files, word-wise encoding and packing against plain encoding of small odd texts."""

from __future__ import annotations

import io
import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import tokens
from marketlens.llm.packing import match_runs, pack_documents
from marketlens.llm.token_files import TokenFile, read_token_files, write_token_file, write_token_files
from marketlens.llm.tokens import WordTokenizer

TEXTS = [None, "", " ", "One two  three\n\n four", "<|endoftext|> it's 12,5 €", "so <|endoftext|>and<|startoftext|> <|ENDOFTEXT|>", "a\x1cb \x00 c", "é è　ß\tx" * 40, "same", "same"]
SCHEMA = "doc_id long, text string, part string, length string"


@pytest.mark.parametrize("name, white_space", [("word_bpe_49k.json", "dropped"), ("byte_bpe_50k.json", "leading")])
def test_words_encode_like_whole_texts(tokenizers_dir, name, white_space):
    path = os.path.join(tokenizers_dir, name)
    plain = Tokenizer.from_file(path)
    ours = WordTokenizer(path, white_space, remembered=50)

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(st.sampled_from("ab'sZ 9.,\n\t\r\x1d\x00\xa0\x85éß€中́ ")), max_size=5))
    def check(texts):
        assert [np.frombuffer(x, "<u4").tolist() for x in ours.encode(texts)] == [
            plain.encode(t, add_special_tokens=False).ids for t in texts]

    check()


def test_every_token_is_addressable():
    ids = np.random.default_rng(0).choice([0, 5, 255, 256, 70_000, 2**32 - 1], 3000).astype("<u4")
    parts = [ids[:1].tobytes(), b"", ids[1:].tobytes()]
    sink = io.BytesIO()
    assert write_token_file(sink, [3, None, 9], parts) == 3000
    file = TokenFile(pa.PythonFile(io.BytesIO(sink.getvalue()), mode="r"))
    assert [file.token(k) for k in range(0, 3000, 37)] == ids[::37].tolist()
    assert (file.ids(700, 2900) == ids[700:2900]).all()
    assert list(file.documents(tokens=10)) == [(3, 0, parts[0]), (None, 1, b""), (9, 1, parts[2])]


def _encoded(tokenizers_dir, name, end_id):
    plain = Tokenizer.from_file(os.path.join(tokenizers_dir, name))
    return [np.array([*plain.encode(t or "", add_special_tokens=False).ids, end_id], "<u4") for t in TEXTS]


def test_token_files_round_trip(spark, folder, tokenizers_dir):
    rows = [(10 * k, t, "x", None) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], SCHEMA)
    manifest = write_token_files(docs, folder, os.path.join(tokenizers_dir, "word_bpe_49k.json"), 1)
    want, start = [], 0
    for (key, *_), ids in zip(rows, _encoded(tokenizers_dir, "word_bpe_49k.json", 1)):
        want.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(manifest, folder).collect())) == want


def test_empty_table_gives_no_tokens(spark, folder, tokenizers_dir):
    docs, path = spark.createDataFrame([], SCHEMA), os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    assert read_token_files(write_token_files(docs, f"{folder}/a", path, 0, "leading"), f"{folder}/a").count() == 0
    assert pack_documents(docs, f"{folder}/b", path, 0).count() == 0


def test_packing_is_gapless_and_cuts_only_long_documents(spark, folder, tokenizers_dir):
    docs = spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(TEXTS)], SCHEMA)
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    rows = pack_documents(docs, folder, path, 0, capacity=16).collect()
    for key, ids in enumerate(_encoded(tokenizers_dir, "byte_bpe_50k.json", 0)):
        own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 16 for r in own[1:]) and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 16


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_runs_are_matched_as_best_fit_decreasing_does(counts):
    gaps = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [g for g in gaps if g >= length]
            best = min(fitting) if fitting else 20
            if fitting:
                gaps.remove(best)
            gaps.append(best - length)
    moves = match_runs(counts, 20)
    ends = {length: [*moves[moves[:, 0] == length, 1].tolist(), n] for length, n in counts.items()}
    used = {}
    for length in counts:
        for (_, rank, first, _), end in zip(moves[moves[:, 0] == length].tolist(), ends[length][1:]):
            for k in range(end - rank):
                used[first + k] = used.get(first + k, 0) + length
    assert sorted(20 - x for x in used.values()) == sorted(gaps)


def test_words_are_forgotten_once_no_text_comes(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(tokens, "_IDLE_SECONDS", 0.2)
    encoder = tokens.WordTokenizer(f"{tokenizers_dir}/word_bpe_49k.json", "dropped")
    first = encoder.encode(["one two three"])
    assert encoder._recent
    time.sleep(0.6)
    assert not encoder._recent and not encoder._older
    assert encoder.encode(["one two three"]) == first
