"""Token ids of whole texts, encoding each distinct word once.

A byte-pair tokenizer never merges across the white space between words, so the
ids of a text are the ids of its words in a row.  Words repeat far more often
than texts, so each worker keeps the ids of the words it has met, and the
tokenizer only sees new ones, many per call.
"""

from __future__ import annotations

import os
import re
import threading
import time
from functools import lru_cache

import numpy as np

#: Characters that Python and the tokenizer do not both take for white space, and the separator.
_WHOLE = re.compile("[\x00\x1c-\x1f]")
#: Where byte-level BPE may take several characters of white space as one: three in a row, two at the
#: end; also white space other than spaces and line ends, and the mark.
_WHOLE_LED = re.compile(r"[\s\x00](?:(?<![ \n])|\s(?:\s|\Z))")
#: Words encoded per call; the tokenizer takes longer for each word of a longer text.
_PER_CALL = 32
#: After so many seconds without a text a worker forgets its words.
_IDLE_SECONDS = 4.0


def _led_words(text: str) -> list[str]:
    """Words that had a space before them, without it; line ends; and other words, marked by a zero character."""
    return ("\x00" + text.replace("\n", " \n \x00")).split(" ")


def _spelled(word: str) -> str:
    """The text that a word of ``_led_words`` stands for."""
    return word[1:] if word[:1] == "\x00" else word if word == "\n" else " " + word


class WordTokenizer:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, adding no special tokens.

    Where a text itself spells a special token, such as ``<|endoftext|>``, it is
    that token, as in the library; with ``special_tokens`` off it is plain text.

    ``white_space`` says what the tokenizer does with it: ``"dropped"`` before
    words are split, or ``"leading"`` when a space belongs to the word after it
    (byte-level BPE).  ``remembered`` bounds the words kept, in two
    generations, so that frequent ones survive.  They serve one task after the
    other, and are forgotten once no text has come for some seconds: Spark goes
    on to use its workers for other stages, which need the memory.
    """

    def __init__(self, path: str, white_space: str, remembered: int = 1_200_000, special_tokens: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = not special_tokens
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()] if special_tokens else []
        self._led = {"dropped": False, "leading": True}[white_space]
        self._between = "\n" if self._led else " \x00 "
        (self._mark,) = self._encode("\n" if self._led else "\x00")
        self._remembered = remembered
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._in_use, self._last_use, self._watch = threading.Lock(), 0.0, None

    def _forget_when_idle(self) -> None:
        while (left := self._last_use + _IDLE_SECONDS - time.monotonic()) > 0:
            time.sleep(left)
        with self._in_use:
            self._recent, self._older, self._watch = {}, {}, None

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words, some joined in each call, and cut the ids at the separators."""
        known = self._recent
        if self._led:
            blank = {"", "\n", "\x00"}
            for word in blank.intersection(words):
                known[word] = np.array(self._encode(_spelled(word)), "<u4").tobytes()
            words = [w for w in words if w not in blank]
        for at in range(0, len(words), _PER_CALL):
            some = words[at:at + _PER_CALL]
            ids = np.array(self._encode(self._between.join(map(_spelled, some) if self._led else some)), "<u4")
            ends = [*(4 * np.flatnonzero(ids == self._mark)).tolist(), 4 * len(ids)]
            raw, start = ids.tobytes(), 0
            for word, end in zip(some, ends, strict=True):
                known[word] = raw[start:end]
                start = end + 4

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        with self._in_use:
            found = self._encode_all(texts)
            self._last_use = time.monotonic()
            if self._watch is None:
                self._watch = threading.Thread(target=self._forget_when_idle, daemon=True)
                self._watch.start()
        return found

    def _encode_all(self, texts: list[str | None]) -> list[bytes]:
        unsafe, cut = (_WHOLE_LED, _led_words) if self._led else (_WHOLE, str.split)
        whole = [t is not None and (unsafe.search(t) is not None or any(s in t for s in self._special)) for t in texts]
        words = [[] if w or t is None else cut(t) for t, w in zip(texts, whole, strict=True)]
        new = set().union(*words).difference(self._recent)
        if len(self._recent) + len(new) > self._remembered:
            self._older, self._recent = self._recent, {}
            new = set().union(*words)
        for word in new & self._older.keys():
            self._recent[word] = self._older[word]
        self._learn(list(new.difference(self._older)))
        ids = self._recent.__getitem__
        return [
            np.array(self._encode(t), "<u4").tobytes() if w else b"".join(map(ids, x))
            for t, w, x in zip(texts, whole, words, strict=True)
        ]


@lru_cache(maxsize=4)
def tokenizer(path: str, white_space: str) -> WordTokenizer:
    """The worker's tokenizer of this file, kept between tasks with the words it has met."""
    return WordTokenizer(path, white_space)


def encode_column(column, path: str, white_space: str, characters: int = 2_000_000):
    """Yield (row number, ids as bytes) for an Arrow text column, a bounded piece at a time."""
    encoder, rows, texts, size = tokenizer(path, white_space), [], [], 0
    for row, value in enumerate(column):
        text = value.as_py()
        rows.append(row)
        texts.append(text)
        size += len(text or "")
        if size >= characters:
            yield from zip(rows, encoder.encode(texts), strict=True)
            rows, texts, size = [], [], 0
    yield from zip(rows, encoder.encode(texts), strict=True)
