"""Hashes of the words of many texts at once, from their bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
#: Of the bytes that separate words: tab to carriage return, and space.
_BLANK = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of every word in ``data``, an array of bytes.

    A word's hash is a polynomial in its bytes: a difference of running sums,
    moved to the same power wherever the word stands.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << (len(data) - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    return starts, ends, mixed((sums[ends] - sums[starts]) * down[starts])


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a line feed after each, and where each text begins (and the end)."""
    raw = [t.encode() for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in raw], dtype=np.int64)])
    return np.frombuffer(b"\n".join([*raw, b""]), np.uint8), starts


def hash_runs(words: np.ndarray):
    """A function from arrays (start, end) to the hashes of these runs of ``words``, which are hashes themselves."""
    up, down = _powers(1 << max(len(words) - 1, 0).bit_length())
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return lambda start, end: mixed((sums[end] - sums[start]) * down[start])
