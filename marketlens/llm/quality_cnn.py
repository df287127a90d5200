"""A byte-level convolutional network in numpy that scores the quality of whole documents.

A document is its UTF-8 bytes; a byte inside a word that repeats the word
before it counts as another symbol than the same byte elsewhere.  Symbols are
embedded, filters run over every position, and each filter's strongest answer
is kept per chunk.  Chunks cover the whole document and overlap by the filter's
width, so no window is lost between two.  The mean and the maximum over chunks
are combined into one probability.  One-hot symbols make each filter tap a
table lookup, so scoring needs no large products.

Nulls and odd input: a null or empty text has no chunks and gets the score of
the bias alone; labels that are null are not learned from; without labels of
both kinds every document scores the share of good ones (0.5 without any).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.word_hashes import hash_words, joined_bytes

SYMBOLS = 512
#: Fills a document's last chunk; no window may begin there.
PAD = SYMBOLS


@dataclass
class Network:
    """Weights: symbol embedding, filter taps, filter bias, output weights (mean and maximum), output bias."""

    embedding: np.ndarray
    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, share_good: float, filters: int = 16, width: int = 6, dims: int = 8, seed: int = 0) -> "Network":
        random = np.random.default_rng(seed)
        draw = lambda *shape, by: (random.standard_normal(shape) / by).astype(np.float32)
        odds = np.log(share_good / (1 - share_good))
        return cls(draw(SYMBOLS, dims, by=1), draw(width, dims, filters, by=np.sqrt(width * dims)),
                   np.zeros(filters, np.float32), np.zeros(2 * filters, np.float32), np.array([odds], np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.taps, self.bias, self.out, self.out_bias]


def symbols(texts: list[str], width: int, chunk: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, padded to whole chunks, and each text's first chunk (and the end)."""
    data, starts = joined_bytes(texts)
    begin, end, words = hash_words(data)
    same = np.concatenate([[False], words[1:] == words[:-1]])[:len(words)]
    own = np.searchsorted(starts, begin, "right")
    same[1:] &= own[1:] == own[:-1]
    edges = np.zeros(len(data) + 1, np.int16)
    edges[begin[same]], edges[end[same]] = 256, -256
    coded = data + np.cumsum(edges[:-1], dtype=np.int16)
    sizes = np.diff(starts) - 1
    chunks = np.where(sizes > 0, -(-(sizes + width - 1) // chunk), 0)
    first = np.concatenate([[0], np.cumsum(chunks)])
    padded = np.full(first[-1] * chunk + width, PAD, np.intp)
    for size, source, target in zip(sizes.tolist(), starts.tolist(), (first * chunk).tolist()):
        padded[target:target + size] = coded[source:source + size]
    return padded, first


def chunk_maxima(net: Network, coded: np.ndarray, chunk: int, where: bool = False):
    """Each filter's maximum per chunk, at least 0; with ``where`` also its position."""
    filters = len(net.bias)
    tables = np.zeros((len(net.taps), SYMBOLS + 1, filters), np.float32)
    tables[:, :SYMBOLS] = np.einsum("sd,wdf->wsf", net.embedding, net.taps)
    tables[0, PAD] = -1e9
    n = len(coded) // chunk
    best, places = np.zeros((n, filters), np.float32), np.zeros((n, filters), np.int64) if where else None
    step = max(1, (1 << 12) // chunk)  # blocks that stay in the processor's cache
    sums, more = np.empty((2, step * chunk, filters), np.float32)
    for a in range(0, n, step):
        b = min(n, a + step)
        size = (b - a) * chunk
        np.take(tables[0], coded[a * chunk:b * chunk], axis=0, out=sums[:size], mode="clip")
        for tap in range(1, len(tables)):
            np.take(tables[tap], coded[a * chunk + tap:b * chunk + tap], axis=0, out=more[:size], mode="clip")
            sums[:size] += more[:size]
        held = sums[:size].reshape(b - a, chunk, filters)
        if where:
            places[a:b] = held.argmax(1) + chunk * np.arange(a, b)[:, None]
        best[a:b] = np.maximum(held.max(1) + net.bias, 0)
    return (best, places) if where else best


def pooled(best: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and maximum over each document's chunks; zeros for a document without any."""
    out = np.zeros((len(first) - 1, 2 * best.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full, :best.shape[1]] = np.add.reduceat(best, first[full]) / np.diff(first)[full, None]
        out[full, best.shape[1]:] = np.maximum.reduceat(best, first[full])
    return out


def score(net: Network, texts: list[str], chunk: int = 128) -> np.ndarray:
    """The probability that each text is good."""
    coded, first = symbols(texts, len(net.taps), chunk)
    return 1 / (1 + np.exp(-(pooled(chunk_maxima(net, coded, chunk), first) @ net.out + net.out_bias)))


def _gradients(net: Network, texts: list[str], good: np.ndarray, chunk: int) -> list[np.ndarray]:
    """Of the mean log loss.  Only the windows that won a chunk's maximum pass it on."""
    coded, first = symbols(texts, len(net.taps), chunk)
    best, places = chunk_maxima(net, coded, chunk, where=True)
    features, filters = pooled(best, first), len(net.bias)
    error = (1 / (1 + np.exp(-(features @ net.out + net.out_bias))) - good) / len(texts)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(texts)), counts)
    back = (error / np.maximum(counts, 1))[doc, None] * net.out[:filters]
    top = best == features[doc, filters:]
    back = np.where(best > 0, back + top * error[doc, None] * net.out[filters:], 0).astype(np.float32)
    embedding, taps = np.zeros_like(net.embedding), np.zeros_like(net.taps)
    column = np.broadcast_to(np.arange(filters), places.shape)
    for tap in range(len(taps)):
        cells = np.bincount((coded[places + tap] * filters + column).ravel(), back.ravel(), (SYMBOLS + 1) * filters)
        table = cells.reshape(-1, filters)[:SYMBOLS].astype(np.float32)
        taps[tap] = net.embedding.T @ table
        embedding += table @ net.taps[tap].T
    return [embedding, taps, back.sum(0), features.T @ error, error.sum(keepdims=True)]


def train(texts: list[str], good: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01,
          chunk: int = 128, seed: int = 0) -> Network:
    """Fit the network by Adam; the step shrinks to nothing over the epochs."""
    net = Network.new(min(max(float(np.mean(good)), 1e-3), 1 - 1e-3) if len(good) else 0.5, seed=seed)
    if len(set(good.tolist())) < 2:
        return net
    random, step = np.random.default_rng(seed), 0
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    steps = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for a in range(0, len(order), batch):
            some = order[a:a + batch]
            step += 1
            now = rate * (1 - (step - 1) / steps)
            for w, g, (m, v) in zip(net.weights(), _gradients(net, [texts[i] for i in some], good[some], chunk), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def held_out(doc_id: str = "doc_id"):
    """Every fifth document by the checksum of its id: never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 4000, characters: int = 100_000) -> Network:
    """Train on ``labels`` (doc_id, quality) of documents that are not held out.

    The sample has at most ``rows`` labelled documents, the first by a hash of
    their id, and leaves out texts of more than ``characters``; this bounds the
    driver's memory.
    """
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = chosen.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= characters)
    sample = sorted((r.doc_id, r.text, r.quality) for r in found.limit(2 * rows).collect())
    return train([text for _, text, _ in sample], np.array([q for _, _, q in sample], np.float32))


def _scores(texts: pa.Array, net: Network, characters: int = 1_000_000) -> np.ndarray:
    """Scores of an Arrow text column, about ``characters`` at a time."""
    out, some, size = [], [], 0
    for value in texts:
        some.append(value.as_py() or "")
        size += len(some[-1])
        if size >= characters:
            out.append(score(net, some))
            some, size = [], 0
    return np.concatenate([*out, score(net, some)]).astype(np.float64)


def classify(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from a score of ``least`` on)."""
    net = fit(docs, labels)

    def scored(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), net))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    net, text = fit(docs, labels), docs.columns.index("text")

    def kept(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), net) >= least))

    return docs.mapInArrow(kept, docs.schema)
