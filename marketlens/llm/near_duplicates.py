"""Near-duplicate documents by BagMinHash: weighted Jaccard similarity of word shingles.

A document is a multiset of five-word shingles.  Every shingle owns a Poisson
process over time, signature slot and weight; a document sees the points below
the shingle's count in it and keeps the earliest per slot.  Two documents then
agree in a slot with a probability equal to their weighted Jaccard similarity.
Weights are discretised into levels, grouped in a hierarchy of intervals
(0 to 1, 1 to 2, 2 to 4, 4 to 8, ...), so a count of a thousand needs ten
processes; and since points come in order of time, a process ends once it is
past the latest slot of the document, mostly after one point.

Documents that agree in a whole band of slots are candidates.  Candidates are
compared by their exact multiset overlap: first with the one document of each
band that meets most others, which settles tight groups of any size with one
comparison a member; those it leaves apart are then compared with all of their
band, block by block.

Nulls and odd input: texts without words are duplicates of nothing; a text of
fewer than five words is one shingle; rows with a null id
are kept and compared with nothing; rows that share an id are one document and
get one class; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, spanning_links
from marketlens.llm.files import commit_table
from marketlens.llm.joins import join_hot, join_spread
from marketlens.llm.word_hashes import hash_words, joined_bytes, mixed

SHINGLE = 5
BANDS, ROWS = 25, 5
#: Documents per side of a block.
BLOCK_ROWS = 512
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_WORDS_RULE = r"[^\x20\x09-\x0D]+"


def shingle_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document number, shingle hash, count) of every distinct shingle of every text."""
    data, starts = joined_bytes(texts)
    begin, _, words = hash_words(data)
    doc = np.searchsorted(starts, begin, "right") - 1
    per_doc = np.bincount(doc, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(per_doc)])[:-1]
    place = np.arange(len(words)) - first[doc]
    keep = (place <= per_doc[doc] - SHINGLE) | (place == 0)
    held = np.zeros(len(words), np.uint64)
    padded, owner = np.concatenate([words, np.zeros(SHINGLE, np.uint64)]), np.concatenate([doc, np.full(SHINGLE, -1)])
    for k in range(SHINGLE):
        same = owner[k:k + len(words)] == doc
        held = mixed(held + _GOLDEN + np.where(same, padded[k:k + len(words)], np.uint64(k)))
    doc, held = doc[keep], held[keep]
    order = np.lexsort((held, doc))
    doc, held = doc[order], held[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (held[1:] != held[:-1])])[:len(doc)])
    return doc[new], held[new], np.diff(np.append(new, len(doc)))


def bag_signatures(texts: list[str], slots: int = BANDS * ROWS) -> np.ndarray:
    """Per text and slot the time of its earliest point; infinite where a text has no words."""
    doc, shingle, count = shingle_counts(texts)
    times = np.full((len(texts), slots), np.inf)
    flat, latest = times.ravel(), np.full(len(texts), np.inf)
    # One process per shingle and interval of levels that its count reaches into.
    live = []
    low, high = 0, 1
    while len(doc):
        reach = count > low
        if not reach.any():
            break
        n = int(reach.sum())
        seed = mixed(shingle[reach] ^ mixed(np.full(1, high, np.uint64)))
        live.append((doc[reach], seed, count[reach], np.full(n, low), np.full(n, high - low), np.zeros(n)))
        low, high = high, 2 * high
    if not live:
        return times
    doc, seed, count, low, width, time = (np.concatenate(x) for x in zip(*live))
    made, steps = 0, 1
    while len(doc):
        # The next few points of each process: when, in which slot, at which level.
        turn = (np.arange(made, made + steps, dtype=np.uint64) + np.uint64(1)) * _GOLDEN
        random = mixed(seed[:, None] + turn)
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / (slots * width[:, None])
        when = time[:, None] + np.cumsum(gaps, 1)
        other = mixed(random + _GOLDEN)
        slot = ((other & np.uint64(0xFFFFFFFF)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
        level = low[:, None] + ((other >> np.uint64(32)) * width[:, None].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        seen = (level < count[:, None]) & (when < latest[doc][:, None])
        np.minimum.at(flat, (doc[:, None] * slots + slot)[seen], when[seen])
        docs = np.unique(doc)
        latest[docs] = times[docs].max(1)
        time = when[:, -1]
        on = time < latest[doc]
        doc, seed, count, low, width, time = (x[on] for x in (doc, seed, count, low, width, time))
        made, steps = made + steps, min(64, max(1, min(2 * steps, 2_000_000 // max(1, len(doc)))))
    return times


def band_keys(times: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One hash per text and band of ``rows`` slots."""
    keys = np.zeros((len(times), times.shape[1] // rows), np.uint64)
    bits = times.view(np.uint64).reshape(len(times), -1, rows)
    band = np.arange(keys.shape[1], dtype=np.uint64) * _GOLDEN
    for k in range(rows):
        keys = mixed(keys + bits[:, :, k] + band)
    return keys.view(np.int64)


def _signed(docs: DataFrame, characters: int = 3_000_000) -> DataFrame:
    """(doc_id, content, bands) of documents that have words; ``content`` is equal for equal texts only."""

    def signed(batches):
        for batch in batches:
            texts, a = batch.column(1).to_pylist(), 0
            while a < len(texts):
                b, size = a, 0
                while b < len(texts) and (b == a or size + len(texts[b]) <= characters):
                    size, b = size + len(texts[b]), b + 1
                keys = band_keys(bag_signatures(texts[a:b]))
                bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(2)[a:b], bands], ["doc_id", "content", "bands"])
                a = b

    worded = docs.where(F.col("text").rlike(_WORDS_RULE) & F.col("doc_id").isNotNull())
    rows = worded.select(F.col("doc_id").cast("long"), "text", F.unhex(F.sha1(F.col("text").cast("binary"))).alias("content"))
    return rows.mapInArrow(signed, "doc_id long, content binary, bands array<long>")


@lru_cache(maxsize=64)
def _bag(text: str) -> Counter:
    words = text.translate(_SPACES).split(" ")
    words = [w for w in words if w]
    return Counter(zip(*(words[k:] for k in range(SHINGLE)))) if len(words) >= SHINGLE else Counter([tuple(words)])


_SPACES = {c: " " for c in range(0x09, 0x0E)}


def overlap(a: str, b: str) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    x, y = _bag(a), _bag(b)
    if len(x) > len(y):
        x, y = y, x
    both = sum(min(n, y[s]) for s, n in x.items() if s in y)
    return both / (x.total() + y.total() - both)


def _linked(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose texts overlap by ``similarity`` or more."""

    def linked(batches):
        for batch in batches:
            found = [overlap(a, b) >= similarity for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), "text")
    joined = pairs.join(texts.withColumnsRenamed({"_id": "a", "text": "text_a"}), "a").join(
        texts.withColumnsRenamed({"_id": "b", "text": "text_b"}), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(linked, "a long, b long")


def _units(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(document number, hash) of every shingle occurrence: the second of a shingle is another unit than the first."""
    doc, shingle, count = shingle_counts(texts)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(doc, count), mixed(np.repeat(shingle, count) + nth.astype(np.uint64) * _GOLDEN)


def overlap_table(some: list[str], others: list[str], columns: int = 8192) -> np.ndarray:
    """Weighted Jaccard similarity of each of ``some`` with each of ``others``, by products of 0/1 tables."""
    (a, x), (b, y) = _units(some), _units(others)
    sizes = np.bincount(a, minlength=len(some))[:, None] + np.bincount(b, minlength=len(others))[None, :]
    common, both = np.intersect1d(x, y), np.zeros(sizes.shape)
    for start in range(0, len(common), columns):
        part = common[start:start + columns]
        tables = []
        for doc, unit, n in ((a, x, len(some)), (b, y, len(others))):
            at = np.minimum(np.searchsorted(part, unit), len(part) - 1)
            found = part[at] == unit
            table = np.zeros((n, len(part)), np.float32)
            table[doc[found], at[found]] = 1
            tables.append(table)
        both += tables[0] @ tables[1].T
    return both / np.maximum(sizes - both, 1)


def _links_in_bands(members: DataFrame, pivots: DataFrame, of: DataFrame, texts: DataFrame, similarity: float,
                    folder: str) -> DataFrame:
    """Links of members that are apart from their band's first document, with all members of the band.

    Both sides come in blocks, so a large band is many tasks; a block returns
    links that span its groups, not all pairs.
    """
    main = of.select(F.col("doc_id").alias("pivot"), F.col("component").alias("main"))
    mains = pivots.where("n > 2").join(main, "pivot", "left").select("band", "n", F.coalesce("main", "pivot").alias("main"))
    named = join_hot(members.select("band", "doc_id"), commit_table(mains, f"{folder}/mains"), ["band"], "n", "doc_id")
    apart = F.coalesce("component", "doc_id") != F.col("main")
    named = commit_table(named.join(of, "doc_id", "left").select("band", "doc_id", apart.alias("apart")), f"{folder}/apart")
    blocks = named.groupBy("band").agg(
        F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("_all"),
        F.ceil(F.count(F.when(F.col("apart"), 1)) / BLOCK_ROWS).cast("int").alias("_apart")).where("_apart > 0")
    rows = join_hot(named, commit_table(blocks, f"{folder}/blocks"), ["band"], "n", "doc_id").join(texts, "doc_id")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = [F.col(c).alias(c) for c in ("band", "m", "v", "doc_id", "text")]
    members = rows.withColumn("m", own("_all")).withColumn("v", every("_apart")).select(*columns)
    apart = rows.where("apart").withColumn("v", own("_apart")).withColumn("m", every("_all")).select(*columns)

    def compare(members: pd.DataFrame, apart: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(members) and len(apart):
            ids, others = apart["doc_id"].to_numpy(), members["doc_id"].to_numpy()
            near = overlap_table(apart["text"].tolist(), members["text"].tolist()) >= similarity
            links = spanning_links(near & (ids[:, None] != others[None, :]), ids, others)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    keys = ["band", "m", "v"]
    return members.groupBy(keys).cogroup(apart.groupBy(keys)).applyInPandas(compare, "a long, b long").distinct()


def find_near_duplicates(docs: DataFrame, folder: str, similarity: float = 0.8) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its class (the smallest id in it) and whether it is kept.

    Classes are the components of all links of ``similarity`` or more between
    documents that share a band; with 25 bands of 5 slots a pair at 0.8 shares
    one with a probability of 0.99995.
    """
    signed = commit_table(_signed(docs), f"{folder}/signatures")
    copies = commit_table(signed.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), f"{folder}/copies")
    # Of equal texts only the first takes part; unequal texts each have their own row here.
    firsts = signed.join(copies.select("content", F.col("first").alias("doc_id")), ["content", "doc_id"], "left_semi")
    firsts = firsts.dropDuplicates(["doc_id", "content"])
    keyed = firsts.select("doc_id", F.explode("bands").alias("band"))
    bands = commit_table(keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/bands")
    shared = commit_table(join_hot(keyed, bands, ["band"], "n", "doc_id"), f"{folder}/shared")
    # In each band the document that meets most others over all bands comes first: the likely origin of the copies.
    met = commit_table(shared.groupBy("doc_id").agg(F.sum("n").alias("met")), f"{folder}/met")
    first = F.min(F.struct((-F.col("met")).alias("met"), "doc_id"))
    pivots = shared.join(met, "doc_id").groupBy("band").agg(first.alias("first"), F.count("*").alias("n"))
    pivots = commit_table(pivots.select("band", "n", F.col("first.doc_id").alias("pivot")), f"{folder}/pivots")
    members = commit_table(join_hot(shared.drop("n"), pivots, ["band"], "n", "doc_id"), f"{folder}/members")
    texts = commit_table(docs.select(F.col("doc_id").cast("long"), "text").join(met, "doc_id", "left_semi"), f"{folder}/texts")

    pairs = members.where("doc_id != pivot").select(
        F.greatest("doc_id", "pivot").alias("a"), F.least("doc_id", "pivot").alias("b")).distinct()
    links = commit_table(_linked(pairs, texts, similarity), f"{folder}/links=first")
    of = connected_components(links, f"{folder}/groups=first").withColumnRenamed("node", "doc_id")
    more = commit_table(_links_in_bands(members, pivots, of, texts, similarity, folder), f"{folder}/links=band")
    of = connected_components(links.union(more), f"{folder}/groups=all").withColumnRenamed("node", "doc_id")
    classes = copies.join(of.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "content", "first", "n", F.coalesce("component", "first").alias("class_id"))
    repeated = join_spread(signed.select("doc_id", "content"), classes.where("n > 1").select("content", "class_id"), "content", "doc_id")
    single = classes.where("n = 1 AND class_id != first").select(F.col("first").alias("doc_id"), "class_id")
    found = repeated.select("doc_id", "class_id").union(single).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    result = docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(found, "doc_id", "left")
    return result.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
