"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Centres are fitted on a bounded sample.  Every vector belongs to the cell of
its nearest centre, and also visits each cell that could hold a vector within
the similarity: one whose border is nearer than the longest chord such a pair
can have.  So no pair is lost between cells.  Within a cell, blocks of
visitors are multiplied with blocks of members; a block returns link counts and
a spanning set of links, never all pairs, and a large cell is many blocks.

Vectors with equal components are compared once and counted as often as they
occur.  Only vectors of equal, non-null labels are compared.

Nulls and odd input: vectors that are null, zero, or hold null or non-finite
components link with nothing, nor do vectors of different lengths; repeated ids
count as separate vectors with one component; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, spanning_links
from marketlens.llm.files import commit_table
from marketlens.llm.joins import join_hot, join_spread

#: Vectors per side of a block, and vectors that a cell should have.
BLOCK_ROWS = 1024
CELL_ROWS = 4000


def unit_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, space, unit, content) of usable vectors: ``space`` is equal for comparable ones, ``content`` for equal ones."""

    def unit(batches):
        for batch in batches:
            rows = []
            for key, vector, label in zip(*(batch.column(k).to_pylist() for k in range(3))):
                values = np.array([math.nan if x is None else x for x in vector], np.float64)
                top = np.abs(values).max(initial=0)
                if 0 < top < math.inf:
                    values = values / top  # squares of very large or small components stay finite
                    values = values / np.linalg.norm(values)
                    space = f"{len(values)}:{label}"
                    rows.append((key, space, values.tobytes(), hashlib.sha1(space.encode() + values.tobytes()).digest()))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = pa.int64(), pa.string(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], ["vec_id", "space", "unit", "content"])

    usable = table.where(F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = usable.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string"))
    return rows.mapInArrow(unit, "vec_id long, space string, unit binary, content binary")


def fit_centres(vectors: np.ndarray, cells: int, turns: int = 10, seed: int = 0) -> np.ndarray:
    """Spherical k-means: unit centres of unit vectors; a centre left without vectors stays."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]].copy()
    for _ in range(turns):
        near = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, chord: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and as a table of booleans all cells it must visit.

    A vector within ``chord`` of x can lie in cell c only if x is within
    ``chord`` of the border between c and its own cell.
    """
    near = vectors @ centres.T
    own = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    return own, near[np.arange(len(vectors)), own][:, None] - near <= chord * apart[own] + 1e-9


def compare_block(members: pd.DataFrame, visitors: pd.DataFrame, similarity: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Per visitor, the vectors among ``members`` it links with (itself not counted), and links that span them."""
    a = np.frombuffer(b"".join(visitors["unit"]), np.float64).reshape(len(visitors), -1)
    b = np.frombuffer(b"".join(members["unit"]), np.float64).reshape(len(members), -1)
    ids, others = visitors["vec_id"].to_numpy(), members["vec_id"].to_numpy()
    hits = (a @ b.T >= similarity) & (ids[:, None] != others[None, :])
    counts = hits @ members["copies"].to_numpy()
    return counts, spanning_links(hits, ids, others)


def find_near_vectors(table: DataFrame, folder: str, similarity: float = 0.98, sample: int = 20_000) -> DataFrame:
    """Per vector of ``table`` (vec_id, embedding, label): n_links, component_id and kept.

    ``sample`` bounds the vectors that the centres are fitted on, the first by
    a hash of their content.
    """
    units = commit_table(unit_vectors(table), f"{folder}/units")
    distinct = commit_table(units.groupBy("content").agg(
        F.min("vec_id").alias("vec_id"), F.first("space").alias("space"), F.first("unit").alias("unit"),
        F.count("*").alias("copies")), f"{folder}/distinct")
    centres = {}
    sizes = distinct.groupBy(F.length("unit").alias("size")).count().orderBy("size").collect()  # one row per vector length
    for size, n in sizes:
        some = distinct.where(F.length("unit") == size).orderBy(F.xxhash64("content"), "vec_id").limit(sample).select("unit").collect()
        vectors = np.frombuffer(b"".join(bytes(r.unit) for r in some), np.float64).reshape(len(some), -1)
        centres[size] = fit_centres(vectors, min(1024, len(some), -(-n // CELL_ROWS)))
    chord = math.sqrt(2 - 2 * similarity)

    def assign(batches):
        for batch in batches:
            units = batch.column("unit").to_pylist()
            rows = []
            for size in set(map(len, units)):
                at = [k for k, u in enumerate(units) if len(u) == size]
                own, visits = cells_of(np.frombuffer(b"".join(units[k] for k in at), np.float64).reshape(len(at), -1), centres[size], chord)
                rows += [(k, cell, cell == home) for k, home, cells in zip(at, own.tolist(), visits)
                         for cell in np.flatnonzero(cells).tolist()]
            take = pa.array([r[0] for r in rows], pa.int64())
            kept = pa.Table.from_batches([batch]).take(take)
            kept = kept.append_column("cell", pa.array([r[1] for r in rows], pa.int64())).append_column("home", pa.array([r[2] for r in rows], pa.bool_()))
            yield from kept.to_batches()

    placed = distinct.select("vec_id", "space", "unit", "copies").mapInArrow(
        assign, "vec_id long, space string, unit binary, copies long, cell long, home boolean")
    placed = commit_table(placed, f"{folder}/placed")
    blocks = placed.groupBy("space", "cell").agg(
        F.count("*").alias("_uses"),
        F.ceil(F.count(F.when(F.col("home"), 1)) / BLOCK_ROWS).cast("int").alias("_homes"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("_visits")).where("_homes > 0")
    keyed = join_hot(placed, commit_table(blocks, f"{folder}/blocks"), ["space", "cell"], "_uses", "vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    members = keyed.where("home").withColumn("m", own("_homes")).withColumn("v", every("_visits"))
    visitors = keyed.withColumn("v", own("_visits")).withColumn("m", every("_homes"))
    keys = ["space", "cell", "m", "v"]
    columns = [F.col(c).alias(c) for c in (*keys, "vec_id", "unit", "copies")]

    def compare(members: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(visitors):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        counts, links = compare_block(members, visitors, similarity)
        some = counts > 0
        return pd.concat([
            pd.DataFrame({"a": visitors["vec_id"][some], "b": None, "n": counts[some]}),
            pd.DataFrame({"a": [a for a, _ in links], "b": [b for _, b in links], "n": None})]).astype("Int64")

    found = members.select(*columns).groupBy(keys).cogroup(visitors.select(*columns).groupBy(keys)).applyInPandas(
        compare, "a long, b long, n long")
    found = commit_table(found, f"{folder}/found")
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"), f"{folder}/groups")
    counts = found.where("n IS NOT NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    classes = distinct.select("content", "vec_id", "copies").join(counts, "vec_id", "left").join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "content", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    of_vectors = join_spread(units.select("vec_id", "content"), classes, "content", spread_by="vec_id")
    of_vectors = of_vectors.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return table.select(F.col("vec_id").cast("long").alias("vec_id")).join(of_vectors, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
