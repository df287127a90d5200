"""Connected components of a link table, in Spark joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.files import commit_table
from marketlens.llm.joins import join_hot


def _smallest_neighbour(links: DataFrame, path: str) -> DataFrame:
    """Per node: the smallest of itself and its neighbours in (node, other), and how many neighbours it has."""
    return commit_table(links.groupBy("node").agg(
        F.least("node", F.min("other")).alias("root"), F.count("*").alias("uses")), path)


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link, and that to a node without any: its component's smallest."""
    uses = edges.select("node", F.lit(1).alias("links"), F.lit(0).alias("root")).union(
        edges.select("other", F.lit(0), F.lit(1)))
    return uses.groupBy("node").agg(F.sum("links").alias("links"), F.max("root").alias("root")).where("links + root > 1").isEmpty()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until each node is linked to its root alone: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The number
    of rounds grows with the logarithm of the longest chain.  Only nodes'
    smallest neighbours are joined back, and a hub's links are dealt over many
    tasks for that.
    """
    larger = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges, turn = commit_table(larger.where("node != other").distinct(), f"{folder}/links"), 0
    while not _settled(edges):
        step = f"{folder}/turn={turn}"
        both = edges.union(edges.select("other", "node"))
        rooted = join_hot(both, _smallest_neighbour(both, f"{step}/neighbours"), ["node"], "uses", "other")
        edges = rooted.where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        edges = commit_table(edges.where("node != other").distinct(), f"{step}/larger")
        roots = _smallest_neighbour(edges, f"{step}/roots")
        edges = join_hot(edges, roots, ["node"], "uses", "other").select(
            F.col("other").alias("node"), F.col("root").alias("other")).union(roots.select("node", F.col("root").alias("other")))
        edges = commit_table(edges.where("node != other").distinct(), f"{step}/links")
        turn += 1
    ends = edges.select("node", F.col("other").alias("component"))
    return ends.union(edges.select(F.col("other"), F.col("other")).distinct())


def spanning_links(hits: np.ndarray, ids: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a table of hits (ids x others) connects: about one per row and column, not one per hit."""
    links, root = set(), np.arange(len(others))
    for row in np.flatnonzero(hits.any(1)):
        shared = np.unique(root[hits[row]])
        links.update((int(ids[row]), int(others[x])) for x in shared)
        if len(shared) > 1:
            root[np.isin(root, shared)] = shared[0]
    return sorted(links)
