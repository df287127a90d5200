"""The trie of conversation beginnings, measured by the Euler-tour technique.

Conversations that begin with the same turns share nodes, down to where they
part.  Each node says how many conversations pass it and how many words are
saved below it if every shared turn is stored, or computed, only once.

A walk around the trie enters and leaves every node once.  These arcs form one
linked list: entering a node leads to its first child, leaving it to its next
sibling or back to the parent.  What lies in a node's subtree is what the list
passes between the node's two arcs, so two running sums along the list give the
leaves and savings of all subtrees at once, however deep the trie is.  The list
is ranked in two steps: tasks first shorten the stretches that lie in one range
of conversations, then Spark joins double the links among what is left.

A node is named by the smallest conversation that passes it and by its depth.

Nulls and odd input: a null role or text is empty; turns are ordered with nulls
first, and rows of one turn by their content; repeated rows are repeated turns;
other columns are ignored; no conversations at all give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.files import commit_table
from marketlens.llm.joins import join_hot
from marketlens.operators.ranking import global_rank

#: Nodes whose arcs a task links at once.
BLOCK_NODES = 250_000
#: Characters of a list of conversations that are joined before they go to the task that hashes the list.
_CHUNK = 1 << 16
_KEY = ["depth", "k1", "k2"]
_SUMS = ["leaves", "saved"]


def _passes(turns: DataFrame) -> DataFrame:
    """One row per conversation and node that it passes: the node's key, its parent's, the words of its last turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    compact = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = compact.withColumn("depth", F.row_number().over(ordered))
    return placed.select(
        "conv_id", "depth", "words",
        F.bit_xor(F.xxhash64("depth", "a", "b")).over(so_far).alias("k1"),
        F.bit_xor(F.xxhash64("b", "depth", "a")).over(so_far).alias("k2"),
        F.lead("depth").over(ordered).isNull().alias("last"),
    ).select(
        "*", *(F.lag(k, 1, 0).over(Window.partitionBy("conv_id").orderBy("depth")).alias(p) for k, p in (("k1", "p1"), ("k2", "p2"))))


def _joined(batches: Iterator[pa.RecordBatch], hashed: bool) -> Iterator[pa.RecordBatch]:
    """Join the ids of sorted (key, first, ids) rows per key, into strings of bounded length or into one hash."""
    key, first, held, size = None, None, [], 0
    digest, out = hashlib.sha256(), []

    def flush():
        nonlocal held, size
        if key is not None:
            out.append((*key, first, digest.hexdigest() if hashed else ",".join(held)))
        held, size = [], 0

    for batch in batches:
        for *now, at, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if now != key or (not hashed and size > _CHUNK):
                flush()
                key, first, digest = now, at, hashlib.sha256()
            elif hashed:
                digest.update(b",")
            if hashed:
                digest.update(ids.encode())
            else:
                held.append(ids)
                size += len(ids) + 1
        yield pa.RecordBatch.from_pylist([dict(zip(batch.schema.names, x)) for x in out], batch.schema)
        out.clear()
    flush()
    if out:
        yield pa.RecordBatch.from_pylist([dict(zip(batch.schema.names, x)) for x in out], batch.schema)


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    A hash must read its list in order, so neighbours are first joined to long
    strings in tasks that share even one node's list.
    """
    schema = "depth int, k1 long, k2 long, first long, ids string"
    rows = ends.select(F.col("depth").cast("int"), "k1", "k2", F.col("conv_id").alias("first"), F.col("conv_id").cast("string").alias("ids"))
    chunks = rows.repartitionByRange(*_KEY, "first").sortWithinPartitions(*_KEY, "first").mapInArrow(
        lambda b: _joined(b, hashed=False), schema)
    return chunks.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(
        lambda b: _joined(b, hashed=True), schema).select(*_KEY, F.col("ids").alias("ends_sha256"))


def _shorten(conv, depth, to_conv, to_depth, to_side, weights):
    """Follow the links of some nodes' arcs while they stay among these nodes.

    Arrays per node, sorted by conversation and depth; links and what follows
    have a row for entering and one for leaving.  Returns per arc the sums of
    the weights from it to the end of its stretch, the number of the arc that
    ends the stretch, and whether a stretch begins at the arc.
    """
    n = len(conv)
    starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
    owner = np.minimum(np.searchsorted(conv[starts], to_conv), len(starts) - 1)
    # A conversation's own nodes are consecutive, so depth gives the place.
    place = starts[owner] + to_depth - depth[starts[owner]]
    inside = np.clip(place, 0, n - 1)
    known = (place == inside) & (conv[inside] == to_conv) & (depth[inside] == to_depth) & (to_side >= 0)
    after = np.where(known, inside + n * to_side, 2 * n).ravel()
    begins = np.ones(2 * n + 1, bool)
    begins[after] = False
    # One more arc of no weight stands for the end; it follows itself.
    after = np.append(after, 2 * n)
    end = np.arange(2 * n + 1)
    sums = [np.concatenate([w, np.zeros(n + 1, np.int64)]) for w in weights]
    while (after < 2 * n).any():
        end = np.where(after < 2 * n, end[after], end)
        sums = [s + s[after] for s in sums]
        after = after[after]
    return [s[:-1] for s in sums], end[:-1], begins[:-1]


def _shorten_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_shorten`` over the sorted nodes of a task, in blocks that hold whole conversations."""
    held: list[pa.RecordBatch] = []

    def linked(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        col = {c: rows[c].to_numpy() for c in rows.column_names}
        conv, depth = col["conv_id"], col["depth"]
        to = [np.stack([col[f"enter_{x}"], col[f"leave_{x}"]]) for x in ("conv", "depth", "side")]
        sums, end, begins = _shorten(conv, depth, *to, [col["leaf"], col["own"]])
        n, out = len(conv), {"conv_id": conv, "depth": depth}
        for k, side in enumerate(("enter", "leave")):
            part = slice(k * n, k * n + n)
            out |= {f"{side}_{name}": s[part] for name, s in zip(_SUMS, sums)}
            out |= {f"{side}_{x}": t.ravel()[end[part]] for x, t in zip(("conv", "depth", "side"), to)}
            out[f"{side}_begins"] = begins[part]
        yield from pa.table(out).to_batches(10_000)

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_NODES:
            rows = pa.Table.from_batches(held)
            conv = rows["conv_id"].to_numpy()
            cut = int(np.searchsorted(conv, conv[-1]))
            if cut:
                yield from linked(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
    if sum(map(len, held)):
        yield from linked(pa.Table.from_batches(held))


_LINKED = "conv_id long, depth long, " + ", ".join(
    f"{s}_leaves long, {s}_saved long, {s}_conv long, {s}_depth long, {s}_side long, {s}_begins boolean" for s in ("enter", "leave"))


def _rank(stretches: DataFrame, folder: str) -> DataFrame:
    """Per stretch the sums from it to the end of the walk, by doubling the links until all have ended."""
    turn, place = 0, ["conv", "depth", "side"]
    while not (open_ends := stretches.where("to_side >= 0")).isEmpty():
        ahead = stretches.select(
            *(F.col(c).alias(f"to_{c}") for c in place), *(F.col(c).alias(f"more_{c}") for c in _SUMS), *(F.col(f"to_{c}").alias(f"next_{c}") for c in place))
        doubled = open_ends.join(ahead, [f"to_{c}" for c in place]).select(
            *place, *((F.col(c) + F.col(f"more_{c}")).alias(c) for c in _SUMS), *(F.col(f"next_{c}").alias(f"to_{c}") for c in place))
        stretches = commit_table(stretches.where("to_side < 0").select(*doubled.columns).union(doubled), f"{folder}/ranked={turn}")
        turn += 1
    return stretches.select(*place, *_SUMS)


def _subtree_sums(nodes: DataFrame, folder: str) -> DataFrame:
    """(conv_id, depth, leaves, saved) per node: the sums over its subtree, from its places in the walk."""
    ranked = global_rank(nodes.where("depth > 0").select("parent_conv_id", "depth", "conv_id"), [F.col("parent_conv_id"), F.col("depth"), F.col("conv_id")], "place")
    after = ranked.select((F.col("place") - 1).alias("place"), F.col("parent_conv_id").alias("p"), F.col("depth").alias("d"), F.col("conv_id").alias("next_conv"))
    siblings = ranked.join(after, "place").where("parent_conv_id = p AND depth = d").select("conv_id", "depth", "next_conv")
    has_child, has_next, inner = F.col("n_children") > 0, F.col("next_conv").isNotNull(), F.col("depth") > 0
    end = F.lit(-1)
    arcs = nodes.join(siblings, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), (~has_child).cast("long").alias("leaf"), "own",
        F.when(has_child, F.col("first_child")).otherwise(F.col("conv_id")).alias("enter_conv"),
        (F.col("depth") + has_child.cast("int")).cast("long").alias("enter_depth"),
        (~has_child).cast("long").alias("enter_side"),
        F.when(has_next, F.col("next_conv")).when(inner, F.col("parent_conv_id")).otherwise(end).alias("leave_conv"),
        F.when(has_next, F.col("depth")).otherwise(F.col("depth") - 1).cast("long").alias("leave_depth"),
        F.when(has_next, 0).when(inner, 1).otherwise(end).cast("long").alias("leave_side"))
    linked = commit_table(
        arcs.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(_shorten_rows, _LINKED), f"{folder}/linked")

    def side(name: str, number: int) -> DataFrame:
        return linked.where(f"{name}_begins").select(
            F.col("conv_id").alias("conv"), "depth", F.lit(number).cast("long").alias("side"), *(F.col(f"{name}_{c}").alias(c) for c in _SUMS),
            *(F.col(f"{name}_{c}").alias(f"to_{c}") for c in ("conv", "depth", "side")))

    ranks = _rank(commit_table(side("enter", 0).union(side("leave", 1)), f"{folder}/stretches"), folder)
    # Both arcs in one stretch: what follows the stretch cancels out.
    together = " AND ".join(f"enter_{c} = leave_{c}" for c in ("conv", "depth", "side"))
    apart = linked.where(f"NOT ({together})")
    for name in ("enter", "leave"):
        rest = ranks.select(*(F.col(c).alias(f"{name}_{c}") for c in ("conv", "depth", "side")), *(F.col(c).alias(f"rest_{c}") for c in _SUMS))
        apart = apart.join(rest, [f"{name}_{c}" for c in ("conv", "depth", "side")], "left")
        apart = apart.select("*", *((F.col(f"{name}_{c}") + F.coalesce(f"rest_{c}", F.lit(0))).alias(f"{name}_all_{c}") for c in _SUMS)).drop(*(f"rest_{c}" for c in _SUMS))
    return linked.where(together).select("conv_id", "depth", *((F.col(f"enter_{c}") - F.col(f"leave_{c}")).alias(c) for c in _SUMS)).union(
        apart.select("conv_id", "depth", *((F.col(f"enter_all_{c}") - F.col(f"leave_all_{c}")).alias(c) for c in _SUMS)))


def build_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names all conversations, for those without a
    turn; they end at the root.  Returns conv_id, depth, parent_conv_id,
    n_convs (conversations that begin with the node's turns), n_children,
    n_leaves and saved_tokens (over the subtree), and ends_sha256, a
    fingerprint of the ids of the conversations that end at the node.
    """
    passes = commit_table(_passes(turns), f"{folder}/passes")
    ids = passes.select("conv_id").where("depth = 1")
    ids = ids if conversations is None else conversations.select("conv_id").union(ids).distinct()
    idle = ids.join(passes.where("depth = 1"), "conv_id", "left_anti")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).alias("depth"), F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"), "conv_id", "n_convs",
        F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"), F.lit(0).cast("long").alias("own"))
    inner = passes.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("p1").alias("p1"), F.max("p2").alias("p2"), F.max("words").alias("words"))
    found = commit_table(root.union(inner.select(
        *_KEY, "conv_id", "n_convs", "p1", "p2", ((F.col("n_convs") - 1) * F.col("words")).alias("own"))), f"{folder}/found")

    children = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child"))
    counted = commit_table(found.join(children, _KEY, "left").fillna(0, ["n_children"]), f"{folder}/counted")
    parents = counted.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("uses"))
    below = join_hot(counted.where("depth > 0"), parents, ["depth", "p1", "p2"], "uses", "conv_id")
    columns = [*_KEY, "conv_id", "parent_conv_id", "n_convs", "n_children", "first_child", "own"]
    nodes = commit_table(below.select(*columns).union(
        counted.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)), f"{folder}/nodes")

    ends = passes.where("last").select("conv_id", *_KEY).union(idle.select("conv_id", F.lit(0), F.lit(0), F.lit(0)))
    nothing = hashlib.sha256().hexdigest()
    return nodes.join(_subtree_sums(nodes, folder), ["conv_id", "depth"]).join(_end_digests(ends), _KEY, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
