"""The prefix trie and the repair of conversations against brute force over made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import conversation_repair, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def _turns(spark, rows):
    """The rows with a further column that has a name of the result."""
    return spark.createDataFrame([(*r, "x") for r in rows], TURNS)


def _sorted(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [x[2:] for x in sorted(turns)] for conv, turns in talks.items()}


def _trie(talks):
    """Every node by following each conversation down from the root."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(talks.items()):
        ends[tuple(turns)].append(str(conv))
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = {node: [x for x in members if x[:len(node)] == node] for node in members}
    for node, convs in members.items():
        yield (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(x) == len(node) + 1 for x in below[node]), sum(len(below[x]) == 1 for x in below[node]),
            sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below[node] if x),
            hashlib.sha256(",".join(ends[node]).encode()).hexdigest())


def _made_up_talks(seed, convs=60, turns=6):
    rng = np.random.default_rng(seed)
    return [(int(c), t, "user" if t % 2 == 0 else "assistant", "hello there " * int(rng.integers(0, 3)))
            for c in rng.permutation(convs) * 7 for t in range(rng.integers(1, turns))]


@pytest.mark.parametrize("block", [3, 250_000])
def test_trie_equals_a_walk_over_all_beginnings(spark, folder, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_NODES", block)  # small blocks leave links for the joins
    rows = _made_up_talks(1) + [(5, None, None, None), (5, 0, "user", None), (5, 0, "user", None)]
    rows += [(10_000, t, "user", f"step {t}") for t in range(40)]
    everyone = spark.createDataFrame([(r[0],) for r in rows] + [(-3,), (9,)], "conv_id long")
    found = prefix_trie.build_trie(_turns(spark, rows), folder, everyone).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_trie({**_sorted(rows), -3: [], 9: []}), key=str)


def test_links_are_followed_within_a_block():
    # Node 0 with the leaves 1 and 2 below it, whose list leaves the block at the end.
    conv, depth = np.array([0, 0, 4]), np.array([0, 1, 1])
    to_conv, to_depth, to_side = np.array([[0, 0, 4], [9, 4, 0]]), np.array([[1, 1, 1], [1, 1, 0]]), np.array([[0, 1, 1], [0, 0, 1]])
    sums, end, begins = prefix_trie._shorten(conv, depth, to_conv, to_depth, to_side, [np.array([5, 1, 2])])
    assert sums[0].tolist() == [8, 3, 2, 0, 2, 0]
    assert set(end) == {3} and np.flatnonzero(begins).tolist() == [0]


def test_no_conversations_give_no_nodes(spark, folder):
    assert prefix_trie.build_trie(_turns(spark, []), folder).count() == 0


NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns):
    """(faults, cost, edits, repaired turns) by searching all repairs in order of cost and edits."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else "" if end in ".!?" else "truncated")
        seen.add(turn)
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, k, last, said = heapq.heappop(ways)
        if k == len(turns) and last in ("", "a"):
            return faults, cost, edits, said
        if (k, last) in done:
            continue
        done.add((k, last))
        chosen = [r for r in ("user", "assistant") if r[0] in NEXT[last]]
        for role in chosen:
            heapq.heappush(ways, (cost + 2, edits + "I", k, role[0], (*said, (role, ""))))
        if k < len(turns):
            (role, text), late = turns[k], faults[k] == "truncated"
            heapq.heappush(ways, (cost + 3, edits + "D", k + 1, last, said))
            if faults[k] in ("", "truncated"):
                for new in chosen:
                    heapq.heappush(ways, (cost + 2 + late, edits + "R", k + 1, new[0], (*said, (new, text))))
                if role[:1] and role[:1] in NEXT[last]:
                    heapq.heappush(ways, (cost + late, edits + "K", k + 1, role[:1], (*said, (role, text))))


def test_every_short_conversation_is_repaired_at_least_cost(spark):
    kinds = [("system", "Be kind."), ("user", "Hi."), ("user", "Hi"), ("assistant", "Yes!"), ("assistant", " \n"), ("tool", "42?")]
    talks = [t for n in range(1, 5) for t in itertools.product(kinds, repeat=n)]
    rng = np.random.default_rng(3)
    talks += [[(kinds[k][0], f"{j} {kinds[k][1]}") for j, k in enumerate(rng.integers(0, 6, 90))] for _ in range(20)]
    rows = [(c, 2 * t, role, text) for c, turns in enumerate(talks) for t, (role, text) in enumerate(turns)]
    for r in conversation_repair.report(_turns(spark, rows)).collect():
        turns = talks[r.conv_id]
        faults, cost, edits, said = _cheapest(turns)
        assert (r.cost, r.audit) == (cost, edits), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, said)).encode()).hexdigest()
        count, pairs = Counter(faults), zip(turns, turns[1:])
        assert (r.blank, r.duplicate, r.truncated, r.gaps) == (count["blank"], count["duplicate"], count["truncated"], len(turns) - 1)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)


def test_repaired_turns_of_odd_rows(spark):
    rows = [(1, None, None, "Yes."), (1, 0, "user", "So."), (1, 0, "user", "So."), (2, None, None, None), (3, 1, "assistant", "Well?")]
    found = conversation_repair.repaired_turns(_turns(spark, rows)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, "user", "Yes.", "R"), (1, 2, "assistant", "So.", "R"), (3, 1, "user", "", "I"), (3, 2, "assistant", "Well?", "K")]
    report = conversation_repair.report(_turns(spark, rows), spark.createDataFrame([(1,), (2,), (7,)], "conv_id long"))
    assert [tuple(r)[1:8] for r in report.orderBy("conv_id").collect()] == [
        (0, 0, 1, 0, 2, 7, "RRD"), (0, 1, 0, 0, 0, 3, "D"), (0, 0, 0, 0, 0, 0, "")]
    assert conversation_repair.report(_turns(spark, [])).count() == 0
