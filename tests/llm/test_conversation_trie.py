"""The tree of conversations against one that lists every beginning.

All chat turns below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from voltlake.llm.conversation_trie import NODE, DoubleArray, build_tree
from voltlake.llm.tables import find_package

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_tree(rows: list[tuple], everyone: list[int] = ()) -> list[tuple]:
    convs = {c: [] for c in everyone}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(step[2:] for step in sorted(steps)) for c, steps in convs.items()}
    through: dict[tuple, list[int]] = {}
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            through.setdefault(convs[c][:d], []).append(c)
    out = []
    for node, members in through.items():
        below = [n for n in through if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in through if m)]
        saved = sum((len(through[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in members if convs[c] == node)
        out.append((members[0], len(node), through[node[:-1]][0] if node else None, len(members), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    out = []
    for c in range(150):
        out += [(c, t, rng.choice(["user", "assistant"]), rng.choice(["ok", "tell me more", "no  thanks\n"]), "x") for t in range(rng.randint(1, 5))]
    out += [(c, t, "user", "same words again", "x") for c in range(200, 260) for t in range(3)]  # one large group of copies
    out += [(300, t, "user", f"turn {t % 7}", "x") for t in range(90)]
    out += [(301, None, None, None, None), (301, 1, "user", "", None), (301, 1, "user", "", None), (None, 1, "user", "lost", None)]
    return out


@pytest.mark.parametrize("size", [20, 150, 1_000_000])
def test_equals_plain_tree(spark, rows, size):
    find_package(spark)
    everyone = spark.createDataFrame([(c,) for c in (7, 900, 901)], "conv_id bigint")
    got = build_tree(spark.createDataFrame(rows, SCHEMA), everyone, shard_size=size).select(*NODE).collect()
    assert sorted(map(tuple, got), key=str) == plain_tree(rows, [7, 900, 901])


def test_no_conversations(spark):
    find_package(spark)
    assert build_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_double_array_keeps_every_way():
    rng = np.random.default_rng(1)
    tree, ways, states = DoubleArray(4), {}, np.zeros(1, np.int64)
    for _ in range(4):
        parents = np.repeat(states, rng.integers(1, 9, len(states)))
        turns = np.concatenate([rng.choice(500, count, replace=False) for count in np.unique(parents, return_counts=True)[1]])
        parents = np.sort(parents)
        tree.add(parents, turns)
        states = tree.step(parents, turns)
        ways |= {(int(p), int(t)): int(s) for p, t, s in zip(parents, turns, states)}
        states = np.sort(states)
    assert len(set(ways.values())) == len(ways) and -1 not in ways.values()
    known = np.array([0, *ways.values()])
    for turn in range(0, 500, 7):
        got = tree.step(known, np.full(len(known), turn))
        assert [ways.get((int(s), turn), -1) for s in known] == got.tolist()
