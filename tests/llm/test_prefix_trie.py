"""The trie of made-up conversations against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.prefix_trie import number_turns, prefix_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def made_up() -> list[tuple]:
    """Invented turns that branch often, with a long conversation, copies, nulls, empty texts and repeated rows."""
    rng = random.Random(11)
    rows = [(c, t, rng.choice(["user", "assistant"]) if t > 2 else "user", rng.choice(["hé", "yes"])) for c in range(40) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", f"same {t}") for c in range(100, 130) for t in range(4)]
    rows += [(200, t, "user", "again" if t % 3 else "") for t in range(150)] + [(201, t, "user", "again" if t % 3 else "") for t in range(149)]
    return [*rows, (300, None, None, None), (300, 1, "user", "hé"), (300, 1, "user", "hé"), (-7, 1, "user", "x" * 50_000), (None, 1, "user", "yes")]


def expected(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        said = tuple(t[2:] for t in sorted(turns[c]))
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
        ends[said].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    digest = {node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest() for node in members}
    rows = [(m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], digest[n]) for n, m in members.items()]
    return sorted(rows, key=str)


def test_subtree_sums_of_random_trees():
    rng = np.random.default_rng(2)
    for shape in ("bushy", "chain", "any"):
        n = 400
        parent = np.array([0] + [{"bushy": 0, "chain": k - 1, "any": int(rng.integers(max(0, k - 9), k))}[shape] for k in range(1, n)])
        depth = np.zeros(n, int)
        for k in range(1, n):
            depth[k] = depth[parent[k]] + 1
        order = np.argsort(depth, kind="stable")
        parent = np.argsort(order)[parent[order]]
        values, weight = rng.integers(0, 9, (2, n)), np.ones(n, np.int64)
        wanted = values.copy()
        for k in range(n - 1, 0, -1):
            wanted[:, parent[k]] += wanted[:, k]
            weight[parent[k]] += weight[k]
        assert (subtree_sums(parent, weight, values) == wanted).all()


@pytest.mark.parametrize("most", [20, 1 << 15])
def test_trie_follows_plain_python(spark, most):
    """With few nodes a task, the long conversation is cut by joins, several times."""
    rows = made_up()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns({c: F.lit("extra") for c in ("node", "parent", "depth", "part", "a")})
    known = spark.createDataFrame([(5,), (900,), (901,), (None,)], "conv_id long")
    found = prefix_trie(table, known, most=most).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, [900, 901])


def test_positions_go_on_over_partitions(spark):
    numbered = number_turns(spark.range(5000).selectExpr("id % 2 * 7 AS conv_id", "5000 - id AS turn", "'user' AS role", "cast(id AS string) AS text"))
    rows = numbered.collect()
    assert all(2500 - r.position == int(r.text) // 2 for r in rows) and len(rows) == 5000


def test_no_conversation(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long")).select(COLUMNS).collect()
    assert list(map(tuple, only)) == expected([], [4])
