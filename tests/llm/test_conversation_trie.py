"""The prefix tree against one built turn by turn, and subtree sums of odd trees."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from saldo.llm.conversation_trie import number_turns, prefix_trie
from saldo.llm.subtrees import subtree_sums
from saldo.operators.storage import Warehouse

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def conversations() -> list[tuple]:
    """Made-up conversations that share openings, with gaps, ties and NULLs."""
    rng = random.Random(8)
    rows = []
    for c in range(60):
        turns = [rng.choice("abc") * rng.randint(0, 2) for _ in range(rng.randint(1, 6))]
        rows += [(c, None if i == 0 and c % 3 == 0 else 2 * i, rng.choice(["user", None]) if i else "user", t or None) for i, t in enumerate(turns)]
    long = [(100, i, "user", "é" * (i % 3)) for i in range(300)]  # one conversation holds half of the turns
    rows += long + [(101, *r[1:]) for r in long[:250]] + [(102, 1, "user", "a"), (102, 1, "user", "a"), (102, 1, "user", "b"), (None, 1, "user", "a")]
    return [(*r, "clash") for r in rows]


def trie(rows, turnless):
    """The expected nodes, from each conversation's turns."""
    turns = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns[c].append((-1 if turn is None else turn, role or "", text or ""))
    full = {c: tuple(t[1:] for t in sorted(v)) for c, v in turns.items()} | {c: () for c in turnless}
    members = defaultdict(list)
    for c, v in sorted(full.items()):
        for depth in range(len(v) + 1):
            members[v[:depth]].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if full[c] == node).encode()).hexdigest()
    return [
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], ends(n)) for n, m in members.items()
    ]


def test_every_node_of_the_tree(spark):
    rows = conversations()
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    extra = spark.createDataFrame([(200,), (201,), (100,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie(df, extra).collect()]
    assert sorted(got, key=repr) == sorted(trie(rows, [200, 201]), key=repr)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    alone = prefix_trie(empty, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(5, 0, None, 1, 0, 1, 0)]


def test_positions_of_a_conversation_over_many_tasks(spark):
    rows = spark.range(5000).selectExpr("1L as conv_id", "5000 - id as turn", "'' as role", "'' as text").repartition(7)
    store = Warehouse.for_run(spark, "positions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_turns(rows, store)
        assert numbered.select("part").distinct().count() > 1
        assert numbered.where("position != turn").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_subtree_sums_of_chains_stars_and_random_trees(spark):
    rng = random.Random(2)
    parents = {0: None, 1: None, 2: None} | {i: i - 1 for i in range(3, 100)} | {i: 1 for i in range(100, 160)} | {i: rng.randrange(i) for i in range(160, 400)}
    sums = {i: i for i in parents}
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            sums[parents[i]] += sums[i]
    df = spark.createDataFrame([(i, p, i) for i, p in parents.items()], "node long, parent long, n long")
    assert {r[0]: r[1] for r in subtree_sums(df, ["n"], Warehouse.for_run(spark, "sums")).collect()} == sums
