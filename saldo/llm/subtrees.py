"""Sums over all subtrees of a forest, by parallel tree contraction.

Two kinds of steps take turns.  Compress takes out all unary chains: nodes with a
single child point to that child, and pointers are joined with each other, which
doubles their reach, until they lead out of the chain.  Rake takes off all
leaves and adds their sums to their parents.  After a compress, more than half of
the nodes are leaves, so the number of steps grows with the logarithm of the
tree's size, however deep it is.  At last the chains are put back, newest
first, and their nodes get the sum of the node below plus what lies between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.storage import Warehouse


def subtree_sums(nodes: DataFrame, values: list[str], store: Warehouse) -> DataFrame:
    """Sum ``values`` over the subtree of each node, itself included.

    ``nodes`` has ``node``, its ``parent`` (NULL for a root) and the whole numbers
    ``values``, never NULL.  Returns ``node`` and the sums under the same names.
    Each step is written to the shared folder.
    """
    above = [f"above_{v}" for v in values]  # sums of the nodes taken out between a node and its parent
    live = store.stage(nodes.select("node", "parent", *values, *[F.lit(0).cast("long").alias(a) for a in above]), "live")
    totals, chains = [], []
    while not live.isEmpty():
        chain = unary_chains(live, values, store)
        if not chain.isEmpty():
            chains.append(chain)
            live = store.stage(without_chains(live, chain, values), "live")
        leaves = live.join(live.select(F.col("parent").alias("node")), "node", "left_anti")
        leaves = store.stage(leaves, "leaves")
        totals.append(leaves.select("node", *values))
        raked = leaves.groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(v) + F.col(a)).alias(f"raked_{v}") for v, a in zip(values, above)])
        grown = [(F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values]
        left = live.join(leaves.select("node"), "node", "left_anti").join(raked, "node", "left")
        live = store.stage(left.select("node", "parent", *grown, *above), "live")

    known = nodes.select("node", *values).limit(0)
    for part in totals:
        known = known.union(part)
    for chain in reversed(chains):
        below = known.select(F.col("node").alias("next"), *[F.col(v).alias(f"below_{v}") for v in values])
        back = chain.join(below, "next").select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])
        known = store.stage(known.union(back), "known")
    return known


def unary_chains(live: DataFrame, values: list[str], store: Warehouse) -> DataFrame:
    """Every node with a parent and a single child: the first node below its
    chain as ``next``, and the sums from the node down to that one."""
    child = [F.min("node").alias("next"), *[F.min(F.col(f"above_{v}")).alias(f"skipped_{v}") for v in values]]
    single = live.groupBy(F.col("parent").alias("node")).agg(F.count("node").alias("children"), *child).where("children = 1")
    sums = [(F.col(v) + F.col(f"skipped_{v}")).alias(v) for v in values]
    tops = ["parent", *[f"above_{v}" for v in values]]
    chain = store.stage(live.where("parent is not null").join(single, "node").select("node", "next", *sums, *tops), "chain")
    while True:
        further = chain.select(F.col("node").alias("next"), F.col("next").alias("far"), *[F.col(v).alias(f"far_{v}") for v in values])
        if chain.join(further, "next", "left_semi").isEmpty():
            return chain
        sums = [(F.col(v) + F.coalesce(f"far_{v}", F.lit(0))).alias(v) for v in values]
        chain = store.stage(chain.join(further, "next", "left").select("node", F.coalesce("far", "next").alias("next"), *sums, *tops), "chain")


def without_chains(live: DataFrame, chain: DataFrame, values: list[str]) -> DataFrame:
    """Link the node below each chain with the one above it."""
    inside = chain.select("node")
    tops = chain.join(inside.select(F.col("node").alias("parent")), "parent", "left_anti")
    tops = tops.select(F.col("next").alias("node"), F.col("parent").alias("up"), *[(F.col(v) + F.col(f"above_{v}")).alias(f"up_{v}") for v in values])
    left = live.join(inside, "node", "left_anti").join(tops, "node", "left")
    return left.select("node", F.coalesce("up", "parent").alias("parent"), *values, *[F.coalesce(f"up_{v}", f"above_{v}").alias(f"above_{v}") for v in values])
