"""The prefix tree of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node.  A sequence is named by 128 bits
that combine a hash of each turn and its place, so a running aggregate over a
conversation yields the names of all its prefixes.  Sums over subtrees come from
parallel tree contraction (see :mod:`saldo.llm.subtrees`).
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.subtrees import subtree_sums
from saldo.operators.storage import Warehouse

# Ids that one row of a digest's input covers.
SPAN = 1000


def turn_order() -> list[Column]:
    """Turns by number, NULL first; equal numbers by role and text, of which only
    the beginning and a hash are compared."""
    return [F.asc_nulls_first("turn"), F.asc("role"), F.substring("text", 1, 64).asc(), F.xxhash64("text").asc()]


def number_turns(turns: DataFrame, store: Warehouse) -> DataFrame:
    """``turns`` with each turn's ``position`` in its conversation, from 1 on.

    Rows are sorted over the whole cluster, so a very long conversation is spread
    over many tasks.  Only conversations that reach over the end of a task need
    the number of turns before it, at most two rows a task.
    """
    placed = turns.repartitionByRange("conv_id", *turn_order()).withColumn("part", F.spark_partition_id())
    placed = store.stage(placed, "turns")
    here = Window.partitionBy("part", "conv_id").orderBy(*turn_order())
    numbered = placed.withColumn("position", F.row_number().over(here))
    parts = placed.groupBy("conv_id", "part").agg(F.count("part").alias("carried"))
    return carry_on(numbered, parts, F.sum, F.expr("position + carried"), "position")


def carry_on(df: DataFrame, parts: DataFrame, total, combined: Column, column: str) -> DataFrame:
    """Combine a running value with the ``total`` of the same conversation's earlier parts."""
    whole = Window.partitionBy("conv_id")
    split = parts.withColumn("n_parts", F.count("part").over(whole)).where("n_parts > 1")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    split = split.select("conv_id", "part", total("carried").over(earlier).alias("carried")).where("carried is not null")
    return df.join(F.broadcast(split), ["conv_id", "part"], "left").withColumn(column, F.when(F.col("carried").isNull(), F.col(column)).otherwise(combined)).drop("carried")


def digest_members(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids (``conv_id``) at each ``node``, ascending and joined by
    commas.  Ids are joined in spans first; the digest reads one span at a time."""
    span = F.floor(F.col("conv_id") / SPAN).alias("span")
    spans = members.groupBy("node", span).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done, names = [], []
            for now, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if now == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node is not None:
                        names.append(node)
                        done.append(digest.hexdigest())
                    node, digest = now, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(done, pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return spans.repartition("node").sortWithinPartitions("node", "span").select("node", "ids").mapInArrow(run, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) can name conversations without turns, which
    end at the root.  Returns for each node ``conv_id`` (the smallest that starts
    with it), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (over its subtree: code points of the last text, once for each
    conversation but one) and ``ends_sha256`` (digest of the conversations that end
    there).

    NULL roles and texts count as empty; NULL turns come first; repeated rows are
    repeated turns.  Rows with a NULL ``conv_id`` are left out.  Without any
    conversation there are no nodes.
    """
    store = Warehouse.for_run(turns.sparkSession, "trie")
    turns = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    everyone = turns.select("conv_id")
    everyone = (everyone if conversations is None else everyone.union(conversations.select("conv_id").where("conv_id is not null"))).distinct()

    numbered = number_turns(turns, store)
    one, two = F.xxhash64("position", "role", "text"), F.xxhash64(F.lit("second"), "text", "role", "position")
    hashed = store.stage(numbered.select("conv_id", "part", "position", F.length("text").cast("long").alias("chars"), one.alias("one"), two.alias("two")), "hashed")
    here = Window.partitionBy("part", "conv_id").orderBy("position")
    prefixes = hashed
    for half in ("one", "two"):
        parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor(half).alias("carried"))
        prefixes = prefixes.withColumn(f"name_{half}", F.bit_xor(half).over(here))
        prefixes = carry_on(prefixes, parts, F.bit_xor, F.col(f"name_{half}").bitwiseXOR(F.col("carried")), f"name_{half}")
    name = lambda depth, one, two: F.concat_ws(":", depth, one, two)
    before = name(F.col("position") - 1, F.col("name_one").bitwiseXOR(F.col("one")), F.col("name_two").bitwiseXOR(F.col("two")))
    prefixes = store.stage(prefixes.select("conv_id", F.col("position").alias("depth"), name("position", "name_one", "name_two").alias("node"), before.alias("parent"), "chars"), "prefixes")

    root = everyone.select("conv_id", F.lit(0).alias("depth"), F.lit("0:0:0").alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("chars"))
    reached = root.union(prefixes)
    nodes = reached.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), *[F.min(c).alias(c) for c in ("depth", "parent", "chars")]
    )
    children = reached.where("parent is not null").select("parent", "node").distinct().groupBy(F.col("parent").alias("node")).agg(F.count("node").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = store.stage(nodes, "nodes")

    own = [F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")]
    sums = subtree_sums(nodes.select("node", "parent", *own), ["n_leaves", "saved_tokens"], store)
    ends = reached.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node")
        .join(digest_members(ends), "node", "left")
        .join(above, "parent", "left")
        .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
