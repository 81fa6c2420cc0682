"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature is 32 minima of 16 bits.  It is cut into 8 chunks of 4 minima.  If
two signatures differ in at most 15 minima, then in some chunk at most one
minimum differs (pigeonhole).  So each chunk is indexed four times, leaving
out one minimum each time, and every such pair meets under some key.  Pairs
that share 80 % of their shingles miss each other about once in a million.

Pairs that meet are confirmed on their full shingle sets.  Documents with
equal sets are one class and are compared once.  Under a key, every class is
compared with one hub first, not with all others.  Classes that this leaves
outside the hub's component are then compared with all classes of the hub, in
blocks of bounded size, and a block reports no more links than it has members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.components import components
from saldo.llm.texts import add_columns, hash_phrases, hash_words, inside_texts, mix, text_of_word
from saldo.operators.storage import Warehouse

CHUNKS, CHUNK = 8, 4
SEEDS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)
# Members of a block, and shingles that are compared at a time.
BLOCK = 500
SLAB = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin
    (one more entry than texts).  Fewer words than ``width`` are one shingle."""
    words, firsts = hash_words(texts, lower=True)
    whole = inside_texts(firsts, width)
    hashes = [hash_phrases(words, width)[whole]]
    owners = [text_of_word(firsts)[: len(whole)][whole]]
    counts = np.diff(firsts)
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        hashes.append(hash_phrases(words, n)[firsts[short]] if len(short) else np.empty(0, np.uint64))
        owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[fresh], np.searchsorted(owners[fresh], np.arange(len(counts) + 1))


def signatures(batch: pa.RecordBatch, width: int) -> dict:
    """Per text: set size, a 128-bit digest of the set and index keys."""
    hashes, begins = shingle_sets(batch.column("text"), width)
    sizes = np.diff(begins)
    full = np.flatnonzero(sizes)
    at = begins[full]
    rows = np.zeros((len(full), len(SEEDS)), np.uint64)
    digest = np.zeros((len(full), 2), np.int64)
    if len(full):
        for i, seed in enumerate(SEEDS):
            rows[:, i] = mix(np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, at)) >> np.uint64(48)
        digest[:, 0] = np.add.reduceat(mix(hashes), at).view(np.int64)
        digest[:, 1] = np.add.reduceat(mix(hashes ^ SEEDS[0]), at).view(np.int64)
    keys = np.zeros((len(full), len(SEEDS)), np.uint64)
    for i in range(len(SEEDS)):
        keys[:, i] = i
        for j in range(i // CHUNK * CHUNK, (i // CHUNK + 1) * CHUNK):
            if j != i:
                keys[:, i] = keys[:, i] << np.uint64(16) | rows[:, j]

    def per_text(values: np.ndarray) -> pa.Array:
        out = np.zeros(len(sizes), values.dtype)
        out[full] = values
        return pa.array(out, mask=sizes == 0)

    ends = np.cumsum(np.append(0, (sizes > 0) * len(SEEDS))).astype(np.int32)
    return {
        "n_shingles": pa.array(sizes),
        "set_a": per_text(digest[:, 0]),
        "set_b": per_text(digest[:, 1]),
        "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel())),
    }


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts share ``percent`` of their shingles."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))

    def share(batch: pa.RecordBatch) -> dict:
        a, begins_a = shingle_sets(batch.column("text"), width)
        b, begins_b = shingle_sets(batch.column("other"), width)
        sizes = np.diff(begins_a) + np.diff(begins_b)
        owners = np.concatenate([text_of_word(begins_a), text_of_word(begins_b)])
        both = np.concatenate([a, b])
        order = np.lexsort((both, owners))
        both, owners = both[order], owners[order]
        twice = (both[1:] == both[:-1]) & (owners[1:] == owners[:-1])
        common = np.bincount(owners[1:][twice], minlength=len(sizes))
        return {"linked": pa.array(100 * common >= percent * (sizes - common))}

    return add_columns(pairs.join(one, "a").join(two, "b"), "linked boolean", share, keep=["a", "b"]).where("linked").select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share ``percent`` of their ``width``-word shingles.

    ``docs`` has ``doc_id`` and ``text``.  Returns per row ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``
    (whether that is its own).  Words stand between blanks; A-Z equals a-z.
    NULL and empty texts link with nothing.  Rows with the same ``doc_id`` count
    as one document; a NULL ``doc_id`` links with nothing and is kept.
    """
    store = Warehouse.for_run(docs.sparkSession, "near")
    docs = docs.select("doc_id", "text")
    added = "n_shingles long, set_a long, set_b long, keys array<bigint>"
    signed = store.stage(add_columns(docs, added, lambda batch: signatures(batch, width), keep=["doc_id"]), "signed")

    named = signed.where("n_shingles > 0 and doc_id is not null")
    classes = store.stage(
        named.groupBy("set_a", "set_b").agg(
            F.min("doc_id").alias("leader"),
            F.first("keys").alias("keys"),
        ),
        "classes",
    )
    index = classes.select(F.explode("keys").alias("key"), "leader")
    shared = index.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = store.stage(index.join(shared, "key"), "met")
    # A hub is the class that meets most others: the text that edited copies
    # were made from, as each edit costs a copy some of its keys.
    degrees = met.groupBy("leader").agg(F.sum("n").alias("degree"))
    hubs = met.join(degrees, "leader").groupBy("key").agg(F.min(F.struct(-F.col("degree"), "leader"))["leader"].alias("hub"))
    met = store.stage(met.join(hubs, "key").select("key", "leader", "hub"), "hubs")
    spokes = store.stage(ordered_pairs(met.where("leader != hub"), "leader", "hub"), "spokes")
    compared = met.select(F.col("leader").alias("doc_id")).distinct()
    texts = store.stage(docs.join(compared, "doc_id", "left_semi"), "texts")
    links = store.stage(confirm(spokes, texts, width, percent), "confirmed")

    links = links.union(store.stage(links_across(met, components(links, store), texts, width, percent), "across"))
    # Rows of one document with different texts lead different classes.
    joined = signed.join(classes.select("set_a", "set_b", "leader"), ["set_a", "set_b"], "left").select("doc_id", "n_shingles", "leader")
    labels = components(links.union(named_twice(joined)), store)
    label = F.coalesce("component", "leader", "doc_id")
    return (
        joined.join(labels, F.col("leader") == F.col("node"), "left")
        .withColumn("component_id", label)
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
        .select("doc_id", "n_shingles", "component_id", "kept")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without all but one document of each group, all columns kept.  Of
    rows with the same ``doc_id`` one stays."""
    dropped = near_duplicates(docs, width, percent).where("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).union(left.where("doc_id is null"))


def named_twice(joined: DataFrame) -> DataFrame:
    """Links between the classes that one ``doc_id`` belongs to."""
    lows = joined.where("doc_id is not null and leader is not null").groupBy("doc_id").agg(F.min("leader").alias("a"), F.max("leader").alias("b"))
    return lows.where("a != b").select("a", "b")


def ordered_pairs(df: DataFrame, one: str, two: str) -> DataFrame:
    return df.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()


def links_across(met: DataFrame, labels: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between classes that share a hub but not a component."""
    members = met.select("hub", "leader").distinct().join(labels, F.col("leader") == F.col("node"), "left")
    members = members.select("hub", "leader", F.coalesce("component", "leader").alias("component"))
    # Members in the hub's own component are linked already: they are compared
    # with the others, but not with each other.  Two members are the hub and a
    # class that was compared with it.
    parts = members.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("hub") == F.col("leader")).alias("own"))
    groups = (
        parts.groupBy("hub")
        .agg(
            F.max(F.when(F.col("own"), F.col("component"))).alias("main"),
            F.sum(F.when(F.col("own"), F.col("n"))).alias("n_main"),
            F.sum(F.when(~F.col("own"), F.col("n"))).alias("n_apart"),
        )
        .where("n_apart > 0 and n_main + n_apart > 2")
        .select("hub", "main", *[F.ceil(F.col(n) / BLOCK).cast("int").alias(name) for n, name in (("n_apart", "few"), ("n_main", "many"))])
    )
    # Blocks are numbered from 0, those of the hub's component last.  Every block
    # of the others meets every block in one group.
    placed = members.join(groups, "hub").withColumn("apart", F.col("component") != F.col("main"))
    mine = F.when(F.col("apart"), F.pmod(F.xxhash64("leader"), F.col("few"))).otherwise(F.col("few") + F.pmod(F.xxhash64("leader"), F.col("many"))).cast("int")
    last = F.when(F.col("apart"), F.col("few") + F.col("many")).otherwise(F.col("few")) - 1
    others = F.filter(F.sequence(F.lit(0), last), lambda y: y != F.col("mine"))
    placed = placed.withColumn("mine", mine).withColumn("other", F.explode(others))
    placed = placed.select("hub", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), F.col("leader").alias("doc_id"), "component")
    kind = met.schema["leader"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        ids, at = group.column("doc_id"), spanning_links(group, width, percent)
        return pa.table({"a": ids.take(pa.array(at)), "b": ids}).filter(pa.array(at != np.arange(len(at))))

    return placed.join(texts, "doc_id").groupBy("hub", "one", "two").applyInArrow(compare, f"a {kind}, b {kind}")


def spanning_links(group: pa.Table, width: int, percent: int) -> np.ndarray:
    """For each row the first row that it can reach over links."""
    hashes, begins = shingle_sets(group.column("text"), width)
    owners, sizes = text_of_word(begins), np.diff(begins)
    _, column, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = counts > 1
    column, owners = (np.cumsum(shared) - 1)[column[shared[column]]], owners[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(shared.sum()), SLAB):
        lo, hi = np.searchsorted(column, [low, low + SLAB])
        held = np.zeros((len(sizes), SLAB), np.float32)
        held[owners[lo:hi], column[lo:hi] - low] = 1
        common += held @ held.T
    _, component = np.unique(group.column("component").to_numpy(), return_inverse=True)
    linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) | (component[:, None] == component)
    first, before = np.arange(len(sizes)), None
    while before is None or (first != before).any():
        before, first = first, np.where(linked, first, len(sizes)).min(axis=1)
    return first
