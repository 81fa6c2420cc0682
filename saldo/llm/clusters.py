"""Exact k-means over whole numbers, with a heap of bounds for each cluster.

The gap of a vector is how much farther its second nearest centroid is than its
own.  While centroids have moved less than that, the vector cannot change its
cluster.  Vectors are kept in blocks.  In a block, each cluster has a heap of the
gaps of its vectors, offset by how far centroids had drifted when a vector was
scanned.  Each round pops the vectors whose gap the drift has used up, compares
them with all centroids and pushes them back; all others are left alone.

All distances and means are exact, so the result does not depend on how rows are
partitioned.  Tasks report changes of sums and counts for each cluster only.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.storage import Warehouse

# Vectors in a block; its heaps travel with it.
BLOCK = 4096
# Components are limited to this size, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
# Gaps are compared with this much to spare, as square roots are rounded.
SPARE = 1e-3
# Rounds after which the blocks are written, which bounds what a lost executor costs.
WRITTEN = 5

STATE = "ids array<bigint>, vectors array<int>, gaps array<double>, members array<int>, ends array<int>, change array<bigint>"


def whole(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Components as whole numbers: floor(scale * x)."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each vector to each centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def state(ids, vectors, heaps, change) -> pa.RecordBatch:
    """One block.  ``heaps`` has the heap of each cluster, then that of vectors
    without one; ``change`` is added to the sums and counts of the clusters."""
    ends = np.cumsum([len(h) for h in heaps])
    both = [x for h in heaps for x in h]
    gaps, members = np.array([g for g, _ in both], np.float64), np.array([m for _, m in both], np.int32)
    columns = [ids, vectors.astype(np.int32).ravel(), gaps, members, ends.astype(np.int32), change.ravel()]
    one = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]
    return pa.RecordBatch.from_arrays(one, ["ids", "vectors", "gaps", "members", "ends", "change"])


def start(kept: DataFrame, clusters: int, size: int, scale: float) -> DataFrame:
    """Blocks of vectors that have no cluster yet."""

    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                piece = batch.slice(at, BLOCK)
                vectors = whole(piece.column("vector").flatten().to_numpy(zero_copy_only=False), scale)
                heap = [(-np.inf, i) for i in range(piece.num_rows)]
                yield state(piece.column("vec_id"), vectors, [[] for _ in range(clusters)] + [heap], np.zeros(0, np.int64))

    return kept.mapInArrow(pack, STATE)


def unpack(block: dict, size: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The vectors of a block, and the gaps and members of each heap."""
    gaps, members, ends = (block[n].values.to_numpy() for n in ("gaps", "members", "ends"))
    return block["vectors"].values.to_numpy().reshape(-1, size), list(zip(np.split(gaps, ends[:-1]), np.split(members, ends[:-1])))


def rescan(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Assign the vectors whose gap has expired to their nearest centroid."""
    clusters, size = centroids.shape

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = {n: batch.column(n)[row] for n in batch.schema.names}
                vectors, heaps = unpack(block, size)
                change = np.zeros((clusters, size + 1), np.int64)
                heaps = [list(zip(gaps.tolist(), members.tolist())) for gaps, members in heaps]
                popped, before = [], []
                for cluster, heap in enumerate(heaps):
                    while heap and heap[0][0] <= drift[cluster] + SPARE:
                        popped.append(heappop(heap)[1])
                        before.append(cluster)
                if popped:
                    x = vectors[popped].astype(np.int64)
                    far = distances(x, centroids)
                    now = far.argmin(axis=1)  # of equal ones the first
                    roots = np.sqrt(np.sort(far, axis=1)[:, :2])
                    gaps = roots[:, 1] - roots[:, 0] if clusters > 1 else np.full(len(x), np.inf)
                    for gap, member, cluster in zip((gaps + drift[now]).tolist(), popped, now.tolist()):
                        heappush(heaps[cluster], (gap, member))
                    counted = np.column_stack([x, np.ones(len(x), np.int64)])
                    moved = now != before
                    np.add.at(change, now[moved], counted[moved])
                    left = moved & (np.array(before) < clusters)
                    np.subtract.at(change, np.array(before)[left], counted[left])
                yield state(block["ids"].values, vectors, heaps, change)

    return blocks.mapInArrow(run, STATE)


def assigned(blocks: DataFrame, centroids: np.ndarray, kind: str) -> DataFrame:
    """Each vector's cluster and squared distance."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = {n: batch.column(n)[row] for n in batch.schema.names}
                vectors, heaps = unpack(block, centroids.shape[1])
                cluster = np.zeros(len(vectors), np.int64)
                for number, (_, members) in enumerate(heaps):
                    cluster[members] = number
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([block["ids"].values, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.select("ids", "vectors", "gaps", "members", "ends").mapInArrow(run, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: float = 1024, seed: int = 3, column: str = "embedding"
) -> DataFrame:
    """Cluster the vectors with exactly ``size`` finite components, each taken as
    the whole number floor(``scale`` * x) and limited to 2**27 either way.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed``:``vec_id``.  Each round assigns every vector to its nearest centroid (of
    equally near ones the first) and moves each centroid to the floor of its
    vectors' mean; one without vectors stays.  At last vectors are assigned again.

    ``vectors`` has ``vec_id`` (a long) and the array ``column``.  Returns for each
    vector ``vec_id``, ``cluster``, its squared ``distance``, ``cluster_inertia`` and
    ``inertia`` (distances summed over its cluster and over all) and ``centroid``.
    Other vectors are left out; no vector gives no rows, and fewer vectors than
    ``clusters`` as many clusters.  Rows that repeat a ``vec_id`` count separately.
    """
    store = Warehouse.for_run(vectors.sparkSession, "clusters")
    x = F.col(column).cast("array<double>")
    wrong = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    kept = vectors.where(F.coalesce((F.size(column) == size) & ~wrong, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("vector"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "vector").limit(clusters).select(F.col("vector").cast("array<double>")).collect()
    centroids = whole(np.array([r[0] for r in first]).reshape(-1, size), scale)
    clusters = len(centroids)
    if not clusters:
        empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<bigint>"
        return vectors.sparkSession.createDataFrame([], empty)

    totals, drift = np.zeros((clusters, size + 1), np.int64), np.zeros(clusters + 1)
    blocks, held = start(kept, clusters, size, scale), []
    for turn in range(rounds + 1):
        blocks = rescan(blocks, centroids, drift)
        if turn % WRITTEN == WRITTEN - 1:
            blocks = store.stage(blocks, "blocks")
        else:
            held.append(blocks.persist())
        # One sum for each component of each centroid.
        for r in blocks.select(F.posexplode("change")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
            totals.flat[r["pos"]] += r["n"]
        for old in held[:-1]:
            old.unpersist()
        held = held[-1:]
        if turn < rounds:
            counts = totals[:, -1:]
            moved = np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)
            steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
            others = [np.delete(steps, c).max(initial=0) for c in range(clusters)]
            drift[:-1] += steps + others
            centroids = moved

    rows = store.stage(assigned(blocks, centroids, "long"), "assigned")
    for old in held:
        old.unpersist()
    sums = {r[0]: r[1] for r in rows.groupBy("cluster").agg(F.sum("distance")).collect()}
    known = [(c, sums[c], sum(sums.values()), centroids[c].tolist()) for c in sums]
    summary = vectors.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<bigint>")
    return rows.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
