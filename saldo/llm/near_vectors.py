"""Near-duplicate vectors by NN-descent.

Every distinct vector keeps a list of its nearest neighbours.  First lists come
from vectors that stand next to each other when sorted by random hyperplanes.
Then the neighbours of each vector are compared with each other, round by
round, until hardly any link is new.  A list full of links may grow to twice
its length.  Links join vectors into components.

A group of very many near copies has more links than any list.  So links are
counted within the components: small ones by comparing all their members, large
ones by rings around their mean direction.  Two vectors whose angles to the mean
add up to less than the limit are linked for certain and only counted; the
others are compared in blocks, which report counts, not pairs.

An audit compares a bounded sample with all vectors.  If components miss too
many of its links, more hyperplanes are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.components import components
from saldo.operators.storage import Warehouse

# Neighbours in a list, and vectors that are compared at a time for the first lists.
WIDTH, RUN = 10, 256
# Hyperplanes that vectors are sorted by, and sorted orders for each seed.
PLANES, ORDERS = 48, 4
# Rows of a block of vectors; a component of more is cut into rings and blocks.
BLOCK = 512
# Rings of a component up to the limit of the angle between linked vectors.
RINGS = 16
# Vectors that the audit compares with all others.
AUDITED = 1024


def usable(column: Column) -> Column:
    """Whether a vector has a direction: no NULL, NaN or infinite component, and not zero."""
    wrong = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong & F.exists(column, lambda x: x != 0), F.lit(False))


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def by_length(batch: pa.RecordBatch | pa.Table, column: str = "vector") -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length, and their vectors as unit rows."""
    vectors = batch.column(column)
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, units(vectors.take(pa.array(rows)))


def numbers(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return batch.column(column).to_numpy() if isinstance(batch, pa.Table) else batch.column(column).to_numpy(zero_copy_only=False)


def sorted_neighbours(points: DataFrame, probes: list[list[float]], seed: int) -> DataFrame:
    """Nearest neighbours among vectors that lie on the same side of random
    hyperplanes.  Each plane halves ``probes``, a sample of the vectors."""

    def place(batches):
        for batch in batches:
            keys = np.zeros((batch.num_rows, ORDERS), np.int64)
            for rows, x in by_length(batch):
                planes = np.random.default_rng([seed, x.shape[1]]).standard_normal((x.shape[1], ORDERS * PLANES))
                known = np.array([p for p in probes if len(p) == x.shape[1]]).reshape(-1, x.shape[1])
                cut = np.median(known @ planes, axis=0) if len(known) else 0
                keys[rows] = (x @ planes > cut).reshape(len(rows), ORDERS, PLANES) @ (1 << np.arange(PLANES)[::-1])
            for order in range(ORDERS):
                columns = [pa.array(np.full(batch.num_rows, order)), pa.array(keys[:, order])]
                yield pa.RecordBatch.from_arrays([*columns, *batch.columns], ["order", "side", *batch.schema.names])

    def compare(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, RUN):
                run = batch.slice(at, RUN)
                ids = numbers(run, "point")
                for rows, x in by_length(run):
                    near = x @ x.T
                    np.fill_diagonal(near, -2)
                    best = np.argsort(-near, axis=1, kind="stable")[:, : min(WIDTH, len(rows) - 1)]
                    yield pairs(np.repeat(ids[rows], best.shape[1]), ids[rows][best].ravel(), np.take_along_axis(near, best, 1).ravel())

    kind = points.schema["vector"].dataType.simpleString()
    placed = points.select("point", "vector").mapInArrow(place, f"order long, side long, point long, vector {kind}")
    # Sorting cuts a crowd of near copies into runs as it does all others.
    keys = ["order", F.size("vector"), "side", F.xxhash64("point", "order")]
    return placed.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(compare, PAIRS)


PAIRS = "point long, other long, near float"


def pairs(points: np.ndarray, others: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(points), pa.array(others), pa.array(near.astype(np.float32))], ["point", "other", "near"])


def nearest(found: DataFrame, least: float) -> DataFrame:
    """Each point's list: its ``WIDTH`` nearest neighbours, twice as many if
    they are links."""
    order = Window.partitionBy("point").orderBy(F.desc("near"), "other")
    ranked = found.withColumn("place", F.dense_rank().over(order)).where(f"place <= {2 * WIDTH}")
    return ranked.where((F.col("place") <= WIDTH) | (F.col("near") >= least)).groupBy("point", "other").agg(F.max("near").alias("near"))


def neighbours_of_neighbours(lists: DataFrame, points: DataFrame, least: float) -> DataFrame:
    """Compare all vectors in a list, and those in whose lists its owner is, with
    each other.  Only pairs better than what one of them has come back."""
    back = lists.select(F.col("other").alias("centre"), F.col("point").alias("member"))
    some = Window.partitionBy("centre").orderBy(F.xxhash64("centre", "member"), "member")
    back = back.withColumn("place", F.row_number().over(some)).where(f"place <= {WIDTH}").drop("place")
    own = points.select(F.col("point").alias("centre"), F.col("point").alias("member"))
    members = lists.select(F.col("point").alias("centre"), F.col("other").alias("member")).union(back).union(own).distinct()
    # A list that cannot grow any more takes no new neighbours.
    full = F.sum(F.when(F.col("near") >= least, 1).otherwise(0)) >= 2 * WIDTH
    worst = lists.groupBy("point").agg(F.when(full, 2.0).when(F.count("near") < WIDTH, -2.0).otherwise(F.min("near")).alias("worst"))
    known = points.join(worst, "point", "left").select(F.col("point").alias("member"), "vector", F.coalesce("worst", F.lit(-2.0)).alias("worst"))
    groups = members.join(known, "member").groupBy("centre").agg(F.collect_list(F.struct("member", "worst", "vector")).alias("m"))

    def compare(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, RUN):
                lists = batch.column("m").slice(at, RUN)
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
                flat = lists.flatten()
                ids, worst = (flat.field(n).to_numpy(zero_copy_only=False) for n in (0, 1))
                # Lists are compared side by side, filled up with a row of zeros.
                x = units(flat.field(2))
                x = np.vstack([x, np.zeros(x.shape[1])])
                at_most = np.arange(sizes.max())
                rows = np.where(at_most < sizes[:, None], (np.cumsum(sizes) - sizes)[:, None] + at_most, len(flat))
                near = np.einsum("gik,gjk->gij", x[rows], x[rows], optimize=True)
                better = near > np.append(worst, 2.0)[rows][:, :, None]
                better &= (rows < len(flat))[:, None, :] & (rows[:, :, None] != rows[:, None, :])
                g, i, j = np.nonzero(better)
                yield pairs(ids[rows[g, i]], ids[rows[g, j]], near[g, i, j])

    def run(batches):
        for batch in batches:  # only vectors of one length are compared
            lengths = batch.column("length")
            yield from compare(batch.filter(pa.compute.equal(lengths, n)) for n in lengths.unique())

    return groups.select("m", F.size(F.col("m")[0]["vector"]).alias("length")).mapInArrow(run, PAIRS)


def audit(labelled: DataFrame, least: float) -> float:
    """The share of a sample's links, found by comparing it with all vectors, that
    lie within components."""
    probes = labelled.orderBy(F.xxhash64("point"), "point").limit(AUDITED).select("point", "component", "vector").toArrow()

    def count(batches):
        known = {x.shape[1]: (rows, x) for rows, x in by_length(probes)} if probes.num_rows else {}
        for batch in batches:
            linked = inside = 0
            for rows, x in by_length(batch):
                if x.shape[1] in known:
                    at, y = known[x.shape[1]]
                    near = (y @ x.T >= least) & (numbers(probes, "point")[at][:, None] != numbers(batch, "point")[rows])
                    linked += int(near.sum())
                    inside += int((near & (numbers(probes, "component")[at][:, None] == numbers(batch, "component")[rows])).sum())
            yield pa.RecordBatch.from_arrays([pa.array([linked]), pa.array([inside])], ["linked", "inside"])

    total = labelled.select("point", "component", "vector").mapInArrow(count, "linked long, inside long").agg(F.sum("linked"), F.sum("inside")).first()
    return total[1] / total[0] if total[0] else 1.0


def count_small(members: DataFrame, least: float) -> DataFrame:
    """Links of each point, in components of at most ``BLOCK`` points."""
    buckets = members.count() // BLOCK + 1

    def compare(group: pa.Table) -> pa.Table:
        links = np.zeros(group.num_rows, np.int64)
        component, copies = numbers(group, "component"), numbers(group, "copies")
        for rows, x in by_length(group):
            linked = (x @ x.T >= least) & (component[rows][:, None] == component[rows])
            np.fill_diagonal(linked, True)
            links[rows] = linked @ copies[rows]
        return pa.table({"point": group.column("point"), "links": links})

    bucket = F.pmod(F.xxhash64("component"), F.lit(buckets)).alias("bucket")
    return members.select("point", "component", "copies", "vector", bucket).groupBy("bucket").applyInArrow(compare, "point long, links long")


def count_large(members: DataFrame, least: float, store: Warehouse) -> DataFrame:
    """Links of each point, in components of more than ``BLOCK`` points."""
    step = (np.arccos(least) - 1e-6) / RINGS
    mean = Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>")))
    middles = members.groupBy("component").agg(vector_to_array(mean).alias("middle"))

    def measure(batches):
        for batch in batches:
            ring = np.zeros(batch.num_rows, np.int32)
            for rows, x in by_length(batch):
                middle = batch.column("middle").take(pa.array(rows)).flatten().to_numpy().reshape(x.shape)
                size = np.linalg.norm(middle, axis=1)
                ring[rows] = np.arccos(np.clip((x * middle).sum(axis=1) / np.where(size > 0, size, 1), -1, 1)) / step
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(ring)], [*names, "ring"])

    names = ["point", "component", "copies", "vector"]
    kind = members.schema["vector"].dataType.simpleString()
    ringed = members.join(middles, "component").select(*names, "middle")
    ringed = store.stage(ringed.mapInArrow(measure, f"point long, component long, copies long, vector {kind}, ring int"), "rings")
    rings = ringed.groupBy("component", "ring").agg(F.sum("copies").alias("n"), F.ceil(F.count("ring") / BLOCK).cast("int").alias("parts"))
    others = rings.select("component", *[F.col(n).alias(f"other_{n}") for n in ("ring", "n", "parts")])
    both = rings.join(others, "component")
    certain = F.col("ring") + F.col("other_ring") + 2 <= RINGS
    sure = both.groupBy("component", "ring").agg(F.sum(F.when(certain, F.col("other_n")).otherwise(0)).alias("links"))
    counted = ringed.join(sure, ["component", "ring"]).select("point", "links")

    # The rest: every block of a ring meets every block of rings in reach.
    open_rings = both.where(~certain & (F.abs(F.col("ring") - F.col("other_ring")) <= RINGS + 1)).select("component", "ring", "parts", "other_ring", "other_parts")
    part = F.pmod(F.xxhash64("point"), F.col("parts")).cast("int")
    placed = ringed.join(open_rings, ["component", "ring"]).withColumn("part", part)
    placed = placed.withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
    mine, other = F.struct("ring", "part"), F.struct(F.col("other_ring").alias("ring"), F.col("other_part").alias("part"))
    placed = placed.select("component", F.least(mine, other).alias("one"), F.greatest(mine, other).alias("two"), (mine <= other).alias("first"), (mine == other).alias("same"), "point", "copies", "vector")

    def compare(group: pa.Table) -> pa.Table:
        x, copies, first = units(group.column("vector").combine_chunks()), numbers(group, "copies"), numbers(group, "first")
        links = np.zeros(group.num_rows, np.int64)
        if numbers(group, "same")[0]:
            linked = x @ x.T >= least
            np.fill_diagonal(linked, True)
            links[:] = linked @ copies
        else:
            linked = x[first] @ x[~first].T >= least
            links[first], links[~first] = linked @ copies[~first], copies[first] @ linked
        return pa.table({"point": group.column("point"), "links": links})

    return counted.union(placed.groupBy("component", "one", "two").applyInArrow(compare, "point long, links long"))


def near_vectors(vectors: DataFrame, least: float = 0.95, column: str = "embedding", recall: float = 0.99, tries: int = 4) -> DataFrame:
    """Group vectors whose cosine, in double precision, is ``least`` or more.

    ``vectors`` has ``vec_id`` and the array ``column``.  Returns per row ``vec_id``,
    ``n_links`` (other vectors linked with it), ``component_id`` (the smallest
    ``vec_id`` reachable over links) and ``kept`` (whether that is its own).

    Vectors that are NULL, empty or zero, or hold NULL, NaN or infinity, link
    with nothing; neither do vectors of different lengths, or with a NULL ``vec_id``.
    Rows that repeat a ``vec_id`` are separate vectors.  At most ``tries`` sets of
    hyperplanes are drawn until the audit finds ``recall`` of the links.
    """
    store = Warehouse.for_run(vectors.sparkSession, "vectors")
    kind = vectors.schema[column].dataType.simpleString()
    kind = kind if kind in ("array<float>", "array<double>") else "array<double>"
    rows = vectors.select("vec_id", F.col(column).cast(kind).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable(F.col("vector")) & F.col("vec_id").isNotNull(), F.col("vector")))
    # Equal vectors are one point; the number is written, so it stays the same.
    points = rows.where("vector is not null").groupBy("vector").agg(F.count("vec_id").alias("copies"), F.min("vec_id").alias("low"))
    points = store.stage(points.withColumn("point", F.monotonically_increasing_id()), "points")
    probes = [units(pa.array([r[0]]))[0].tolist() for r in points.orderBy(F.xxhash64("point"), "point").limit(AUDITED).select("vector").collect()]

    lists = None
    for seed in range(tries):
        found = sorted_neighbours(points, probes, seed)
        lists = store.stage(nearest(found if lists is None else found.union(lists), least), "lists")
        links = lists.where(F.col("near") >= least - 1e-6)
        before, now = 0, links.count()
        while now > 1.001 * before:
            lists = store.stage(nearest(neighbours_of_neighbours(lists, points, least).union(lists), least), "lists")
            links = lists.where(F.col("near") >= least - 1e-6)
            before, now = now, links.count()
        labels = components(confirmed(links, points, least), store)
        labelled = points.join(labels, F.col("point") == F.col("node"), "left").withColumn("component", F.coalesce("component", "point"))
        labelled = store.stage(labelled.drop("node"), "labelled")
        if audit(labelled, least) >= recall:
            break

    groups = labelled.groupBy("component").agg(F.count("point").alias("members"), F.min("low").alias("component_id"))
    # Written, so that sums over a crowded component start where its rows lie.
    members = store.stage(labelled.join(groups.where("members > 1"), "component"), "members")
    small, large = members.where(f"members <= {BLOCK}"), members.where(f"members > {BLOCK}")
    counts = count_small(small, least).union(count_large(large, least, store)).groupBy("point").agg(F.sum("links").alias("links"))
    known = labelled.join(groups, "component").join(counts, "point", "left")
    known = store.stage(known.select("vector", "component_id", (F.coalesce("links", "copies") - 1).alias("n_links")), "known")
    return (
        rows.join(known, "vector", "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
        .select("vec_id", "n_links", "component_id", "kept")
    )


def confirmed(links: DataFrame, points: DataFrame, least: float) -> DataFrame:
    """The links whose cosine is ``least`` or more in double precision too; only
    those close to it are computed again."""
    clear = F.col("near") >= least + 1e-6
    close = links.where(~clear).join(points.select("point", "vector"), "point").join(points.select(F.col("point").alias("other"), F.col("vector").alias("to")), "other")

    def compare(batches):
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for rows, x in by_length(batch):
                linked[rows] = (x * units(batch.column("to").take(pa.array(rows)))).sum(axis=1) >= least
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    close = close.select(F.col("point").alias("a"), F.col("other").alias("b"), "vector", "to").mapInArrow(compare, "a long, b long")
    return links.where(clear).select(F.col("point").alias("a"), F.col("other").alias("b")).union(close)
