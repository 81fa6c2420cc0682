"""Near-duplicate and clustered vectors against brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from saldo.llm import clusters, near_vectors

SCHEMA = "vec_id long, embedding array<float>, point string, component string"


def made() -> list[tuple]:
    """Made-up vectors: unrelated ones, near and exact copies of different
    spread, a chain, and some that have no direction."""
    rng = np.random.default_rng(4)
    x = [*rng.standard_normal((300, 16))]
    for size, spread in ((700, 0.02), (620, 0.075), (40, 0.05)):  # large and tight, large and wide, small
        middle = rng.standard_normal(16)
        middle /= np.linalg.norm(middle)
        x += [middle + spread * rng.standard_normal(16) for _ in range(size)]
    a, b = np.eye(16)[:2]
    x += [math.cos(t) * a + math.sin(t) * b for t in np.arange(0, 1.5, 0.25)]
    x += [x[0], x[0], 2 * x[0], x[700], x[700]]
    rows = [(i, [float(np.float32(v)) for v in vector]) for i, vector in enumerate(x)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0], [1.0, 2.0]]
    rows += [(n + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1]), (None, None)]
    return [(*r, "clash", "clash") for r in rows]


def components(linked: np.ndarray) -> np.ndarray:
    low = np.arange(len(linked))
    while True:
        new = np.where(linked, low, len(low)).min(axis=1)
        if (new == low).all():
            return low
        low = new


def test_near_vectors_match_brute_force(spark):
    rows = made()
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect() if r["vec_id"] is not None}
    full = [(i, v) for i, v, *_ in rows if i is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v for _, v in full])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, True)
    ids = [i for i, _ in full]
    links = linked.sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in ids])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    same = np.array([got[i]["component_id"] for i in ids]) == np.array(ids)[components(linked)]
    assert same.mean() > 0.99
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    n = len(rows) - 10
    assert [got[n + i]["n_links"] for i in range(8)] == [0] * 6 + [1, 1]
    assert len(got) == len(rows) - 2


def test_no_vectors_and_one_row(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(7, [1.0, 0.0], "", "")], SCHEMA)
    assert [tuple(r) for r in near_vectors.near_vectors(one).collect()] == [(7, 0, 7, True)]


@pytest.mark.parametrize("k", [1, 5])
def test_clusters_match_plain_k_means(spark, k):
    rows = made()
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = clusters.cluster_vectors(df, clusters=k, rounds=7, size=16, seed=9).collect()
    full = [(i, v) for i, v, *_ in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all()]
    x = np.floor(np.array([v for _, v in full]) * 1024).astype(np.int64)
    order = sorted(range(len(full)), key=lambda i: (hashlib.sha256(f"9:{'' if full[i][0] is None else full[i][0]}".encode()).hexdigest(), full[i][1]))
    centroids = x[order[:k]]
    for turn in range(8):
        far = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        if turn < 7:
            centroids = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(k)])
    least = far.min(axis=1)
    want = [(i or -1, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), centroids[c].tolist()) for (i, _), c, d in zip(full, nearest, least)]
    assert sorted((r[0] or -1, *r[1:]) for r in map(tuple, got)) == sorted(want)


def test_clusters_of_few_and_huge_vectors(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    few = spark.createDataFrame([(1, [1e30, 0.0], "", ""), (2, [0.0, 1.0], "", ""), (3, [0.0, 1.0], "", "")], SCHEMA)
    got = clusters.cluster_vectors(few, size=2).collect()
    assert {r["vec_id"]: r["distance"] for r in got} == {1: 0, 2: 0, 3: 0}
