"""Clustering against a plain search over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from runstats.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, id string, cluster int"


def plain(rows, k, rounds, dims):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
              if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(usable, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in usable]

    for _ in range(rounds):
        of = [i for _, i in assign()]
        for i in set(of):
            own = [v for (_, v), j in zip(usable, of) if i == j]
            centroids[i] = [sum(c) // len(own) for c in zip(*own)]
    found = assign()
    sums = {i: sum(d for d, j in found if i == j) for _, i in found}
    return sorted((v, i, d, sums[i], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
                  for (v, _), (d, i) in zip(usable, found))


@pytest.mark.parametrize("n,k", [(300, 12), (5, 12)])
def test_clusters_match_a_plain_search(spark, n, k):
    r = np.random.default_rng(1)
    # many equal distances: few different components, and repeated vectors
    rows = [(i, (r.integers(-2, 3, 4) / 256 * (1 + i % 3 * 40)).tolist()) for i in range(n)]
    rows += [(1001, None), (1002, []), (1003, [1.0, None, 0.0, 0.0]), (1004, [float("nan")] * 4), (1005, [0.5] * 5),
             (1006, [float("inf"), 0.0, 0.0, 0.0])]
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(4)
    out = centroid_clusters.cluster(docs, k=k, dims=4).collect()
    assert sorted(map(tuple, out)) == plain(rows, k, 5, 4)


def test_search_finds_the_nearest_and_skips_the_rest():
    r = np.random.default_rng(2)
    centroids = r.integers(-1000, 1000, (40, 8))
    vectors = centroids[r.integers(0, 40, 500)] + r.integers(-60, 60, (500, 8))
    best, distance = centroid_clusters.nearest(vectors, centroids, centroid_clusters.neighbour_lists(centroids))
    apart = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_odd_vectors(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert centroid_clusters.cluster(docs).collect() == []
    # finite components beyond any long keep their place at the bound
    docs = spark.createDataFrame([(None, [3e38, 0.0], "x", 1), (None, [-3e38, 0.0], "x", 1), (1, [0.1, 0.0], "x", 1)], SCHEMA)
    out = centroid_clusters.cluster(docs, k=1, dims=2).collect()
    assert len(out) == 3 and min(r.distance for r in out) >= 0
