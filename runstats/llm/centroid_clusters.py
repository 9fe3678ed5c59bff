"""Cluster vectors around centroids, with exact integer arithmetic and Orchard's search.

Every centroid has a list of all others, nearest first. The search for a
vector's nearest centroid walks along the list of the best one found so far.
A closer centroid is followed at once, from the start of its own list, and the
walk ends where the list is farther from its owner than twice the vector is:
nothing beyond can be closer, by the triangle inequality.

Vectors stay where they are. A round reads them once and returns one sum per
task and centroid, so only the centroids themselves pass the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from runstats.session import scratch_path


def whole_vectors(vectors: pa.Array, dims: int, scale: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The rows with exactly ``dims`` finite components, and each ``x`` of them as the integer ``floor(scale * x)``.

    Integers are held within a bound that keeps every squared distance a long:
    for 64 components, 190 million in magnitude.
    """
    vectors = vectors.cast(pa.large_list(pa.float64()))
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(values).all(1)
    bound = isqrt((2 ** 63 - 1) // dims) // 2
    with np.errstate(over="ignore"):
        return rows[finite], np.clip(np.floor(values[finite] * scale), -bound, bound).astype(np.int64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per centroid, all others by their distance, and those squared distances."""
    apart = np.stack([_squared(centroids, c) for c in centroids])
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(apart, order, 1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equals the first) and squared distance, all vectors walking at once."""
    order, apart = lists
    best = np.zeros(len(vectors), np.int64)
    distance = _squared(vectors, centroids[best])
    place = np.zeros(len(vectors), np.int64)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(len(vectors))
    while True:
        walking = walking[place[walking] < order.shape[1]]
        # strictly beyond: at exactly twice the distance an equal may stand
        at = best[walking], place[walking]
        walking = walking[apart[at] >> 2 <= distance[walking]]
        if not len(walking):
            return best, distance
        other = order[best[walking], place[walking]]
        place[walking] += 1
        new = ~visited[walking, other]
        row, other = walking[new], other[new]
        visited[row, other] = True
        found = _squared(vectors[row], centroids[other])
        closer = (found < distance[row]) | ((found == distance[row]) & (other < best[row]))
        row = row[closer]
        best[row], distance[row], place[row] = other[closer], found[closer], 0


def first_centroids(vectors: DataFrame, k: int, seed: int, dims: int, scale: int = 256) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 together with the seed."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    whole = (F.size("vector") == dims) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    chosen = vectors.filter(whole).orderBy(name.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return whole_vectors(pa.array([r.vector for r in chosen], pa.list_(pa.float64())), dims, scale)[1]


def _moved(vectors: DataFrame, centroids: np.ndarray, dims: int, scale: int) -> np.ndarray:
    """The centroids after one round: each the whole mean, rounded down, of its vectors; empty ones stay."""
    lists = neighbour_lists(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = whole_vectors(batch["vector"], dims, scale)
            cluster, _ = nearest(found, centroids, lists)
            order = np.argsort(cluster, kind="stable")
            names, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(names):
                sums = np.add.reduceat(found[order], starts)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts), pa.array(list(sums))],
                                                 names=["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add, "cluster long, n long, sums array<long>")
    total = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(dims)]
    centroids = centroids.copy()
    for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *total).collect():
        centroids[r.cluster] = [int(s) // r.n for s in r[2:]]
    return centroids


def cluster(docs: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2, scale: int = 256,
            id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Rows whose vector is null, has another length or a component that is null
    or not finite are left out. Repeated rows count each time; rows without an
    id are clustered, but start no cluster unless the others are too few. With
    fewer than ``k`` vectors there are fewer centroids; without any, no rows.
    Distances are squared; a sum of them beyond a long is null.
    """
    vectors = docs.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    centroids = first_centroids(vectors, k, seed, dims, scale)
    kind = "id long, cluster int, distance long"
    if not len(centroids):
        return docs.sparkSession.createDataFrame([], f"{kind}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids, dims, scale)
    lists = neighbour_lists(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = whole_vectors(batch["vector"], dims, scale)
            of, distance = nearest(found, centroids, lists)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), pa.array(of.astype(np.int32)),
                                              pa.array(distance)], names=["id", "cluster", "distance"])

    path = scratch_path(docs.sparkSession, "clusters")
    vectors.mapInArrow(assign, kind).write.parquet(path)
    assigned = docs.sparkSession.read.parquet(path)
    inertia = {r.cluster: int(r.sum) for r in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    fits = lambda n: n if n < 2 ** 63 else None
    about = [(i, fits(n), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
             for i, n in inertia.items()]
    # one row per centroid
    named = docs.sparkSession.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
