"""Clusters of vectors around centroids, in exact integer arithmetic.

Every round finds each vector's nearest centroid and moves the centroids to the
mean of their vectors.  The search keeps the centroids sorted by the mean of
their components and scans outward from the vector's own mean.  For vectors of n
components with means m, m' and deviations s, s' (root of the summed squares
around the mean), the squared distance is at least n (m - m')^2 + (s - s')^2.
The first term ends a direction, both together skip a centroid, and what is left
is measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored

LARGEST = 2**27  # integer components stay below this size, so that squared distances fit 64 bits
ROUNDING = 1e-9  # share by which a bound in floating point must exceed a distance


def integer_vectors(vectors: DataFrame, components: int = 64, scale: int = 1024) -> DataFrame:
    """``(vec_id, x)`` with every component as floor(scale * component).

    Vectors that are null, have another number of components, or hold a null or
    non-finite one are left out.  A scaled component of 2^27 or more is an error."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    whole = lambda v: F.when(F.abs(v * scale) < LARGEST, F.floor(v * scale)).otherwise(F.raise_error(F.lit("vector component too large to cluster exactly")))
    kept = vectors.where((F.size(x) == components) & finite)
    return kept.select(F.col("vec_id").cast("long"), F.transform(x, whole).alias("x"))


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row of ``x`` the number of its nearest centroid, the smaller one
    of equals, and the squared distance."""
    n, k = x.shape[1], len(centroids)
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    deviation = lambda v: np.sqrt(((v - v.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))
    total, sums = x.sum(axis=1), centroids.sum(axis=1)[order]
    own, theirs = deviation(x), deviation(centroids)[order]
    found, least = np.full(len(x), k), np.full(len(x), np.iinfo(np.int64).max)
    above = np.searchsorted(sums, total)
    directions = [(above, 1, np.ones(len(x), bool)), (above - 1, -1, np.ones(len(x), bool))]
    for step in range(k):
        for first, way, going in directions:
            place = first + way * step
            going &= (place >= 0) & (place < k)
            row = np.flatnonzero(going)
            at = place[row]
            apart = (total[row] - sums[at]).astype(float) ** 2 / n
            limit = least[row] * (1 + ROUNDING) + 0.5
            going[row[apart > limit]] = False
            near = apart + (own[row] - theirs[at]) ** 2 <= limit
            row, number = row[near], order[at[near]]
            distance = ((x[row] - centroids[number]) ** 2).sum(axis=1)
            closer = (distance < least[row]) | ((distance == least[row]) & (number < found[row]))
            found[row[closer]], least[row[closer]] = number[closer], distance[closer]
    return found, least


def _matrix(batch: pa.RecordBatch, components: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, components)


def _totals(centroids: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of each cluster's components, and its size at the last position."""
        k, n = centroids.shape
        total = np.zeros((k, n + 1), np.int64)
        for batch in batches:
            x = _matrix(batch, n)
            found, _ = nearest_centroids(x, centroids)
            np.add.at(total, found, np.c_[x, np.ones(len(x), np.int64)])
        cluster, position = np.divmod(np.arange(total.size), n + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(position), pa.array(total.ravel())], ["cluster", "position", "total"])

    return add


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest_centroids(_matrix(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; rows without an id come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.x for r in vectors.orderBy(digest.asc_nulls_last(), "x").limit(clusters).select("x").collect()], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    totals = vectors.mapInArrow(_totals(centroids), "cluster long, position long, total long")
    summed = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for r in totals.groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        summed[r.cluster, r.position] = int(r.total)
    return np.array([[t // s[-1] for t in s[:-1]] if s[-1] else c for s, c in zip(summed, centroids)], np.int64)


def clustered(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for
    every row of ``vectors(vec_id, x)`` from ``integer_vectors``.

    Repeated rows count as often as they occur.  With fewer vectors than
    ``clusters`` each starts a cluster of its own; an empty table gives no rows."""
    spark = vectors.sparkSession
    vectors = stored(vectors, "cluster-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        centroids = np.zeros((1, 1), np.int64)
        rounds = 0
    for _ in range(rounds):
        before, centroids = centroids, moved_centroids(vectors, centroids)
        if (before == centroids).all():
            break  # all later rounds would repeat this one
    assigned = stored(vectors.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, within, sum(inertia.values()), digest[c]) for c, within in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster, so its size is bounded by the parameter.
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", *about.columns[:1], "distance", *about.columns[1:])


def vector_clusters_job(spark, source_dir: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table."""
    return clustered(integer_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet")))
