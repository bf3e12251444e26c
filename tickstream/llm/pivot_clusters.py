"""Exact k-means on integer vectors that skips most distance computations.

The distances of every vector to a few fixed pivots are computed once and stored.
In each round, the difference between a vector's and a centroid's distance to the
same pivot is a lower bound of the distance between the two.  Only centroids whose
bound does not exceed the best distance so far are compared component by component.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstream.llm.tables import stored
from tickstream.sources.tables import read_table

# Bounds are shortened by this share of the distances they come from, more than rounding can add.
SLACK = 1e-9


def integer_vectors(frame: DataFrame, size: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Drops vectors of another length and those with a null or non-finite component.
    """
    whole = F.expr("forall(embedding, x -> x is not null and not isnan(x)"
                   " and abs(x) < double('Infinity'))")
    return frame.where((F.size("embedding") == size) & whole).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def squared(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of each integer vector to one point, or each to its own."""
    apart = vectors - points
    return np.einsum("ij,ij->i", apart, apart)


def _matrix(column: pa.Array, kind) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(len(column), -1)


def _measure(batches, pivots):
    """The vectors with their distances to the pivots."""
    for batch in batches:
        vectors = _matrix(batch["vector"], np.int64)
        far = np.sqrt(np.stack([squared(vectors, pivot) for pivot in pivots], 1))
        cuts = np.arange(len(vectors) + 1, dtype=np.int32) * len(pivots)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(cuts, far.ravel())],
            ["vec_id", "vector", "pivot_distances"])


def nearest(vectors: np.ndarray, far: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid; the first one in a tie.

    ``far`` holds the vectors' distances to the pivots.  Also returns how many
    distances were computed.
    """
    least = np.zeros((len(vectors), len(centroids)))
    for own, pivot in zip(far.T, pivots):
        to_pivot = np.sqrt(squared(centroids, pivot))
        apart = np.abs(own[:, None] - to_pivot) - SLACK * (own[:, None] + to_pivot)
        np.maximum(least, apart, out=least)
    least *= least
    # The most promising centroid first, so that its distance rules out most others.
    first = least.argmin(1)
    cluster, best, computed = first.copy(), squared(vectors, centroids[first]), len(vectors)
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((least[:, number] <= best) & (first != number))
        found = squared(vectors[open_], centroid)
        nearer = (found < best[open_]) | ((found == best[open_]) & (number < cluster[open_]))
        best[open_[nearer]], cluster[open_[nearer]] = found[nearer], number
        computed += len(open_)
    return cluster, best, computed


def _assign(batches, centroids, pivots):
    for batch in batches:
        cluster, best, _ = nearest(_matrix(batch["vector"], np.int64),
                                   _matrix(batch["pivot_distances"], np.float64),
                                   centroids, pivots)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(best)],
            ["vec_id", "cluster", "distance"])


def _sum_up(batches, centroids, pivots):
    """One row per cluster for the whole task: number of vectors and sum of each component."""
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for batch in batches:
        vectors = _matrix(batch["vector"], np.int64)
        cluster, *_ = nearest(vectors, _matrix(batch["pivot_distances"], np.float64),
                              centroids, pivots)
        for number in np.unique(cluster):
            own = vectors[cluster == number]
            counts[number] += len(own)
            sums[number] += own.sum(0)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array(counts[used]),
         pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])


def _moved(measured: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down."""
    size = centroids.shape[1]
    parts = measured.mapInArrow(partial(_sum_up, centroids=centroids, pivots=pivots),
                                "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign integer vectors (``vec_id``, ``vector``) to ``k`` centroids.

    The first centroids are the vectors whose ids have the smallest salted hashes;
    they stay the pivots of all rounds.  A tie goes to the centroid with the smaller
    number, and a centroid without vectors stays where it is.  With fewer than
    ``k`` vectors there are as many centroids as vectors, without any the result is
    empty.  Repeated rows count as often as they stand there.  Squared distances
    have to fit into 64 bits.  Returns ``vec_id``, ``cluster``, squared
    ``distance``, and the cluster's ``centroid``.
    """
    spark = vectors.sparkSession
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw, "vec_id").select("vector").limit(k).collect()
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, centroid array<long>")
    centroids = pivots = np.array([row["vector"] for row in first], np.int64)
    measured = stored(vectors.mapInArrow(
        partial(_measure, pivots=pivots),
        "vec_id long, vector array<long>, pivot_distances array<double>"), "pivot_table")
    for _ in range(rounds):
        centroids = _moved(measured, centroids, pivots)
    assigned = stored(measured.mapInArrow(partial(_assign, centroids=centroids, pivots=pivots),
                                          "vec_id long, cluster int, distance long"), "clusters")
    table = F.array(*(F.array(*map(F.lit, map(int, row))) for row in centroids))
    return assigned.withColumn("centroid", table[F.col("cluster")].cast("array<long>"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Per embedding: its cluster, squared distance, the inertias and a digest of the centroid."""
    assigned = cluster_vectors(integer_vectors(read_table(spark, base, "embeddings")))
    # At most one row per centroid.
    clusters = assigned.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia"), F.first("centroid").alias("centroid"))
    inertia = clusters.agg(F.sum("cluster_inertia")).first()[0]
    return (assigned.drop("centroid").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia",
        F.lit(inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
        .alias("centroid_sha256")))
