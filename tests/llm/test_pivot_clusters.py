"""Clusters of integer vectors against plain k-means, odd rows included."""

import hashlib

import numpy as np
import pytest

from tickstream.llm.pivot_clusters import (cluster_vectors, embedding_clusters, integer_vectors,
                                           nearest, squared)
from tickstream.sources.tables import read_table


def plain_clusters(vectors: dict[int, list[int]], k: int = 16, rounds: int = 3):
    """Cluster, squared distance and final centroid of each vector, all compared with all."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def assign():
        found = {}
        for i, vector in vectors.items():
            far = [sum((x - y) ** 2 for x, y in zip(vector, c)) for c in centroids]
            found[i] = (far.index(min(far)), min(far))
        return found

    for _ in range(rounds):
        own = assign()
        for number in range(len(centroids)):
            members = [vectors[i] for i, (cluster, _) in own.items() if cluster == number]
            if members:
                centroids[number] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (cluster, far, centroids[cluster]) for i, (cluster, far) in assign().items()}


@pytest.fixture
def vectors():
    draw = np.random.default_rng(3)
    centres = draw.integers(-40, 40, (20, 5))
    made = {int(i): (centres[i % 20] + draw.integers(-9, 9, 5)).tolist() for i in range(400)}
    made |= {i: [0] * 5 for i in range(400, 460)}  # many equal vectors
    return made


def test_same_as_plain_clusters(spark, vectors):
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    rows = cluster_vectors(frame.repartition(3)).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == plain_clusters(vectors)


@pytest.mark.parametrize("size", [0, 1, 5])
def test_fewer_vectors_than_centroids(spark, vectors, size):
    few = dict(list(vectors.items())[:size])
    frame = spark.createDataFrame(list(few.items()), "vec_id long, vector array<long>")
    rows = cluster_vectors(frame).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == plain_clusters(few)


def test_repeated_rows_count_each(spark, vectors):
    rows = [*vectors.items(), *list(vectors.items())[:50]]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert cluster_vectors(frame).count() == len(rows)


def test_only_whole_vectors_are_kept(spark):
    rows = [(1, [0.5, -0.01], "x"), (2, [0.5], "x"), (3, [0.5, None], "x"), (4, None, "x"),
            (5, [float("nan"), 1.0], "x"), (6, [1.0, float("-inf")], None), (7, [1.0, 2.0, 3.0], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    kept = integer_vectors(frame, size=2).collect()
    assert [(row["vec_id"], row["vector"]) for row in kept] == [(1, [32, -1])]


def test_bounds_rule_out_centroids_and_no_winner():
    draw = np.random.default_rng(5)
    centroids = draw.integers(-900, 900, (16, 3))
    vectors = centroids[draw.integers(0, 16, 2000)] + draw.integers(-20, 20, (2000, 3))
    far = np.sqrt(np.stack([squared(vectors, pivot) for pivot in centroids], 1))
    cluster, best, computed = nearest(vectors, far, centroids, centroids)
    every = np.stack([squared(vectors, centroid) for centroid in centroids], 1)
    assert (cluster == every.argmin(1)).all() and (best == every.min(1)).all()
    assert computed < every.size / 4


def test_report_on_the_whole_table(spark, sf001):
    kept = {row["vec_id"]: row["vector"]
            for row in integer_vectors(read_table(spark, sf001, "embeddings")).collect()}
    expected = plain_clusters(kept)
    sums = np.zeros(16, int)
    for cluster, far, _ in expected.values():
        sums[cluster] += far
    rows = embedding_clusters(spark, sf001).collect()
    assert len(rows) == len(kept)
    for row in rows:
        cluster, far, centroid = expected[row["vec_id"]]
        digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        assert row[1:] == (cluster, far, sums[cluster], sums.sum(), digest)
