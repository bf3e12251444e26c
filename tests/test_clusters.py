"""Clustering queries: DuckDB statements where the result is fixed, laws elsewhere."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tickstream.operators import clustering as C
from tickstream.plans import clusters as Q

CASES = [
    (Q.assign_batch_clusters, Q.ASSIGN_BATCH_CLUSTERS_SQL, ["msg_id"]),
    (Q.distance_to_centre, Q.DISTANCE_TO_CENTRE_SQL, ["msg_id"]),
    (Q.clustering_cost, Q.CLUSTERING_COST_SQL, ["batch_time"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duck(sf001), sql, key)


def test_sample_size_rule(spark):
    df = spark.createDataFrame([(n,) for n in (1, 2, 100, 139, 140, 260, 1000)], "n int")
    got = [r[0] for r in df.select(C.sample_size(F.col("n"))).collect()]
    assert got == [0, 1, 75, 104, 70, 130, 130]


def _batch_vectors(spark, sizes):
    rows, mid = [], 0
    for b, n in enumerate(sizes):
        for i in range(n):
            mid += 1
            rows.append((mid, b, [float(i % 7), float(i % 3), 0.5, float(b)]))
    return spark.createDataFrame(rows, "msg_id long, b int, features array<double>") \
        .withColumn("batch_time", F.timestamp_seconds(F.col("b") * 5)).drop("b")


def test_sample_laws(spark):
    sizes = [1, 2, 100, 139, 140, 260, 1000]
    vec = _batch_vectors(spark, sizes)
    drawn = C.sample_batches(vec, seed=1).collect()
    per = {}
    for r in drawn:
        per.setdefault(r.batch_time, []).append(r)
    got = sorted(len(v) for v in per.values())
    assert got == sorted(x for x in [0, 1, 75, 104, 70, 130, 130] if x)
    for rows in per.values():
        assert sorted(r.draw for r in rows) == list(range(1, len(rows) + 1))
    # Same seed and data give the same draws whatever the partitioning.
    again = C.sample_batches(vec.repartition(3), seed=1).collect()
    key = lambda r: (r.batch_time, r.draw)
    assert [(key(r), r.msg_id) for r in sorted(drawn, key=key)] == \
        [(key(r), r.msg_id) for r in sorted(again, key=key)]


def test_cluster_sizes_laws(spark, sf001):
    sizes = Q.cluster_sizes(spark, sf001).toPandas()
    counts = Q.batch_report_sample(spark, sf001).groupBy("batch_time").count().toPandas()
    vec = Q.trade_feature_vectors if hasattr(Q, "trade_feature_vectors") else None
    per = sizes.groupby("batch_time")[["vectors", "sampled"]].sum()
    merged = per.join(counts.set_index("batch_time"), how="left").fillna(0)
    assert (merged["sampled"] == merged["count"]).all()
    assert per["vectors"].sum() > 0


def test_examples_bounded(spark, sf001):
    ex = Q.cluster_examples(spark, sf001)
    assert ex.agg(F.max("pos")).first()[0] <= 20
    row = ex.filter(F.col("labels")[3] != "").first()
    assert row is None or all(isinstance(x, str) for x in row.labels)


def test_kmeans_laws(spark):
    rng = np.random.default_rng(7)
    rows, mid = [], 0
    for b in range(4):
        for _ in range(40 + 10 * b):
            mid += 1
            centre = rng.integers(0, 3, size=4).astype(float)
            rows.append((mid, b, [float(x) for x in centre + rng.normal(0, 0.05, 4)]))
    rows.append((mid + 1, 9, [1.0, 1.0, 1.0, 1.0]))
    vec = spark.createDataFrame(rows, "msg_id long, b int, features array<double>") \
        .withColumn("batch_time", F.timestamp_seconds(F.col("b") * 5)).drop("b")
    centres = C.fit_batches(vec).toPandas()
    assert centres.groupby("batch_time").size().max() <= 5
    pdf = vec.toPandas()
    for bt, grp in centres.groupby("batch_time"):
        grp = grp.sort_values("cluster")
        cs = np.array(grp["centre"].tolist())
        assert [list(c) for c in cs] == sorted(list(c) for c in cs)
        xs = np.array(pdf[pdf.batch_time == bt]["features"].tolist())
        d = ((xs[:, None, :] - cs[None, :, :]) ** 2).sum(-1)
        near = d.argmin(1)
        assert grp["size"].sum() == len(xs)
        for i in range(len(cs)):
            members = xs[near == i]
            assert len(members) == grp["size"].iloc[i] > 0
            assert np.allclose(members.mean(0), cs[i])


def _points_in_batches(spark, batches):
    """Vectors of one changing feature, a list of its values for each batch."""
    rows = [(b, [float(x), 0.0, 0.0, 0.0]) for b, values in enumerate(batches) for x in values]
    return spark.createDataFrame(rows, "b int, features array<double>") \
        .select(F.timestamp_seconds(F.col("b") * 5).alias("batch_time"), "features")


def test_large_and_small_batches_are_fitted_alike(spark):
    rng = np.random.default_rng(11)
    vec = _points_in_batches(spark, [rng.integers(0, 50, size).tolist() for size in (1, 3, 7, 30, 90, 200)]).cache()
    together, spread, mixed = (C.fit_batches(vec, whole=whole).orderBy("batch_time", "cluster").collect()
                               for whole in (C.WHOLE, 0, 25))
    for other in (spread, mixed):
        assert [(r.batch_time, r.cluster, r["size"]) for r in other] == \
            [(r.batch_time, r.cluster, r["size"]) for r in together]
        assert np.allclose([r.centre for r in other], [r.centre for r in together])


def test_rounds_of_small_batches_need_no_jobs(spark):
    def jobs(name, values):
        spark.sparkContext.setJobGroup(name, name)
        C.fit_batches(_points_in_batches(spark, [values]))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    # Evenly spread values take many rounds, five values none.
    assert jobs("many rounds", range(400)) == jobs("no rounds", range(5))


def test_counted_examples_know_all_draws(spark):
    rows = [(draw, draw % 2 if draw < 20 else 1, draw, [0.5] * 4, *["0.085083068"] * 4) for draw in range(1, 61)]
    drawn = spark.createDataFrame(rows, "draw int, cluster int, msg_id long, features array<double>, " + ", ".join(
        f"{name} string" for name in C.FEATURE_WEIGHTS)).withColumn("batch_time", F.timestamp_seconds(F.lit(0)))
    found = C.cluster_examples(drawn, counted=True).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"), F.min("sampled"), F.max("sampled")).orderBy("cluster").collect()
    assert [tuple(row) for row in found] == [(0, 9, 9, 9), (1, 20, 51, 51)]


def test_report_is_json(spark, sf001):
    rep = Q.batch_cluster_report(spark, sf001).limit(50).collect()
    assert rep
    for r in rep:
        body = json.loads(r.value)
        n = len(body["cluster-centers"])
        assert len(body["cluster-nums"]) == n == len(body["cluster-data"]) == len(body["cluster-labels"])
        assert all(len(x) <= 20 for x in body["cluster-data"])


def test_sample_reaches_every_row_alike(spark):
    vec = _batch_vectors(spark, [6]).cache()
    drawn = Counter()
    for seed in range(60):
        drawn.update(r.msg_id for r in C.sample_batches(vec, seed).select("msg_id").collect())
    # 4 draws for each of 60 seeds over 6 rows: 40 each, give or take.
    assert len(drawn) == 6 and min(drawn.values()) >= 18 and max(drawn.values()) <= 66


def test_sample_limits_batches_before_the_shuffle(spark):
    plan = C.sample_batches(_batch_vectors(spark, [300]))._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_clustering_score_sane(spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = Q.clustering_score(spark, base, ks=(2, 3), runs=3, max_iter=5).collect()
    assert [r.k for r in rows] == [2, 3]
    for r in rows:
        assert 1 <= r.best_seed <= 3 and r.cost >= 0 and r.mean_distance >= 0
    again = Q.clustering_score(spark, base, ks=(2,), runs=3, max_iter=5).collect()[0]
    assert again.best_seed == rows[0].best_seed
    assert abs(again.cost - rows[0].cost) <= 1e-9 * rows[0].cost
