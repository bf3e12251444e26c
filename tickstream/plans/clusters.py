"""Named clustering queries: per-batch centres, assignment, sampling and reports.

"Stand-in" centres are the first five distinct vectors of each batch in
lexicographic order: a fixed, reproducible model used where the result must
not depend on how a fit converges.  ``batch_kmeans_centres`` and the batch
report use real Lloyd fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.jsonfields import FEATURE_WEIGHTS
from tickstream.operators import clustering as C
from tickstream.operators import messages as M
from tickstream.operators import stats as S
from tickstream.operators.kmeans import best_fit
from tickstream.plans.batches import VECTORS_CTE
from tickstream.session import run_folder
from tickstream.sources.broker import Broker
from tickstream.sources.tables import read_table


def _vectors(spark: SparkSession, base: str, keep=()) -> DataFrame:
    return M.feature_vectors(read_table(spark, base, "trade_messages"), keep=keep)


def _stored_vectors(spark: SparkSession, base: str, keep=()) -> DataFrame:
    """The vectors, parsed once and written to the shared folder for several uses."""
    folder = run_folder(spark, "vectors")
    _vectors(spark, base, keep).write.parquet(f"{folder}/vectors")
    return spark.read.parquet(f"{folder}/vectors")


def _assigned(spark: SparkSession, base: str, keep=()) -> tuple[DataFrame, DataFrame]:
    vec = _vectors(spark, base, keep)
    centres = C.standin_centres(vec)
    return C.assign_clusters(vec, centres), centres


# DuckDB: stand-in centres and nearest-centre assignment.
ASSIGN_CTE = VECTORS_CTE + """,
dv AS (SELECT DISTINCT batch_time, features AS centre FROM vectors),
cen AS (
  SELECT batch_time, centre,
         CAST(row_number() OVER (PARTITION BY batch_time ORDER BY centre) - 1 AS INTEGER) AS cluster
  FROM dv QUALIFY cluster < 5),
pairs AS (
  SELECT v.msg_id, v.batch_time, c.cluster,
         list_reduce(list_transform(list_zip(v.features, c.centre), lambda x: (x[1] - x[2]) * (x[1] - x[2])),
                     lambda a, b: a + b) AS d2
  FROM vectors v JOIN cen c USING (batch_time)),
nearest AS (
  SELECT msg_id, batch_time, cluster, d2 FROM pairs
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY d2, cluster) = 1)"""


def assign_batch_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Index of the nearest stand-in centre of each vector's batch."""
    assigned, _ = _assigned(spark, base)
    return assigned.select("msg_id", "batch_time", F.col("cluster").cast("int"))


ASSIGN_BATCH_CLUSTERS_SQL = "WITH " + ASSIGN_CTE + " SELECT msg_id, batch_time, cluster FROM nearest"


def distance_to_centre(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's Euclidean distance to its nearest stand-in centre."""
    assigned, _ = _assigned(spark, base)
    return assigned.select("msg_id", "batch_time", F.col("cluster").cast("int"), "distance")


DISTANCE_TO_CENTRE_SQL = "WITH " + ASSIGN_CTE + \
    " SELECT msg_id, batch_time, cluster, sqrt(d2) AS distance FROM nearest"


def clustering_cost(spark: SparkSession, base: str) -> DataFrame:
    """Within-cluster sum of squared distances per batch under the stand-in centres."""
    assigned, _ = _assigned(spark, base)
    return C.clustering_cost(assigned)


CLUSTERING_COST_SQL = "WITH " + ASSIGN_CTE + \
    " SELECT batch_time, count(*) AS vectors, sum(d2) AS cost FROM nearest GROUP BY batch_time"


def batch_report_sample(spark: SparkSession, base: str, seed: int = C.SAMPLE_SEED) -> DataFrame:
    """Exact-size sample with replacement of each batch's vectors."""
    drawn = C.sample_batches(_vectors(spark, base), seed)
    return drawn.select("batch_time", "draw", "msg_id")


def cluster_sizes(spark: SparkSession, base: str, seed: int = C.SAMPLE_SEED) -> DataFrame:
    """Rows per stand-in centre over the whole batch and over the report sample."""
    vec = _stored_vectors(spark, base)
    centres = C.standin_centres(vec)
    drawn = C.assign_clusters(C.sample_batches(vec, seed), centres)
    return C.cluster_sizes(centres, C.assign_clusters(vec, centres), drawn)


def cluster_examples(spark: SparkSession, base: str, seed: int = C.SAMPLE_SEED) -> DataFrame:
    """First 20 sampled rows of each stand-in cluster in draw order, with labels."""
    vec = _stored_vectors(spark, base, keep=FEATURE_WEIGHTS)
    return C.cluster_examples(C.assign_clusters(C.sample_batches(vec, seed), C.standin_centres(vec)))


def batch_kmeans_centres(spark: SparkSession, base: str, k: int = C.K,
                         max_iter: int = C.MAX_ITER) -> DataFrame:
    """A fresh k-means model per arrival batch: centres numbered in lexicographic order."""
    return C.fit_batches(_vectors(spark, base), k, max_iter)


def cluster_report(vectors: DataFrame, centres: DataFrame, seed: int = C.SAMPLE_SEED,
                   by: str = "batch_time") -> DataFrame:
    """One nested JSON report per non-empty batch.

    Keys: ``time`` (batch start, epoch milliseconds as text), ``rdd-stats``
    (means, then sample variances), ``cluster-centers``,
    ``cluster-centers-labels`` (empty text placeholders, four per centre),
    ``cluster-nums`` (sampled rows per cluster, zeros included),
    ``cluster-data`` and ``cluster-labels`` (at most 20 example vectors per
    cluster and their decoded labels, ``[]`` for a cluster without draws).
    ``vectors`` must carry the four weight texts.
    """
    stats = S.feature_stats(vectors, by)
    drawn = C.assign_clusters(C.sample_batches(vectors, seed, by), centres.select(by, "cluster", "centre"), by)
    examples = C.cluster_examples(drawn, by=by, counted=True).groupBy(by, "cluster").agg(
        F.max("sampled").alias("sampled"),
        F.sort_array(F.collect_list(F.struct("pos", "features", "labels"))).alias("ex"))
    per_cluster = centres.join(examples, [by, "cluster"], "left")
    per_batch = per_cluster.groupBy(by).agg(F.sort_array(F.collect_list(F.struct(
        "cluster", "centre", F.coalesce("sampled", F.lit(0)).alias("sampled"),
        F.coalesce("ex", F.array().cast("array<struct<pos:int,features:array<double>,labels:array<string>>>"))
        .alias("ex")))).alias("cl"))
    rep = per_batch.join(stats, by)
    cl = F.col("cl")
    means = F.array(*[F.col(f"mean_{n}") for n in ("exchange", "party", "country", "currency")])
    vars_ = F.array(*[F.col(f"var_{n}") for n in ("exchange", "party", "country", "currency")])
    time_text = F.floor(F.unix_micros(F.col(by)) / 1000).cast("string")
    body = F.struct(
        time_text.alias("time"),
        F.array(means, vars_).alias("rdd-stats"),
        F.transform(cl, lambda c: c["centre"]).alias("cluster-centers"),
        F.transform(cl, lambda c: F.array_repeat(F.lit(""), 4)).alias("cluster-centers-labels"),
        F.transform(cl, lambda c: c["sampled"]).alias("cluster-nums"),
        F.transform(cl, lambda c: F.transform(c["ex"], lambda e: e["features"])).alias("cluster-data"),
        F.transform(cl, lambda c: F.transform(c["ex"], lambda e: e["labels"])).alias("cluster-labels"))
    return rep.select(by, time_text.alias("time"), F.to_json(body).alias("value"))


def batch_cluster_report(spark: SparkSession, base: str, seed: int = C.SAMPLE_SEED) -> DataFrame:
    """Fit k-means per batch and publish one JSON report per non-empty batch."""
    vec = _stored_vectors(spark, base, keep=FEATURE_WEIGHTS)
    centres = C.fit_batches(vec.select("batch_time", "msg_id", "features"))
    return cluster_report(vec, centres, seed)


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct vectors and how often each occurs, stored for the many passes of a fit."""
    path = f"{run_folder(vectors.sparkSession, 'distinct')}/vectors"
    vectors.groupBy("features").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def clustering_score(spark: SparkSession, base: str, ks=(34,), runs: int = 10,
                     max_iter: int = 20) -> DataFrame:
    """Score each k by the mean distance to the centre under the best of ``runs`` fits.

    The fit with the lowest within-cluster cost wins; ``best_seed`` counts the fits from 1.
    """
    distinct = _distinct_vectors(_vectors(spark, base))
    rows = []
    for k in ks:
        fit = best_fit(distinct, k, runs, max_iter)
        if fit:
            rows.append((k, runs, fit.run + 1, fit.cost, fit.mean_distance))
    return spark.createDataFrame(rows, "k int, runs int, best_seed int, cost double, mean_distance double")


def trade_predict_job(spark: SparkSession, base: str, broker: Broker | None = None, k: int = C.K,
                      topic: str = "ttrades") -> DataFrame:
    """Clusters fitted on the trade topic, put on every trade of another topic.

    Publishes each label to ``kpredict`` and the centres to ``kclusters``, by default in
    files.  Without trades to learn from nothing is labelled.
    """
    folder = run_folder(spark, "predict")
    broker = broker or Broker(f"{folder}/topics")
    messages = read_table(spark, base, "trade_messages")
    fit = best_fit(_distinct_vectors(M.feature_vectors(messages)), k)
    centres = [] if fit is None else list(enumerate(fit.centres.tolist()))
    table = spark.createDataFrame(centres, "cluster int, centre array<double>")
    vectors = M.feature_vectors(messages, topic=topic)
    if centres:
        model = F.array(*(F.struct(F.lit(number).alias("cluster"), F.array(*map(F.lit, centre)).alias("centre"))
                          for number, centre in centres))
        near = vectors.withColumn("_n", C.nearest(F.col("features"), model)).select(
            "msg_id", F.col("_n.cluster").alias("cluster"), model[F.col("_n.cluster")]["centre"].alias("centre"),
            F.sqrt("_n.d2").alias("distance"))
    else:
        near = spark.createDataFrame([], "msg_id long, cluster int, centre array<double>, distance double")
    near.write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    as_json = F.to_json(F.struct("*")).alias("value")
    broker.publish(table.select(as_json), "kclusters")
    broker.publish(labels.select(as_json), "kpredict")
    return labels
