"""Per-batch k-means: centres, assignment, sampling, sizes, examples and fits.

Every batch gets its own small model (at most k centres of 4 doubles).  The
models are tables keyed by ``batch_time``, so all batches are clustered in
the same distributed jobs instead of one job per batch.  Vectors are joined
to their batch's centres as one short array, which keeps the join one row
per vector; adaptive execution broadcasts the centre table when its measured
size allows it and splits a skewed batch otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.codes import decode_weight
from tickstream.functions.jsonfields import FEATURE_WEIGHTS
from tickstream.operators.small_fits import SETTLED, fit_sorted
from tickstream.session import run_folder

K = 5
MAX_ITER = 100
SAMPLE_SEED = 1
EXAMPLES = 20
# The most distinct vectors of a batch that one task fits alone, and the rounds in one job for larger batches.
WHOLE = 4096
ROUNDS_PER_JOB = 6
# The largest sample of a batch.
MOST_DRAWS = 130


def standin_centres(vectors: DataFrame, k: int = K, by: str = "batch_time",
                    shuffled: bool = False) -> DataFrame:
    """The first k distinct vectors of each batch in lexicographic order, or in that of their hashes.

    ``row_number() <= k`` lets Spark insert a partial per-partition group
    limit before the shuffle, so a huge batch only ships k candidates from
    each partition.
    """
    distinct = vectors.select(by, F.col("features").alias("centre")).distinct()
    w = Window.partitionBy(by).orderBy(*[F.xxhash64("centre")] * shuffled, "centre")
    return distinct.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k) \
        .select(by, (F.col("_rank") - 1).cast("int").alias("cluster"), "centre")


def centre_sets(centres: DataFrame, by: str = "batch_time") -> DataFrame:
    """One row per batch holding its centres as an array of (cluster, centre)."""
    return centres.groupBy(by).agg(
        F.sort_array(F.collect_list(F.struct("cluster", "centre"))).alias("centres"))


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0), lambda acc, x: acc + x)


def nearest(features: Column, centres: Column) -> Column:
    """struct(d2, cluster) of the nearest centre; ties go to the lowest cluster."""
    return F.array_min(F.transform(centres, lambda c: F.struct(
        squared_distance(features, c["centre"]).alias("d2"), c["cluster"].alias("cluster"))))


def assign_clusters(vectors: DataFrame, centres: DataFrame, by: str = "batch_time") -> DataFrame:
    """Adds ``cluster`` (nearest centre of the row's batch) and ``distance``."""
    sets = centre_sets(centres, by)
    near = nearest(F.col("features"), F.col("centres"))
    return vectors.join(sets, by).withColumn("_n", near) \
        .withColumn("cluster", F.col("_n.cluster")) \
        .withColumn("distance", F.sqrt(F.col("_n.d2"))) \
        .drop("_n", "centres")


def clustering_cost(assigned: DataFrame, by: str = "batch_time") -> DataFrame:
    """Vectors and within-cluster sum of squared distances per batch."""
    return assigned.groupBy(by).agg(F.count(F.lit(1)).alias("vectors"),
                                    F.sum(F.col("distance") * F.col("distance")).alias("cost"))


def sample_size(n: Column) -> Column:
    """Draws for a batch of n rows: 130 if n/2 > 130, 0.75 n if n/2 < 70, else n/2."""
    h = F.floor(n / 2)
    return F.when(h > MOST_DRAWS, F.lit(MOST_DRAWS)).when(h < 70, F.floor(n * 0.75)).otherwise(h).cast("int")


def sample_batches(vectors: DataFrame, seed: int = SAMPLE_SEED, by: str = "batch_time",
                   order: str = "msg_id") -> DataFrame:
    """Exact-size sample with replacement from each batch: (by, draw, row columns).

    Each draw picks one of the batch's n positions.  At most 130 different ones
    come up, so only that many rows are needed: the first in an order shuffled
    by the seed, of which every partition sends on no more than 130 per batch.
    The i-th lowest position drawn stands for the i-th of these rows.  The same
    seed and data give the same draws whatever the partitioning or batch size.
    """
    shuffled = Window.partitionBy(by).orderBy(F.xxhash64(F.lit(seed), F.col(order)), order)
    rows = vectors.withColumn("_row", F.row_number().over(shuffled)).filter(F.col("_row") <= MOST_DRAWS)
    counts = vectors.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    draws = counts.withColumn("size", sample_size(F.col("n"))).filter(F.col("size") > 0) \
        .select(by, "n", F.explode(F.sequence(F.lit(1), F.col("size"))).alias("draw")) \
        .withColumn("_pos", F.pmod(F.xxhash64(F.lit(seed), F.unix_micros(F.col(by)), F.col("draw")),
                                   F.col("n"))) \
        .withColumn("_row", F.dense_rank().over(Window.partitionBy(by).orderBy("_pos")))
    return draws.select(by, "_row", F.col("draw").cast("int")).join(rows, [by, "_row"]).drop("_row")


def cluster_sizes(centres: DataFrame, assigned: DataFrame, drawn: DataFrame,
                  by: str = "batch_time") -> DataFrame:
    """Vectors and sampled draws nearest each centre; empty clusters give 0."""
    whole = assigned.groupBy(by, "cluster").agg(F.count(F.lit(1)).alias("vectors"))
    sampled = drawn.groupBy(by, "cluster").agg(F.count(F.lit(1)).alias("sampled"))
    return centres.select(by, "cluster").join(whole, [by, "cluster"], "left") \
        .join(sampled, [by, "cluster"], "left") \
        .select(by, "cluster", F.coalesce("vectors", F.lit(0)).alias("vectors"),
                F.coalesce("sampled", F.lit(0)).alias("sampled"))


def cluster_examples(drawn: DataFrame, limit: int = EXAMPLES, by: str = "batch_time",
                     counted: bool = False) -> DataFrame:
    """The first ``limit`` draws of each cluster in draw order, with decoded labels.

    ``drawn`` carries the four feature weight texts; labels are decoded from
    the text, never from the double.  When ``counted``, each row also says how many
    draws its cluster has in all (``sampled``).
    """
    cluster = Window.partitionBy(by, "cluster")
    if counted:
        drawn = drawn.withColumn("sampled", F.count(F.lit(1)).over(cluster))
    w = cluster.orderBy("draw")
    labels = F.transform(F.array(*FEATURE_WEIGHTS), decode_weight)
    return drawn.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= limit) \
        .select(by, "cluster", F.col("pos").cast("int"), "msg_id", "features",
                labels.alias("labels"), *["sampled"] * counted)


def _lloyd_round(weighted: DataFrame, sets: DataFrame, by: str, dims: int) -> DataFrame:
    """The centre sets after one more round, and whether a batch's centres still move."""
    sums = ", ".join(f"sum(n * features[{i}]) / sum(n)" for i in range(dims))
    drift = f"abs(new - old) > {SETTLED} * (abs(new) + abs(old))"
    means = (weighted.join(sets, by)
             .withColumn("_old", F.get("centres", nearest(F.col("features"), F.col("centres"))["cluster"])["centre"])
             .groupBy(by, "_old").agg(F.expr(f"array({sums})").alias("centre"), F.sum("n").alias("size")))
    return means.groupBy(by).agg(
        F.expr("transform(array_sort(collect_list(struct(centre, size))),"
               " (c, i) -> struct(i as cluster, c.centre, c.size))").alias("centres"),
        F.expr(f"bool_or(exists(zip_with(centre, _old, (new, old) -> {drift}), moved -> moved))").alias("moving"))


def fit_batches(vectors: DataFrame, k: int = K, max_iter: int = MAX_ITER,
                by: str = "batch_time", dims: int = 4, whole: int = WHOLE) -> DataFrame:
    """Lloyd's k-means on every batch at once, starting from vectors picked by hash.

    Vectors are first folded into distinct vectors with their multiplicity
    (features take few distinct values), and the rounds run on those.  A batch
    with at most k distinct vectors thus keeps them as its centres.  A batch is
    done when its centres stay where they are.  Centres are numbered anew in
    ascending order each round, so ties go to the same cluster as in the result.
    Clusters that lose all vectors are dropped, so no centre is empty.

    A batch with at most ``whole`` distinct vectors is sent to one task, which
    runs all its rounds.  Larger batches stay spread over the tasks.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "kmeans")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    weighted = stored(vectors.filter(F.col(by).isNotNull()).groupBy(by, "features")
                      .agg(F.count(F.lit(1)).alias("n")), "weighted")
    # There is at most one large batch for every ``whole`` vectors, so their keys are few.
    large = F.broadcast(stored(weighted.groupBy(by).agg(F.count(F.lit(1)).alias("_distinct"))
                               .filter(F.col("_distinct") > whole).select(by), "large"))
    small = weighted.join(large, by, "left_anti").repartition(by) \
        .sortWithinPartitions(by, F.xxhash64("features"), "features")
    kind = weighted.schema[by].dataType.simpleString()
    fits = stored(small.mapInArrow(partial(fit_sorted, by=by, k=k, max_iter=max_iter),
                                   f"`{by}` {kind}, cluster int, centre array<double>, size bigint"), "small")
    if large.isEmpty():
        return fits
    return fits.unionByName(_fit_spread(weighted.join(large, by, "left_semi"), k, max_iter, by, dims, stored))


def _fit_spread(weighted: DataFrame, k: int, max_iter: int, by: str, dims: int,
                stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The fits of batches whose vectors stay spread over the tasks.

    A round passes on only each batch's centres.  A few rounds run in one job,
    which writes them under the checkpoint root: lineage stays that short, and
    only moving batches are carried on.
    """
    sets = centre_sets(standin_centres(weighted, k, by, shuffled=True), by)
    done, rounds = [], 0
    while rounds < max_iter:
        for _ in range(min(ROUNDS_PER_JOB, max_iter - rounds)):
            sets = _lloyd_round(weighted, sets.select(by, "centres"), by, dims)
            rounds += 1
        result = stored(sets, f"round-{rounds}")
        done.append(result if rounds == max_iter else result.filter(~F.col("moving")))
        sets = result.filter("moving")
        if sets.isEmpty():
            break
    return reduce(DataFrame.unionByName, done).select(by, F.explode("centres").alias("c")).select(
        by, F.col("c.cluster").alias("cluster"), F.col("c.centre").alias("centre"),
        F.col("c.size").cast("bigint").alias("size"))
