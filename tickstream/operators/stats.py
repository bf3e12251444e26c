"""Per-batch counts and feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions import jsonfields as J
from tickstream.operators import messages as M


def feature_stats(vectors: DataFrame, by: str = "batch_time", nonzero: bool = False,
                  count_name: str = "vectors") -> DataFrame:
    """Count, mean and sample variance of each feature per group.

    A single-row group has variance 0 rather than NULL, matching the
    summariser the batch report was first built on.  All aggregates are
    declarative, so Spark combines them map-side before the shuffle.
    """
    f = F.col("features")
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [F.avg(f[i]).alias(f"mean_{n}") for i, n in enumerate(J.FEATURE_NAMES)]
    aggs += [F.coalesce(F.var_samp(f[i]), F.lit(0.0)).alias(f"var_{n}")
             for i, n in enumerate(J.FEATURE_NAMES)]
    if nonzero:
        aggs += [F.count_if(f[i] != 0).alias(f"nonzero_{n}") for i, n in enumerate(J.FEATURE_NAMES)]
    return vectors.groupBy(by).agg(*aggs)


def batch_counts(messages: DataFrame, seconds: int = M.BATCH_SECONDS) -> DataFrame:
    """Trade-topic messages received per arrival batch and how many gave a vector."""
    msgs = M.on_topic(messages).select(
        "arrival_time", J.once(J.text_fields(F.col("value"), J.FEATURE_WEIGHTS), "t"))
    t = F.col("t")
    has_vector = F.coalesce(J.is_object_struct(t) & M.all_present(t), F.lit(False))
    return msgs.groupBy(M.batch_time(seconds=seconds).alias("batch_time")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(has_vector).alias("vectors")) \
        .withColumn("dropped", F.col("received") - F.col("vectors"))


def summary_from_parsed(parsed: DataFrame) -> DataFrame:
    """Per arrival batch: received, vectors, feature means and sample variances.

    One pass: the vector is NULL for messages that give none, and the
    aggregates skip NULLs, so counts and moments come from the same grouped
    aggregation.  Means and variances are NULL for a batch with no vector;
    a single vector has variance 0.
    """
    t = F.col("t")
    vec = F.when(F.col("is_object") & M.all_present(t), M.features_of(t))
    rows = parsed.select("batch_time", vec.alias("features"))
    f = F.col("features")
    aggs = [F.count(F.lit(1)).alias("received"), F.count("features").alias("vectors")]
    aggs += [F.avg(f[i]).alias(f"mean_{n}") for i, n in enumerate(J.FEATURE_NAMES)]
    aggs += [F.var_samp(f[i]).alias(f"v_{n}") for i, n in enumerate(J.FEATURE_NAMES)]
    out = rows.groupBy("batch_time").agg(*aggs)
    for n in J.FEATURE_NAMES:
        out = out.withColumn(f"var_{n}", F.when(F.col("vectors") > 0,
                                                F.coalesce(F.col(f"v_{n}"), F.lit(0.0))))
    return out.drop(*[f"v_{n}" for n in J.FEATURE_NAMES])
