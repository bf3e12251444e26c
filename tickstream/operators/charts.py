"""Chart helpers restated as table jobs: matrix edge lists and region-code checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_links(matrices: DataFrame) -> DataFrame:
    """One (matrix_id, i, j, value) link per non-null, non-zero cell; -0.0 counts as 0."""
    return matrices.select("matrix_id", F.col("row_idx").alias("i"),
                           F.posexplode("cells").alias("j", "value")) \
        .filter(F.col("value").isNotNull() & (F.col("value") != 0)) \
        .select("matrix_id", F.col("i").cast("int"), F.col("j").cast("int"), "value")


def region_code_check(lists: DataFrame) -> DataFrame:
    """A list is valid when every code is non-null and all have 2 characters or all 3.

    Length counts characters as stored, padding included.
    """
    n = F.length("code")
    agg = lists.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("codes"), F.count("code").alias("_nn"),
        F.min(n).alias("_lo"), F.max(n).alias("_hi"))
    valid = (F.col("_nn") == F.col("codes")) & (F.col("_lo") == F.col("_hi")) & F.col("_lo").isin(2, 3)
    return agg.select("list_id", "codes", F.when(valid, F.col("_lo")).cast("int").alias("code_length"),
                      F.coalesce(valid, F.lit(False)).alias("valid"))
