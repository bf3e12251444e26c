"""Intermediate tables and column helpers of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickstream.session import run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared checkpoint folder and read back.

    Later steps then start from the files, so a lost executor costs only the
    tasks it was running.
    """
    spark = frame.sparkSession
    path = f"{run_folder(spark, name)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
