"""Reference CSV files held as text lines: split, flag and publish.

Each line is split with one expression; the header of each file is a
single row, joined back by file name so every line knows the header's
field count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.text import csv_fields


def headers(lines: DataFrame) -> DataFrame:
    """``file_name`` and field names ``header`` of each file, from its line 1."""
    return lines.filter(F.col("line_no") == 1).dropDuplicates(["file_name"]).select(
        "file_name", csv_fields(F.col("line")).alias("header"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every file with their fields and the header's field count.

    Line 1 of each file is its header; empty lines are skipped.  A line is
    flagged when its field count differs from the header's; flagged lines
    are kept as split.
    """
    fields = lines.withColumn("fields", csv_fields(F.col("line")))
    data = fields.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    # One row per file, and every file becomes a table of its own: always few enough to send to
    # all tasks.  So the lines stay where they are read, though they have few different file names.
    return data.join(F.broadcast(headers(lines)), "file_name", "left").select(
        "file_name", "line_no", "line", "fields", "header",
        F.size("fields").alias("n_fields"), F.size("header").alias("header_fields"),
        (F.size("fields") != F.size("header")).alias("flagged"))


def file_table(split: DataFrame, columns: list[str]) -> DataFrame:
    """One file's lines as named string columns, filled in order (missing
    ones NULL, extra ones dropped), with the flag and the raw flagged line."""
    f = F.col("fields")
    return split.select("line_no", *[F.try_element_at(f, F.lit(i + 1)).alias(c)
                                     for i, c in enumerate(columns)],
                        "flagged", F.when(F.col("flagged"), F.col("line")).alias("raw"))
