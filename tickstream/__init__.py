"""tickstream: trade-stream analytics on Spark DataFrames.

The package parses and validates JSON trade messages, enriches executions
from bank, instrument and clearing-house tables, encodes categories as
numeric features, computes per-batch statistics and k-means clusters,
publishes JSON batch reports, archives trades as Parquet and maintains the
reference tables.  Every operator is a function over DataFrames, so the same
code serves a Structured Streaming micro-batch and a historical backfill.

Layout:
    functions/  column expressions (JSON fields, character codes, HTML, CSV)
    operators/  DataFrame -> DataFrame building blocks
    sources/    table, stream, CSV and JSON readers and the file sinks
    streaming/  Structured Streaming jobs
    plans/      named queries over a folder of tables: (spark, base) -> DataFrame
"""

__version__ = "0.1.0"
