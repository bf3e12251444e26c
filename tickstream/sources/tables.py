"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the trade-stream data model, one Parquet dataset each.
TABLES = ("trade_messages", "executions", "banks", "symbols", "ccps", "exchanges",
          "exchange_codes", "quote_responses", "bank_pages", "symbol_lines", "ref_csv_lines", "chart_matrices",
          "region_lists")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder.  Column pruning and filter pushdown reach the
    Parquet scan because every operator downstream is declarative."""
    return spark.read.parquet(table_path(base, name))
