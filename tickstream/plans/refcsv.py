"""Named queries over the reference CSV files held as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import refcsv as RC
from tickstream.session import run_folder
from tickstream.sources.tables import read_table

# DuckDB: fields of a CSV line, the same split and unquoting rule.
FIELDS_SQL = """list_transform(regexp_extract_all(line || ',', '((?:[^",]+|"[^"]*"|")*),', 1),
  lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                 THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)"""
SPLIT_CTE = f"""
sp AS (SELECT file_name, line_no, line, {FIELDS_SQL} AS fields FROM ref_csv_lines),
hd AS (SELECT file_name, fields AS header FROM sp WHERE line_no = 1),
data AS (
  SELECT s.file_name, s.line_no, s.line, s.fields, h.header,
         CAST(len(s.fields) AS INTEGER) AS n_fields, CAST(len(h.header) AS INTEGER) AS header_fields,
         len(s.fields) <> len(h.header) AS flagged
  FROM sp s LEFT JOIN hd h USING (file_name) WHERE s.line_no > 1 AND s.line <> '')"""


def read_reference_csv(spark: SparkSession, base: str, file: str = "ccps.csv") -> DataFrame:
    """One reference CSV file as named string columns, rows with the wrong field
    count kept and flagged.  The header line (one row) names the columns."""
    lines = read_table(spark, base, "ref_csv_lines").filter(F.col("file_name") == file)
    split = RC.split_lines(lines)
    header = RC.headers(lines).first()
    return RC.file_table(split, list(header.header) if header else [])


READ_REFERENCE_CSV_SQL = "WITH " + SPLIT_CTE + """
SELECT line_no, fields[1] AS BICCode, fields[2] AS FullName, fields[3] AS CountryCode,
       fields[4] AS Authority, flagged, CASE WHEN flagged THEN line END AS raw
FROM data WHERE file_name = 'ccps.csv'"""


def reference_publish_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Split the four reference CSV files and publish one Parquet table per file.

    Each table has string columns named by its file's header; publishing
    fails if a target table already exists.  Returns every split line.
    """
    lines = read_table(spark, base, "ref_csv_lines")
    split = RC.split_lines(lines)
    folder = out or run_folder(spark, "reference_tables")
    snapshot = f"{run_folder(spark, 'reference_lines')}/lines"
    split.write.parquet(snapshot)
    split = spark.read.parquet(snapshot)
    for row in RC.headers(lines).collect():
        name, columns = row.file_name.rsplit(".", 1)[0], list(row.header)
        RC.file_table(split.filter(F.col("file_name") == row.file_name), columns).select(columns) \
            .write.mode("errorifexists").parquet(f"{folder}/{name}")
    return split.select("file_name", "line_no", "n_fields", "header_fields", "flagged", "fields")


REFERENCE_PUBLISH_JOB_SQL = "WITH " + SPLIT_CTE + \
    " SELECT file_name, line_no, n_fields, header_fields, flagged, fields FROM data"
