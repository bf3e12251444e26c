"""Named queries over stored directory pages, chart matrices and region lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import charts as CH
from tickstream.operators import pages as P
from tickstream.session import run_folder
from tickstream.sources import sinks
from tickstream.sources.tables import read_table

# DuckDB forms of the HTML rules.
_CLEAN = r"regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>', '', 'g')"
_TEXT = r"regexp_replace(regexp_replace({x}, '(?s)<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')"

LINKS_CTE = rf"""
cl AS (SELECT page_id, fetched_at, country, {_CLEAN} AS h FROM bank_pages),
an AS (
  SELECT page_id, fetched_at, country,
         list_filter(list_transform(
           list_zip(regexp_extract_all(h, '(?is)<a\b([^>]*)>(.*?)</a\s*>', 1),
                    regexp_extract_all(h, '(?is)<a\b([^>]*)>(.*?)</a\s*>', 2)),
           lambda x: {{'has': regexp_matches(x[1], '(?is)\bhref\s*=\s*"([^"]*)"'),
                       'path': regexp_extract(x[1], '(?is)\bhref\s*=\s*"([^"]*)"', 1),
                       'text': {_TEXT.format(x='x[2]')}}}),
           lambda a: a.has AND a.text <> '') AS kept
  FROM cl),
links AS (
  SELECT page_id, fetched_at, country, CAST(generate_subscripts(kept, 1) AS INTEGER) AS pos,
         unnest(kept) AS a FROM an)"""


def directory_crawl_job(spark: SparkSession, base: str, start: str = "/browse/") -> DataFrame:
    """How many clicks each page of the bank directory is from its index, and which were never fetched."""
    folder = run_folder(spark, "crawl")

    def store(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    return P.clicks_from(read_table(spark, base, "bank_pages"), start, store)


# Paths are followed breadth first; a path is kept at the least depth at which it was met.
DIRECTORY_CRAWL_JOB_SQL = "WITH RECURSIVE " + LINKS_CTE + r""",
stored AS (SELECT page_id, regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*', '') AS path FROM bank_pages),
edges AS (SELECT DISTINCT s.path AS source, l.a.path AS target FROM links l JOIN stored s USING (page_id)),
walk AS (
  SELECT DISTINCT path, 0 AS depth FROM stored WHERE path LIKE '/browse/%'
  UNION
  SELECT target, depth + 1 FROM walk JOIN edges ON source = path WHERE depth < 40),
near AS (SELECT path, min(depth) AS clicks FROM walk GROUP BY path),
had AS (SELECT path, count(*) AS fetches FROM stored GROUP BY path)
SELECT path, clicks, coalesce(fetches, 0) AS fetches FROM near FULL JOIN had USING (path)"""


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    """Named links of every stored page, in page order."""
    return P.page_links(read_table(spark, base, "bank_pages")).select("page_id", "pos", "text", "path")


EXTRACT_LINKS_SQL = "WITH " + LINKS_CTE + " SELECT page_id, pos, a.text AS text, a.path AS path FROM links"


def extend_page_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Links not yet known as pages, from their first occurrence."""
    return P.frontier(read_table(spark, base, "bank_pages"))


EXTEND_PAGE_FRONTIER_SQL = "WITH " + LINKS_CTE + r""",
known AS (SELECT DISTINCT regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*', '') AS path FROM bank_pages),
firsts AS (
  SELECT a.path AS path, a.text AS text, page_id, country FROM links
  QUALIFY row_number() OVER (PARTITION BY a.path ORDER BY fetched_at, page_id, pos) = 1)
SELECT * FROM firsts WHERE path NOT IN (SELECT path FROM known)"""

ROWS_CTE = rf"""
cl AS (SELECT page_id, country, {_CLEAN} AS h FROM {{source}}),
rw AS (
  SELECT page_id, country,
         list_filter(list_transform(regexp_extract_all(h, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1),
           lambda r: list_transform(regexp_extract_all(r, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1),
                                    lambda c: {_TEXT.format(x='c')})),
           lambda c: len(c) >= 5 AND regexp_full_match(regexp_replace(c[1], '^([^.]*)\.', '\1'), '[0-9]*'))
           AS kept
  FROM cl),
brows AS (
  SELECT page_id, CAST(generate_subscripts(kept, 1) AS INTEGER) AS row_no, unnest(kept) AS c, country FROM rw)"""
BANK_ROWS_SELECT = " SELECT page_id, row_no, c[2] AS name, c[3] AS city, c[4] AS branch, c[5] AS swift, country FROM brows"


def extract_bank_rows(spark: SparkSession, base: str) -> DataFrame:
    """Bank rows from the tables of every stored page."""
    return P.bank_rows(read_table(spark, base, "bank_pages"))


EXTRACT_BANK_ROWS_SQL = "WITH " + ROWS_CTE.format(source="bank_pages") + BANK_ROWS_SELECT


def bank_directory_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bank rows from the latest fetch of each page, published as JSON lines and
    as a quoted CSV with header name,country,city,branch,swift."""
    rows = P.bank_rows(P.latest_pages(read_table(spark, base, "bank_pages")))
    stage = run_folder(spark, "bank_directory")
    folder = out or stage
    rows.write.parquet(f"{stage}/rows")
    rows = spark.read.parquet(f"{stage}/rows")
    sinks.export_json(rows, f"{folder}/banks_json")
    sinks.export_csv(rows.select("name", "country", "city", "branch", "swift"), f"{folder}/banks_csv")
    return rows


BANK_DIRECTORY_JOB_SQL = "WITH latest AS (SELECT * FROM bank_pages QUALIFY row_number() OVER " \
    "(PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1), " + \
    ROWS_CTE.format(source="latest") + BANK_ROWS_SELECT


def matrix_to_links(spark: SparkSession, base: str) -> DataFrame:
    """Edge list with one link per non-zero cell of each stored matrix."""
    return CH.matrix_links(read_table(spark, base, "chart_matrices"))


MATRIX_TO_LINKS_SQL = """
WITH c AS (SELECT matrix_id, row_idx AS i, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS j,
                  unnest(cells) AS value FROM chart_matrices)
SELECT matrix_id, i, j, value FROM c WHERE value IS NOT NULL AND value <> 0"""


def check_region_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each region list is valid only if all codes have 2 characters or all 3."""
    return CH.region_code_check(read_table(spark, base, "region_lists"))


CHECK_REGION_CODES_SQL = """
WITH a AS (SELECT list_id, count(*) AS codes, count(code) AS nn, min(length(code)) AS lo,
                  max(length(code)) AS hi FROM region_lists GROUP BY list_id)
SELECT list_id, codes, CASE WHEN nn = codes AND lo = hi AND lo IN (2, 3) THEN CAST(lo AS INTEGER) END AS code_length,
       coalesce(nn = codes AND lo = hi AND lo IN (2, 3), false) AS valid FROM a"""
