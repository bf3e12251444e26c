"""Page extraction, chart helpers and reference CSV files against DuckDB, plus literals."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tickstream.functions.text import csv_fields
from tickstream.operators import charts as CH
from tickstream.plans import pages as Q
from tickstream.plans import refcsv as R

CASES = [
    (Q.extract_links, Q.EXTRACT_LINKS_SQL, ["page_id", "pos"]),
    (Q.extend_page_frontier, Q.EXTEND_PAGE_FRONTIER_SQL, ["path"]),
    (Q.directory_crawl_job, Q.DIRECTORY_CRAWL_JOB_SQL, ["path"]),
    (Q.extract_bank_rows, Q.EXTRACT_BANK_ROWS_SQL, ["page_id", "row_no"]),
    (Q.bank_directory_job, Q.BANK_DIRECTORY_JOB_SQL, ["page_id", "row_no"]),
    (Q.matrix_to_links, Q.MATRIX_TO_LINKS_SQL, ["matrix_id", "i", "j"]),
    (Q.check_region_codes, Q.CHECK_REGION_CODES_SQL, ["list_id"]),
    (R.read_reference_csv, R.READ_REFERENCE_CSV_SQL, ["line_no"]),
    (R.reference_publish_job, R.REFERENCE_PUBLISH_JOB_SQL, ["file_name", "line_no"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duck(sf001), sql, key)


def test_clicks_from_the_index(spark, tmp_path):
    def page(url, *links):
        return url, "".join(f'<a href="{link}">x</a>' for link in links)

    pages = [page("http://b/browse/A", "/one", "/two"), page("http://b/one", "/deep", "/browse/A"),
             page("http://b/deep", "/deeper", "/one"), page("http://b/one", "/two"), page("http://b/alone", "/far")]
    frame = spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(pages)],
                                  "page_id long, url string, html string") \
        .withColumns({"country": F.lit(None).cast("string"), "fetched_at": F.current_timestamp()})
    frame.write.parquet(str(tmp_path / "bank_pages.parquet"))
    found = {row.path: (row.clicks, row.fetches) for row in Q.directory_crawl_job(spark, str(tmp_path)).collect()}
    assert found == {"/browse/A": (0, 1), "/one": (1, 2), "/two": (1, 0), "/deep": (2, 1), "/deeper": (3, 0),
                     "/alone": (None, 1)}


def test_matrix_law(spark):
    df = spark.createDataFrame([(1, i, [float(3 * i + j) for j in range(3)]) for i in range(3)],
                               "matrix_id long, row_idx int, cells array<double>")
    links = CH.matrix_links(df).collect()
    assert len(links) == 8 and all((r.i, r.j) != (0, 0) for r in links)


def test_region_lists(spark):
    df = spark.createDataFrame([(1, 0, "NY"), (1, 1, "MI"), (1, 2, "NM"), (2, 0, "NY"), (2, 1, "MI"),
                                (2, 2, "USA"), (3, 0, None)], "list_id long, pos int, code string")
    got = {r.list_id: (r.valid, r.code_length) for r in CH.region_code_check(df).collect()}
    assert got == {1: (True, 2), 2: (False, None), 3: (False, None)}


def test_csv_fields(spark):
    # Made-up clearing-house lines for the test.
    df = spark.createDataFrame([('K1,ALPHA CC, SA,PT,REG',), ('"a ""b""",,"c,d"',), ('',)], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got == [["K1", "ALPHA CC", " SA", "PT", "REG"], ['a "b"', "", "c,d"], [""]]
