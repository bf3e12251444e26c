"""Instrument-list queries against DuckDB, literal cases and the resumable refresh."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tickstream.operators import instruments as I
from tickstream.plans import instruments as Q

CASES = [
    (Q.clean_symbol_lines, Q.CLEAN_SYMBOL_LINES_SQL, ["line_no"]),
    (Q.symbol_clean_audit, Q.SYMBOL_CLEAN_AUDIT_SQL, []),
    (Q.refresh_candidates, Q.REFRESH_CANDIDATES_SQL, ["line_no"]),
    (Q.pending_symbols, Q.PENDING_SYMBOLS_SQL, ["line_no"]),
    (Q.refresh_batch_cap, Q.REFRESH_BATCH_CAP_SQL, ["mode", "line_no"]),
    (Q.latest_symbol_quotes, Q.LATEST_SYMBOL_QUOTES_SQL, ["symbol"]),
    (Q.refresh_currency_quotes, Q.REFRESH_CURRENCY_QUOTES_SQL, ["symbol_key"]),
    (Q.refresh_symbol_quotes, Q.REFRESH_SYMBOL_QUOTES_SQL, ["symbol_key"]),
    (Q.currency_refresh_job, Q.CURRENCY_REFRESH_JOB_SQL, ["line_no"]),
    (Q.symbol_refresh_job, Q.SYMBOL_REFRESH_JOB_SQL, ["line_no"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duck(sf001), sql, key)


def test_audit_counted_while_writing(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/symbol_lines.parquet").repartition(5)
    for name, part in (("all", lines), ("none", lines.limit(0))):
        I.write_clean(part, str(tmp_path / name))
        audit = spark.read.parquet(f"{tmp_path}/{name}/audit").collect()
        assert audit == I.clean_audit(part).collect()
        assert spark.read.text(f"{tmp_path}/{name}/symbols_csv").count() == audit[0].lines_kept


def test_clean_literals(spark):
    lines = spark.createDataFrame(
        [(1, "ABC\tAcme (UK)"), (2, "3M\tAcme"), (3, "ABC\t"), (4, ""), (5, "Ab\tSchön")],
        "line_no long, line string")
    assert [r.line for r in I.clean_lines(lines).collect()] == ["ABC,Acme (UK)"]


def test_capitalise(spark):
    df = spark.createDataFrame([("mutual FUND",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(I.capitalise(F.col("t"))).collect()] == ["Mutual fund", "", None]


def test_refresh_resumes(spark, sf001):
    path = tempfile.mkdtemp(prefix="refresh-") + "/refreshed"
    first = Q.currency_refresh_job(spark, sf001, refreshed=path).count()
    again = Q.currency_refresh_job(spark, sf001, refreshed=path).count()
    assert first > 0 and again == 0
