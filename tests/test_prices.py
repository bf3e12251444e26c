"""Price audit, price bars and country flows against SQL, plain searches and restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows
from tickstream.operators.asof import with_latest
from tickstream.plans import prices as Q
from tickstream.streaming import partials as P

CASES = [
    (Q.execution_price_audit, Q.EXECUTION_PRICE_AUDIT_SQL, ["trade_id"]),
    (Q.symbol_price_bars, Q.SYMBOL_PRICE_BARS_SQL, ["bar_start", "symbol_key"]),
    (Q.country_flow_job, Q.COUNTRY_FLOW_JOB_SQL, ["trade_date", "seller_country", "buyer_country", "currency"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, scale, query, sql, key):
    assert_same(query(spark, data_dir(scale)), duck(data_dir(scale)), sql, key)


@pytest.mark.parametrize("period", ["1 hour", "7 seconds"])
def test_latest_record_is_that_of_a_plain_search(spark, period):
    draw, t0 = random.Random(2), dt.datetime(2026, 3, 2)
    moment = lambda: t0 + dt.timedelta(seconds=draw.randrange(90))
    # One key holds most rows; many times are equal, so ties are common.
    keys = ["hot"] * 6 + ["a", "b", None]
    events = [(i, draw.choice(keys), moment()) for i in range(300)]
    records = [(i, draw.choice(keys), moment()) for i in range(120)]
    found = with_latest(spark.createDataFrame(events, "id long, k string, at timestamp"),
                        spark.createDataFrame(records, "no long, k string, seen timestamp"),
                        "k", "at", "seen", "no", period=period).collect()
    assert len(found) == len(events)
    for row in found:
        earlier = [(seen, no) for no, k, seen in records if k == row.k and k is not None and seen <= row["at"]]
        assert (row.latest and row.latest["no"]) == (max(earlier)[1] if earlier else None)


def test_every_execution_counts_once_after_a_restart(spark, sf001, tmp_path):
    """Executions come in three runs, repeats and late ones among them."""
    whole = spark.read.parquet(f"{sf001}/executions.parquet")
    source, folder = f"{tmp_path}/executions.parquet", str(tmp_path / "job")
    for run in range(3):
        part = whole.filter(F.pmod(F.hash("trade_id"), F.lit(3)) == run)
        again = whole.filter(F.pmod(F.hash("trade_id"), F.lit(30)) == 0)
        part.union(again).coalesce(1).write.mode("append").parquet(source)
        bars = Q.symbol_price_bars(spark, str(tmp_path), folder=folder)
    key = lambda row: (row["bar_start"], row["symbol_key"])
    got, want = (sorted(spark_rows(rows.drop("vwap")), key=key) for rows in (bars, Q.symbol_price_bars(spark, sf001)))
    assert got == want


def test_countries_of_swift_codes(spark):
    codes = ["ABCDusXXYYY", " ABCDGB00", "ABCD1200", "AB", None]
    frame = spark.createDataFrame([(code,) for code in codes], "code string")
    assert [row[0] for row in frame.select(P.country_of(F.col("code"))).collect()] == ["US", "GB", None, None, None]
