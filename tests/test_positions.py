"""Valuation and risk of banks' holdings against DuckDB, their law and worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tickstream.operators import positions as P
from tickstream.plans import positions as Q

CASES = [
    (Q.bank_valuation_job, Q.BANK_VALUATION_JOB_SQL, ["trade_date", "bank_key", "currency"]),
    (Q.bank_risk_job, Q.BANK_RISK_JOB_SQL, ["bank_key", "currency"]),
]
TRADE = ("trade_id long, exec_time timestamp, party_key long, counterparty_key long, symbol_key long,"
         " side string, price double, volume long")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, scale, query, sql, key):
    assert_same(query(spark, data_dir(scale)), duck(data_dir(scale)), sql, key)


def test_one_bank_gains_what_others_lose(spark, sf001):
    sums = Q.bank_valuation_job(spark, sf001).groupBy("trade_date", "currency").agg(
        *[F.abs(F.sum(name)).alias(name) for name in ("value", "cash", "result")])
    assert sums.filter("value > 0.1 or cash > 0.1 or result > 0.1").isEmpty()


def market(spark, trades):
    """Trades of (day, party, counterparty, instrument, side, price, volume); one currency."""
    rows = [(number, dt.datetime(2026, 3, 2 + day, 12), *rest) for number, (day, *rest) in enumerate(trades)]
    symbols = spark.createDataFrame([(1, "usd"), (2, "USD"), (3, ""), (4, None)], "symbol_key long, currency string")
    return spark.createDataFrame(rows + rows[:1], TRADE), symbols


def test_worked_valuation(spark):
    trades = [(0, 7, 8, 1, "B", 10.0, 5), (2, 8, 9, 1, "B", 12.0, 1), (3, 7, 8, 1, "S", 11.0, 5),
              (3, 7, 7, 2, "B", 3.0, 4), (5, 7, 8, 3, "B", 1.0, 1), (6, 7, 8, 1, "X", 1.0, 1)]
    rows = P.bank_valuation(*market(spark, trades)).collect()
    found = {(row.trade_date.day - 2, row.bank_key): (row.value, row.cash, row.result) for row in rows}
    assert len(rows) == len(found) and {row.currency for row in rows} == {"USD"}
    assert found == {
        (0, 7): (50.0, -50.0, 0.0), (0, 8): (-50.0, 50.0, 0.0),
        (2, 7): (60.0, -50.0, 10.0), (2, 8): (-48.0, 38.0, -10.0), (2, 9): (-12.0, 12.0, 0.0),
        (3, 7): (0.0, 5.0, 5.0), (3, 8): (11.0, -17.0, -6.0), (3, 9): (-11.0, 12.0, 1.0)}


def test_worked_risk(spark):
    prices = [10.0, 9.0, 12.0, 12.0, 11.5]
    trades = [(day, 7, 8, 1, "B", price, 1) for day, price in enumerate(prices)] + [(4, 9, 9, 2, "B", 1.0, 1)]
    rows = {row.bank_key: tuple(row)[2:] for row in P.bank_risk(*market(spark, trades)).collect()}
    # Bank 7 holds 5 and loses 5, -15, 0 and 2.5; bank 8 owes them; bank 9 holds nothing.
    assert rows == {7: (4, 5.0, 5.0), 8: (4, 15.0, 15.0), 9: (4, 0.0, 0.0)}
    half = {row.bank_key: row.value_at_risk for row in P.bank_risk(*market(spark, trades), percent=50).collect()}
    assert half == {7: 0.0, 8: -2.5, 9: 0.0}


def test_a_single_day_or_no_trades(spark):
    one = [(0, 7, 8, 1, "B", 10.0, 5)]
    assert {tuple(row)[2:] for row in P.bank_risk(*market(spark, one)).collect()} == {(0, None, None)}
    executions, symbols = market(spark, one)
    for job in (P.bank_valuation, P.bank_risk):
        assert job(executions.limit(0), symbols).count() == 0
