"""Positions, settlement and trading hours against DuckDB."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tickstream.plans import trading as Q

CASES = [
    (Q.bank_position_job, Q.BANK_POSITION_JOB_SQL, ["trade_date", "party", "symbol"]),
    (Q.clearing_settlement_job, Q.CLEARING_SETTLEMENT_JOB_SQL,
     ["trade_date", "ccp_key", "currency", "bank_key"]),
    (Q.exchange_session_legs, Q.EXCHANGE_SESSION_LEGS_SQL, ["msg_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, scale, query, sql, key):
    base = data_dir(scale)
    found = query(spark, base)
    assert not found.isEmpty()
    assert_same(found, duck(base), sql, key)
