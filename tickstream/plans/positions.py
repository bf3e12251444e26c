"""Jobs on what banks hold: daily valuation and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import positions as P
from tickstream.sources.tables import read_table


def bank_valuation_job(spark: SparkSession, base: str) -> DataFrame:
    """Each bank's holdings at every trade day's closing prices, against the cash paid and received."""
    return P.bank_valuation(read_table(spark, base, "executions"), read_table(spark, base, "symbols"))


def bank_risk_job(spark: SparkSession, base: str) -> DataFrame:
    """What each bank could lose in a day on its present holdings, by all past price moves."""
    return P.bank_risk(read_table(spark, base, "executions"), read_table(spark, base, "symbols"))


HOLDINGS_CTE = """
ex AS (
  SELECT DISTINCT trade_id, exec_time, CAST(make_timestamp(epoch_us(exec_time)) AS DATE) AS trade_date,
         symbol_key, upper(s.currency) AS currency, price, volume,
         CASE side WHEN 'B' THEN party_key ELSE counterparty_key END AS buyer,
         CASE side WHEN 'B' THEN counterparty_key ELSE party_key END AS seller
  FROM executions JOIN symbols s USING (symbol_key) WHERE side IN ('B', 'S') AND s.currency <> ''),
sides AS (
  SELECT trade_date, symbol_key, currency, buyer AS bank_key, volume, -price * volume AS cash FROM ex
  UNION ALL SELECT trade_date, symbol_key, currency, seller, -volume, price * volume FROM ex),
dates AS (SELECT DISTINCT trade_date FROM ex),
closes AS (
  SELECT d.trade_date, symbol_key, arg_max(price, (exec_time, trade_id)) AS close
  FROM dates d JOIN ex ON ex.trade_date <= d.trade_date GROUP BY ALL)"""

BANK_VALUATION_JOB_SQL = "WITH " + HOLDINGS_CTE + """,
held AS (
  SELECT d.trade_date, bank_key, currency, symbol_key, sum(volume) AS position, sum(cash) AS cash
  FROM dates d JOIN sides s ON s.trade_date <= d.trade_date GROUP BY ALL)
SELECT trade_date, bank_key, currency, round(sum(position * close), 4) AS value, round(sum(cash), 4) AS cash,
       round(sum(position * close) + sum(cash), 4) AS result
FROM held JOIN closes USING (trade_date, symbol_key) GROUP BY ALL"""

BANK_RISK_JOB_SQL = "WITH " + HOLDINGS_CTE + """,
held AS (SELECT bank_key, currency, symbol_key, sum(volume) AS position FROM sides GROUP BY ALL),
moves AS (
  SELECT trade_date, symbol_key, close - lag(close) OVER (PARTITION BY symbol_key ORDER BY trade_date) AS move
  FROM closes),
losses AS (
  SELECT bank_key, currency, d.trade_date, -sum(coalesce(position * move, 0)) AS loss
  FROM held CROSS JOIN (SELECT * FROM dates WHERE trade_date > (SELECT min(trade_date) FROM dates)) d
  LEFT JOIN moves USING (trade_date, symbol_key) GROUP BY ALL),
risks AS (
  SELECT bank_key, currency, count(*) AS days, max(loss) AS worst, quantile_disc(loss, 0.95) AS value_at_risk
  FROM losses GROUP BY ALL)
SELECT bank_key, currency, coalesce(days, 0) AS days, round(worst, 4) AS worst, round(value_at_risk, 4) AS value_at_risk
FROM (SELECT DISTINCT bank_key, currency FROM held) LEFT JOIN risks USING (bank_key, currency)"""
