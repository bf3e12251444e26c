"""Jobs on execution prices: quote audit, price bars, and flows between countries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import instruments as I
from tickstream.operators import messages as M
from tickstream.operators import refdata as R
from tickstream.operators.asof import with_latest
from tickstream.plans.instruments import QUOTES_CTE
from tickstream.session import run_folder
from tickstream.sources.tables import read_table, table_path
from tickstream.streaming import partials as P
from tickstream.streaming.source import stream_path


def execution_price_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each execution's price against the latest quote fetched for its instrument by then.

    ``outside`` tells whether the price lies outside the year range of that quote.
    """
    symbols = read_table(spark, base, "symbols").select("symbol_key", "symbol")
    executions = R.distinct_executions(read_table(spark, base, "executions").select(
        "trade_id", "exec_time", "symbol_key", "price")).join(symbols, "symbol_key", "left")

    def told(name: str) -> Column:
        return F.try_variant_get("_q", f"$.{name}", "string")

    average = told("FiftydayMovingAverage")
    quotes = I.readable_quotes(read_table(spark, base, "quote_responses")).select(
        "symbol", "fetch_id", "fetched_at", M.number(told("YearLow")).alias("low"),
        M.number(told("YearHigh")).alias("high"),
        M.number(F.when(average != "", average).otherwise(told("LastTradePriceOnly"))).alias("quote_price")) \
        .filter(F.col("quote_price").isNotNull())
    priced = with_latest(executions, quotes, "symbol", "exec_time", "fetched_at", "fetch_id", "quote")
    price, quote = F.col("price"), F.col("quote")
    known = quote["low"].isNotNull() & quote["high"].isNotNull()
    return priced.select(
        "trade_id", "symbol", "price", quote["fetch_id"].alias("fetch_id"), quote["quote_price"].alias("quote_price"),
        F.try_divide(price, quote["quote_price"]).alias("ratio"),
        F.when(known, (price < quote["low"]) | (price > quote["high"])).alias("outside"))


EXECUTION_PRICE_AUDIT_SQL = "WITH " + QUOTES_CTE + r""",
told AS (
  SELECT symbol, fetch_id, fetched_at, json_extract_string(q, '$.YearLow') AS low,
         json_extract_string(q, '$.YearHigh') AS high,
         coalesce(nullif(json_extract_string(q, '$.FiftydayMovingAverage'), ''),
                  json_extract_string(q, '$.LastTradePriceOnly')) AS quote FROM readable),
usable AS (
  SELECT symbol, fetch_id, fetched_at, TRY_CAST(low AS DOUBLE) AS low, TRY_CAST(high AS DOUBLE) AS high,
         TRY_CAST(quote AS DOUBLE) AS quote_price
  FROM told WHERE TRY_CAST(quote AS DOUBLE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY fetch_id DESC) = 1),
ex AS (
  SELECT e.*, s.symbol FROM (SELECT DISTINCT trade_id, exec_time, symbol_key, price FROM executions) e
  LEFT JOIN symbols s USING (symbol_key))
SELECT trade_id, ex.symbol, price, fetch_id, quote_price,
       CASE WHEN quote_price <> 0 THEN price / quote_price END AS ratio, price < low OR price > high AS outside
FROM ex ASOF LEFT JOIN usable u ON ex.symbol = u.symbol AND ex.exec_time >= u.fetched_at"""


def _replayed(spark: SparkSession, base: str, totals: Callable[[DataFrame], DataFrame],
              folder: str | None) -> DataFrame:
    """Partial totals of the executions, read as a stream; a folder given again goes on with what is new."""
    folder = folder or run_folder(spark, "totals")
    path = table_path(base, "executions")
    stream = spark.readStream.schema(spark.read.parquet(path).schema).parquet(stream_path(path))
    P.start_partials(stream, totals, f"{folder}/totals", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/totals")


def symbol_price_bars(spark: SparkSession, base: str, length: str = "1 hour", folder: str | None = None) -> DataFrame:
    """Hourly open, high, low and close price with volume per instrument, from the stream of executions."""
    return P.price_bars(_replayed(spark, base, lambda rows: P.price_totals(rows, length), folder))


SYMBOL_PRICE_BARS_SQL = """
WITH ex AS (SELECT DISTINCT trade_id, exec_time, symbol_key, price, volume FROM executions)
SELECT make_timestamp(epoch_us(exec_time) - epoch_us(exec_time) % 3600000000) AS bar_start, symbol_key,
       first(price ORDER BY exec_time, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY exec_time, trade_id) AS close, sum(volume) AS volume,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap, count(*) AS trades
FROM ex GROUP BY ALL"""


def country_flow_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Daily value of trades between countries, from the stream of executions and the reference tables."""
    def totals(rows: DataFrame) -> DataFrame:
        return P.flow_totals(rows, *(read_table(spark, base, name) for name in ("banks", "symbols")))

    return P.country_flows(_replayed(spark, base, totals, folder))


COUNTRY_FLOW_JOB_SQL = r"""
WITH ex AS (SELECT DISTINCT trade_id, exec_time, party_key, counterparty_key, symbol_key, side, price, volume
            FROM executions WHERE side IN ('B', 'S')),
home AS (SELECT bank_key, upper(substr(regexp_replace(swift, '^\s+|\s+$', '', 'g'), 5, 2)) AS land
         FROM banks WHERE swift <> '' AND NOT contains(swift, '"') AND regexp_full_match(land, '[A-Z]{2}'))
SELECT CAST(make_timestamp(epoch_us(exec_time)) AS DATE) AS trade_date,
       CASE side WHEN 'B' THEN c.land ELSE p.land END AS seller_country,
       CASE side WHEN 'B' THEN p.land ELSE c.land END AS buyer_country,
       upper(s.currency) AS currency, count(*) AS trades, sum(price * volume) AS amount
FROM ex JOIN home p ON p.bank_key = party_key JOIN home c ON c.bank_key = counterparty_key
JOIN symbols s USING (symbol_key) WHERE s.currency <> '' GROUP BY ALL"""
