"""Jobs on what was traded: positions, settlement and trading hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.functions import jsonfields as J
from tickstream.operators import messages as M
from tickstream.operators import refdata as R
from tickstream.plans.batches import OBJECTS_CTE, TRADE_TIME_SQL
from tickstream.sources.tables import read_table


def bank_position_job(spark: SparkSession, base: str) -> DataFrame:
    """Each bank's bought and sold volume per instrument and trade day, and its running position.

    Redelivered messages count once.  Legs are summed per day before the running
    sum, so a bank that trades a lot brings one row per day into its window.
    """
    v = F.col("v")
    names = ("party", "symbol", "side", "volume", "trade_time")
    messages = read_table(spark, base, "trade_messages")
    distinct = M.on_topic(messages).groupBy("value").agg(F.min("msg_id").alias("msg_id")) \
        .withColumn("topic", F.lit(M.TRADE_TOPIC))
    text = {n: F.when(M.vkind(v, n) == "STRING", M.vtext(v, n)) for n in names}
    # A number with a fraction or exponent is no count, even when it is whole: look at its text.
    digits = J.text_fields(F.col("value"), ("volume",))["volume"]
    legs = M.kind_fields(distinct, names).select(
        J.utc_date(J.iso_timestamp(text["trade_time"])).alias("trade_date"),
        text["party"].alias("party"), text["symbol"].alias("symbol"), text["side"].alias("side"),
        F.when((M.vkind(v, "volume") != "STRING") & digits.rlike(r"^-?\d+\z"),
               digits.try_cast("bigint")).alias("volume"))
    legs = legs.filter("trade_date is not null and party <> '' and symbol <> ''"
                       " and side in ('B', 'S') and volume is not null")
    days = legs.groupBy("trade_date", "party", "symbol").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.when(F.col("side") == "B", F.col("volume")).otherwise(0)).alias("bought"),
        F.sum(F.when(F.col("side") == "S", F.col("volume")).otherwise(0)).alias("sold"))
    so_far = Window.partitionBy("party", "symbol").orderBy("trade_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("position", F.sum(F.col("bought") - F.col("sold")).over(so_far))


BANK_POSITION_JOB_SQL = "WITH " + OBJECTS_CTE + f""",
once AS (SELECT DISTINCT value FROM objs),
legs AS (
  SELECT CAST({TRADE_TIME_SQL} AS DATE) AS trade_date,
         json_extract_string(value, '$.party') AS party, json_extract_string(value, '$.symbol') AS symbol,
         json_extract_string(value, '$.side') AS side, TRY_CAST(json_extract(value, '$.volume') AS BIGINT) AS volume
  FROM once
  WHERE json_type(value, '$.volume') IN ('UBIGINT', 'BIGINT') AND json_type(value, '$.party') = 'VARCHAR'
    AND json_type(value, '$.symbol') = 'VARCHAR'),
days AS (
  SELECT trade_date, party, symbol, count(*) AS legs,
         coalesce(sum(volume) FILTER (WHERE side = 'B'), 0) AS bought,
         coalesce(sum(volume) FILTER (WHERE side = 'S'), 0) AS sold
  FROM legs WHERE trade_date IS NOT NULL AND party <> '' AND symbol <> '' AND side IN ('B', 'S')
  GROUP BY ALL)
SELECT *, sum(bought - sold) OVER (PARTITION BY party, symbol ORDER BY trade_date) AS position FROM days"""


def clearing_settlement_job(spark: SparkSession, base: str) -> DataFrame:
    """What each bank pays and receives at its clearing house per trade day and currency.

    Executions with an unusable bank or instrument, or without a clearing house,
    are left out.
    """
    ex, banks, symbols, ccps = (read_table(spark, base, n)
                                for n in ("executions", "banks", "symbols", "ccps"))
    usable = R.usable_banks(banks).select("bank_key")
    trades = ex.dropDuplicates(["trade_id"]).filter(F.col("side").isin("B", "S")) \
        .join(R.usable_symbols(symbols).select("symbol_key", F.upper("currency").alias("currency")), "symbol_key") \
        .join(ccps.select("ccp_key"), "ccp_key", "left_semi") \
        .join(usable.withColumnRenamed("bank_key", "party_key"), "party_key", "left_semi") \
        .join(usable.withColumnRenamed("bank_key", "counterparty_key"), "counterparty_key", "left_semi")
    buys, amount = F.col("side") == "B", F.col("price") * F.col("volume")
    party, other, none = F.col("party_key"), F.col("counterparty_key"), F.lit(0.0)
    # A bank that trades with itself is in two entries but in one trade.
    entries = F.array(
        F.struct(party.alias("bank_key"), F.lit(1).alias("trades"),
                 F.when(buys, amount).otherwise(none).alias("pays"),
                 F.when(buys, none).otherwise(amount).alias("receives")),
        F.struct(other.alias("bank_key"), F.when(party == other, 0).otherwise(1).alias("trades"),
                 F.when(buys, none).otherwise(amount).alias("pays"),
                 F.when(buys, amount).otherwise(none).alias("receives")))
    return trades.select(J.utc_date(F.col("exec_time")).alias("trade_date"), "ccp_key", "currency",
                         F.inline(entries)) \
        .groupBy("trade_date", "ccp_key", "currency", "bank_key") \
        .agg(F.sum("trades").alias("trades"), F.sum("pays").alias("pays"), F.sum("receives").alias("receives")) \
        .withColumn("net", F.col("receives") - F.col("pays"))


CLEARING_SETTLEMENT_JOB_SQL = """
WITH b AS (SELECT bank_key FROM banks WHERE swift <> '' AND NOT contains(swift, '"')),
t AS (
  SELECT DISTINCT ON (trade_id) e.*, upper(s.currency) AS currency FROM executions e
  JOIN symbols s ON s.symbol_key = e.symbol_key AND s.currency <> ''
  WHERE side IN ('B', 'S') AND ccp_key IN (SELECT ccp_key FROM ccps)
    AND party_key IN (SELECT * FROM b) AND counterparty_key IN (SELECT * FROM b)),
sides AS (
  SELECT *, CASE side WHEN 'B' THEN party_key ELSE counterparty_key END AS bank_key,
         price * volume AS pays, 0 AS receives FROM t
  UNION ALL
  SELECT *, CASE side WHEN 'S' THEN party_key ELSE counterparty_key END, 0, price * volume FROM t)
SELECT CAST(make_timestamp(epoch_us(exec_time)) AS DATE) AS trade_date, ccp_key, currency, bank_key,
       count(DISTINCT trade_id) AS trades, sum(pays) AS pays, sum(receives) AS receives,
       sum(receives) - sum(pays) AS net
FROM sides GROUP BY ALL"""


def exchange_session_legs(spark: SparkSession, base: str) -> DataFrame:
    """Trade legs whose trade time is outside the hours of their exchange, in its local time."""
    hours = read_table(spark, base, "exchanges").select(
        "exch_key", *[M.number(F.col(n)).alias(n) for n in ("open_hour", "close_hour", "utc_offset")])
    venues = read_table(spark, base, "exchange_codes").join(hours.select("exch_key"), "exch_key", "left_semi") \
        .groupBy("code").agg(F.min("exch_key").alias("exch_key")).join(hours, "exch_key")
    t = F.col("t")
    legs = M.trade_fields(read_table(spark, base, "trade_messages"), ("exchange", "trade_time")).select(
        "msg_id", t["exchange"].alias("code"), F.unix_micros(J.iso_timestamp(t["trade_time"])).alias("at"))
    utc_hour = F.pmod(F.col("at"), F.lit(86_400_000_000)) / 3_600_000_000
    return legs.join(venues, "code") \
        .withColumn("local_hour", F.pmod(utc_hour + F.col("utc_offset"), F.lit(24.0))) \
        .filter("not (open_hour <= local_hour and local_hour < close_hour)") \
        .select("msg_id", "exch_key", "local_hour")


EXCHANGE_SESSION_LEGS_SQL = "WITH " + OBJECTS_CTE + f""",
legs AS (SELECT msg_id, json_extract_string(value, '$.exchange') AS code, {TRADE_TIME_SQL} AS traded FROM objs),
venues AS (
  SELECT code, exch_key, TRY_CAST(open_hour AS DOUBLE) AS opens, TRY_CAST(close_hour AS DOUBLE) AS closes,
         TRY_CAST(utc_offset AS DOUBLE) AS off
  FROM exchange_codes JOIN exchanges USING (exch_key)
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY exch_key) = 1),
hours AS (
  SELECT msg_id, exch_key, opens, closes,
         ((epoch_us(traded) % 86400000000) / 3600000000.0 + off + 48) % 24 AS local_hour
  FROM legs JOIN venues USING (code))
SELECT msg_id, exch_key, local_hour FROM hours WHERE NOT (opens <= local_hour AND local_hour < closes)"""
