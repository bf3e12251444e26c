"""Named queries over the reference tables and executions.

Covers the usability rules, currency buckets and character-code ids, the
reference maxima, enrichment of executions, leg expansion with weights, the
orphan quarantine, trade production and the bank export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import refdata as R
from tickstream.session import run_folder
from tickstream.sources import sinks
from tickstream.sources.broker import Broker
from tickstream.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def code_sql(e: str) -> str:
    """DuckDB form of the character-code id of a text expression."""
    return (f"(CASE WHEN ({e}) IS NULL THEN NULL WHEN upper({e}) = 'OTHER' THEN '' ELSE "
            f"ltrim(array_to_string(list_transform(string_split({e}, ''), lambda c: "
            f"CASE WHEN c = '' THEN '' ELSE printf('%03d', unicode(c)) END), ''), '0') END)")


def weight_sql(e: str) -> str:
    code = f"coalesce({code_sql(e)}, '')"
    return f"(CASE WHEN {code} = '' THEN '0.00000000001' ELSE '0.' || {code} END)"


def bucket_sql(e: str) -> str:
    return (f"(CASE WHEN upper({e}) IN ('USD', 'AUD', 'GBP', 'YEN', 'EUR', 'CAD') "
            f"THEN upper({e}) ELSE 'OTHER' END)")


def _id_sql(e: str) -> str:
    code = code_sql(e)
    return f"coalesce(CASE WHEN {code} <> '' THEN TRY_CAST({code} AS DOUBLE) END, 0.0)"


USABLE_BANKS_WHERE = "swift IS NOT NULL AND swift <> '' AND NOT contains(swift, '\"')"
USABLE_SYMBOLS_WHERE = "currency IS NOT NULL AND currency <> ''"


def usable_banks(spark: SparkSession, base: str) -> DataFrame:
    """Banks that trades can draw from."""
    return R.usable_banks(_t(spark, base, "banks"))


USABLE_BANKS_SQL = f"SELECT * FROM banks WHERE {USABLE_BANKS_WHERE}"


def usable_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Instruments that trades can draw from."""
    return R.usable_symbols(_t(spark, base, "symbols"))


USABLE_SYMBOLS_SQL = f"SELECT * FROM symbols WHERE {USABLE_SYMBOLS_WHERE}"


def bucket_currencies(spark: SparkSession, base: str) -> DataFrame:
    """Each instrument's currency mapped to one of six main currencies or OTHER."""
    return R.bucket_currencies(_t(spark, base, "symbols"))


BUCKET_CURRENCIES_SQL = f"SELECT symbol_key, currency, {bucket_sql('currency')} AS bucket FROM symbols"


def encode_category_ids(spark: SparkSession, base: str) -> DataFrame:
    """Character-code ids of each instrument's symbol, exchange, currency and type."""
    return R.encode_category_ids(_t(spark, base, "symbols"))


ENCODE_CATEGORY_IDS_SQL = "SELECT symbol_key, " + ", ".join(
    f"{code_sql(c)} AS {c}_id" for c in ("symbol", "exchange", "currency", "type")) + " FROM symbols"


def reference_maxima(spark: SparkSession, base: str) -> DataFrame:
    """The five largest character-code ids over the usable reference rows."""
    return R.reference_maxima(_t(spark, base, "banks"), _t(spark, base, "symbols"))


MAXIMA_CTE = f"""
mb AS (SELECT greatest(coalesce(max({_id_sql('substr(swift, 1, 4)')}), 0), 0) AS max_bank,
              greatest(coalesce(max({_id_sql('country')}), 0), 0) AS max_country
       FROM banks WHERE {USABLE_BANKS_WHERE}),
ms AS (SELECT greatest(coalesce(max({_id_sql('symbol')}), 0), 0) AS max_symbol,
              greatest(coalesce(max({_id_sql('currency')}), 0), 0) AS max_currency,
              greatest(coalesce(max({_id_sql('exchange')}), 0), 0) AS max_exchange
       FROM symbols WHERE {USABLE_SYMBOLS_WHERE}),
mx AS (SELECT CAST(max_bank AS DOUBLE) AS max_bank, CAST(max_symbol AS DOUBLE) AS max_symbol,
              CAST(max_country AS DOUBLE) AS max_country, CAST(max_currency AS DOUBLE) AS max_currency,
              CAST(max_exchange AS DOUBLE) AS max_exchange FROM mb, ms)"""
REFERENCE_MAXIMA_SQL = "WITH " + MAXIMA_CTE + " SELECT * FROM mx"

# DuckDB: distinct executions with both banks and the instrument usable, as two legs.
LEGS_CTE = f"""
ex AS (SELECT * FROM executions QUALIFY row_number() OVER (PARTITION BY trade_id) = 1),
ub AS (SELECT * FROM banks WHERE {USABLE_BANKS_WHERE}),
us AS (SELECT * FROM symbols WHERE {USABLE_SYMBOLS_WHERE}),
en AS (
  SELECT e.*, p.swift AS party_swift, p.country AS party_country,
         c.swift AS counterparty_swift, c.country AS counterparty_country,
         s.exchange, s.symbol, s.currency, s.type, s.category, s.unit, k.bic_code AS ccp
  FROM ex e JOIN ub p ON p.bank_key = e.party_key JOIN ub c ON c.bank_key = e.counterparty_key
  JOIN us s ON s.symbol_key = e.symbol_key LEFT JOIN ccps k ON k.ccp_key = e.ccp_key),
legs AS (
  SELECT trade_id, 0 AS leg, party_swift AS party, counterparty_swift AS counterparty, side,
         party_country AS country, en.* EXCLUDE (trade_id, side) FROM en
  UNION ALL
  SELECT trade_id, 1 AS leg, counterparty_swift, party_swift,
         CASE side WHEN 'B' THEN 'S' WHEN 'S' THEN 'B' ELSE side END, counterparty_country,
         en.* EXCLUDE (trade_id, side) FROM en)"""


def attach_reference_maxima(spark: SparkSession, base: str) -> DataFrame:
    """The five reference maxima stamped on every trade leg."""
    legs = R.enriched_legs(_t(spark, base, "executions"), _t(spark, base, "banks"),
                           _t(spark, base, "symbols"), _t(spark, base, "ccps"))
    maxima = R.reference_maxima(_t(spark, base, "banks"), _t(spark, base, "symbols"))
    return legs.select("trade_id", "leg").crossJoin(F.broadcast(maxima))


ATTACH_REFERENCE_MAXIMA_SQL = "WITH " + LEGS_CTE + "," + MAXIMA_CTE + \
    " SELECT trade_id, CAST(leg AS INTEGER) AS leg, mx.* FROM legs, mx"


def encode_leg_weights(spark: SparkSession, base: str) -> DataFrame:
    """The six weight texts of every trade leg."""
    legs = R.enriched_legs(_t(spark, base, "executions"), _t(spark, base, "banks"),
                           _t(spark, base, "symbols"), _t(spark, base, "ccps"), weights=True)
    return legs.select("trade_id", "leg", "party_weight", "counterparty_weight", "exchange_weight",
                       "country_weight", "symbol_weight", "currency_weight")


ENCODE_LEG_WEIGHTS_SQL = "WITH " + LEGS_CTE + f"""
SELECT trade_id, CAST(leg AS INTEGER) AS leg,
       {weight_sql('substr(party, 1, 4)')} AS party_weight,
       {weight_sql('substr(counterparty, 1, 4)')} AS counterparty_weight,
       {weight_sql('exchange')} AS exchange_weight,
       {weight_sql('country')} AS country_weight,
       {weight_sql('symbol')} AS symbol_weight,
       {weight_sql(bucket_sql('currency'))} AS currency_weight
FROM legs"""


def enrich_executions(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Executions with both banks, the clearing house and the instrument attached.

    Executions that cannot be enriched are written to a quarantine table.
    """
    ex, banks, symbols = (_t(spark, base, n) for n in ("executions", "banks", "symbols"))
    path = quarantine or f"{run_folder(spark, 'quarantine')}/orphan_executions"
    R.orphans(ex, banks, symbols).write.mode("append").parquet(path)
    return R.enrich(ex, banks, symbols, _t(spark, base, "ccps"))


ENRICH_EXECUTIONS_SQL = "WITH " + LEGS_CTE + """
SELECT trade_id, make_timestamp(epoch_us(exec_time)) AS exec_time, party_swift, party_country, counterparty_swift, counterparty_country,
       ccp, exchange, symbol, currency, type, category, unit, side, price, volume FROM en"""


def expand_trade_legs(spark: SparkSession, base: str) -> DataFrame:
    """A buy and a sell leg per execution with the banks swapped."""
    return R.expand_legs(_t(spark, base, "executions"), _t(spark, base, "banks"))


EXPAND_TRADE_LEGS_SQL = f"""
WITH ex AS (SELECT * FROM executions QUALIFY row_number() OVER (PARTITION BY trade_id) = 1),
ub AS (SELECT * FROM banks WHERE {USABLE_BANKS_WHERE}),
en AS (SELECT e.*, p.swift AS ps, p.country AS pc, c.swift AS cs, c.country AS cc
       FROM ex e JOIN ub p ON p.bank_key = e.party_key JOIN ub c ON c.bank_key = e.counterparty_key)
SELECT trade_id, 0 AS leg, ps AS party, cs AS counterparty, side, pc AS country, price, volume FROM en
UNION ALL
SELECT trade_id, 1, cs, ps, CASE side WHEN 'B' THEN 'S' WHEN 'S' THEN 'B' ELSE side END, cc, price, volume
FROM en"""


def stamp_trade_times(spark: SparkSession, base: str) -> DataFrame:
    """UTC trade date and millisecond ISO trade time of each execution."""
    ex = R.distinct_executions(_t(spark, base, "executions")).select("trade_id", "exec_time")
    return R.stamp_times(ex).select("trade_id", "trade_date", "trade_time")


STAMP_TRADE_TIMES_SQL = """
SELECT DISTINCT trade_id,
       CAST(make_timestamp(epoch_us(exec_time)) AS DATE) AS trade_date,
       strftime(make_timestamp(epoch_us(exec_time) - epoch_us(exec_time) % 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'
         AS trade_time
FROM executions"""


def orphan_executions(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Executions that cannot become trade legs, with every reason, quarantined."""
    folder = run_folder(spark, "orphans")
    R.orphans(_t(spark, base, "executions"), _t(spark, base, "banks"), _t(spark, base, "symbols")) \
        .write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.write.mode("append").parquet(quarantine or f"{folder}/quarantine")
    return rows


ORPHAN_EXECUTIONS_SQL = f"""
WITH ex AS (SELECT DISTINCT trade_id, party_key, counterparty_key, symbol_key FROM executions),
b AS (SELECT bank_key, ({USABLE_BANKS_WHERE}) AS ok FROM banks),
s AS (SELECT symbol_key, coalesce({USABLE_SYMBOLS_WHERE}, false) AS ok FROM symbols),
j AS (
  SELECT e.trade_id, p.ok AS p_ok, c.ok AS c_ok, y.ok AS s_ok
  FROM ex e LEFT JOIN b p ON p.bank_key = e.party_key LEFT JOIN b c ON c.bank_key = e.counterparty_key
  LEFT JOIN s y ON y.symbol_key = e.symbol_key),
r AS (
  SELECT trade_id, list_filter([
    CASE WHEN p_ok IS NULL THEN 'party_missing' END, CASE WHEN NOT p_ok THEN 'party_unusable' END,
    CASE WHEN c_ok IS NULL THEN 'counterparty_missing' END,
    CASE WHEN NOT c_ok THEN 'counterparty_unusable' END,
    CASE WHEN s_ok IS NULL THEN 'symbol_missing' END, CASE WHEN NOT s_ok THEN 'symbol_unusable' END],
    lambda x: x IS NOT NULL) AS reasons FROM j)
SELECT trade_id, reasons FROM r WHERE len(reasons) > 0"""


def trade_production_job(spark: SparkSession, base: str, out: str | None = None,
                         broker: Broker | None = None) -> DataFrame:
    """Executions turned into enriched, weighted legs and published as JSON messages.

    Publishes the messages to the broker's topic ``trades``, by default files in the
    job's folder, and writes the executions that cannot be enriched to a quarantine
    table; returns the legs.
    """
    ex, banks, symbols, ccps = (_t(spark, base, n) for n in ("executions", "banks", "symbols", "ccps"))
    stage = run_folder(spark, "trade_production")
    folder = out or stage
    R.production_legs(ex, banks, symbols, ccps).write.parquet(f"{stage}/legs")
    legs = spark.read.parquet(f"{stage}/legs")
    (broker or Broker(f"{folder}/messages")).publish(legs, "trades")
    R.orphans(ex, banks, symbols).write.mode("append").parquet(f"{folder}/quarantine")
    return legs.select("trade_id", "leg", "trade_date", "trade_time", "party", "counterparty", "ccp",
                       "exchange", "symbol", "currency", "side", "type", "category", "unit",
                       "country", "price", "volume", "value")


TRADE_PRODUCTION_COLUMNS = ["trade_id", "leg", "trade_date", "trade_time", "party", "counterparty",
                            "ccp", "exchange", "symbol", "currency", "side", "type", "category",
                            "unit", "country", "price", "volume"]

TRADE_PRODUCTION_JOB_SQL = "WITH " + LEGS_CTE + """
SELECT trade_id, CAST(leg AS INTEGER) AS leg,
       CAST(make_timestamp(epoch_us(exec_time)) AS DATE) AS trade_date,
       strftime(make_timestamp(epoch_us(exec_time) - epoch_us(exec_time) % 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'
         AS trade_time,
       party, counterparty, ccp, exchange, symbol, upper(currency) AS currency, side, type, category,
       unit, country, price, volume
FROM legs"""


def sample_reference_rows(spark: SparkSession, base: str, n: int = 2, seed: int = 1) -> DataFrame:
    """n usable banks drawn without replacement, in bank_key order."""
    return R.sample_rows(R.usable_banks(_t(spark, base, "banks")), n, "bank_key", seed)


def export_bank_table(spark: SparkSession, base: str, out: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Usable banks written as quoted CSV with header and as JSON lines; the JSON
    lines file is read back and returned.  ``mode='append'`` adds the rows to
    existing files instead, the CSV part as bare CSV without a header."""
    banks = R.usable_banks(_t(spark, base, "banks"))
    folder = out or run_folder(spark, "bank_export")
    sinks.export_csv(banks.select("name", "country", "city", "branch", "swift"), f"{folder}/banks_csv",
                     quote_all=mode != "append", mode=mode)
    sinks.export_json(banks, f"{folder}/banks_json", mode=mode)
    return sinks.read_json_lines(spark, f"{folder}/banks_json", banks.schema)
