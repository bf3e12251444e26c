"""Named queries for the instrument list: cleaning, refresh selection and quotes."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickstream.operators import instruments as I
from tickstream.session import run_folder
from tickstream.sources import sinks
from tickstream.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "symbol_lines")


# DuckDB: clean lines, split into fields.
CLEAN_CTE = r"""
clean AS (
  SELECT line_no, array_to_string(string_split(line, chr(9)), ',') AS line
  FROM symbol_lines
  WHERE list_bool_and(list_transform(string_split(line, chr(9)),
                                     lambda f: regexp_full_match(f, '[a-zA-Z&\s\-.()]+')))),
cf AS (SELECT line_no, line, string_split(line, ',') AS f FROM clean)"""


def clean_symbol_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean raw instrument lines: keep all-text lines, rewrite them comma-separated.

    Writes the clean lines as a bare CSV text file and records lines read
    and kept (see ``symbol_clean_audit``); returns the clean lines.
    """
    lines = _lines(spark, base)
    I.write_clean(lines, out or run_folder(spark, "symbol_clean"))
    return I.clean_lines(lines)


CLEAN_SYMBOL_LINES_SQL = "WITH " + CLEAN_CTE + " SELECT line_no, line FROM clean"


def symbol_clean_audit(spark: SparkSession, base: str) -> DataFrame:
    """Lines read, kept and rejected by a cleaning run."""
    return I.clean_audit(_lines(spark, base))


SYMBOL_CLEAN_AUDIT_SQL = "WITH " + CLEAN_CTE + """
SELECT (SELECT count(*) FROM symbol_lines) AS lines_read, (SELECT count(*) FROM clean) AS lines_kept,
       (SELECT count(*) FROM symbol_lines) - (SELECT count(*) FROM clean) AS lines_rejected,
       (SELECT count(*) FROM clean) / (SELECT count(*) FROM symbol_lines) AS kept_ratio"""


def refresh_candidates(spark: SparkSession, base: str, types=("currency",)) -> DataFrame:
    """Clean lines a quote refresh should look up, for the given instrument types."""
    return I.candidates(I.clean_lines(_lines(spark, base)), types).select("line_no", "symbol", "type")


def _cand_sql(types: str) -> str:
    return (f" cand AS (SELECT line_no, f[1] AS symbol, f[4] AS type, f FROM cf "
            f"WHERE len(f) = 12 AND f[2] <> '' AND f[3] <> '' AND f[4] IN ({types}))")


REFRESH_CANDIDATES_SQL = "WITH " + CLEAN_CTE + "," + _cand_sql("'currency'") + \
    " SELECT line_no, symbol, type FROM cand"


def pending_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Equity or untyped candidates not yet present in the refreshed table."""
    cands = I.candidates(I.clean_lines(_lines(spark, base)), ("equity", ""))
    return I.pending(cands, read_table(spark, base, "symbols")).select("line_no", "symbol")


PENDING_SYMBOLS_SQL = "WITH " + CLEAN_CTE + "," + _cand_sql("'equity', ''") + """
SELECT line_no, symbol FROM cand WHERE symbol NOT IN (SELECT symbol FROM symbols WHERE symbol IS NOT NULL)"""


def refresh_batch_cap(spark: SparkSession, base: str) -> DataFrame:
    """The first pending lines of one refresh run per mode: 8,000 currency, 2,000 equity."""
    clean = I.clean_lines(_lines(spark, base))
    done = read_table(spark, base, "symbols")
    parts = []
    for mode, (types, cap) in I.MODES.items():
        capped = I.cap_run(I.pending(I.candidates(clean, types), done), cap)
        parts.append(capped.select(F.lit(mode).alias("mode"), "line_no", "symbol",
                                   F.col("pos").cast("int")))
    return reduce(DataFrame.unionByName, parts)


REFRESH_BATCH_CAP_SQL = "WITH " + CLEAN_CTE + r""",
modes AS (
  SELECT 'currency' AS mode, line_no, f[1] AS symbol FROM cf
  WHERE len(f) = 12 AND f[2] <> '' AND f[3] <> '' AND f[4] = 'currency'
  UNION ALL
  SELECT 'equity', line_no, f[1] FROM cf
  WHERE len(f) = 12 AND f[2] <> '' AND f[3] <> '' AND f[4] IN ('equity', '')),
pend AS (SELECT * FROM modes WHERE symbol NOT IN (SELECT symbol FROM symbols WHERE symbol IS NOT NULL)),
ranked AS (SELECT mode, line_no, symbol,
                  CAST(row_number() OVER (PARTITION BY mode ORDER BY line_no) AS INTEGER) AS pos FROM pend)
SELECT * FROM ranked WHERE (mode = 'currency' AND pos <= 8000) OR (mode = 'equity' AND pos <= 2000)"""


def latest_symbol_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each requested symbol's latest readable stored quote."""
    return I.latest_quotes(read_table(spark, base, "quote_responses"))


QUOTES_CTE = """
qr AS (
  SELECT *, json_extract(body, '$.query.results.quote') AS q FROM quote_responses
  WHERE body IS NOT NULL AND json_valid(body)),
readable AS (SELECT * FROM qr WHERE json_type(q) = 'OBJECT'),
latest AS (
  SELECT symbol, fetch_id, fetched_at,
         json_extract_string(q, '$.Currency') AS currency,
         json_extract_string(q, '$.FiftydayMovingAverage') AS fifty_day_average,
         json_extract_string(q, '$.LastTradePriceOnly') AS last_trade,
         json_extract_string(q, '$.YearLow') AS year_low,
         json_extract_string(q, '$.YearHigh') AS year_high,
         json_extract_string(q, '$.MarketCapitalization') AS market_cap,
         json_extract_string(q, '$.AverageDailyVolume') AS avg_daily_volume
  FROM readable QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1),
quotes AS (
  SELECT l.*, f.fetches FROM latest l
  JOIN (SELECT symbol, count(*) AS fetches FROM quote_responses GROUP BY symbol) f USING (symbol))"""
LATEST_SYMBOL_QUOTES_SQL = "WITH " + QUOTES_CTE + """
SELECT symbol, fetch_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, fetches, currency,
       fifty_day_average, last_trade, year_low, year_high, market_cap, avg_daily_volume FROM quotes"""
LAST_PRICE_SQL = "CASE WHEN q.fifty_day_average <> '' THEN q.fifty_day_average ELSE q.last_trade END"


def refresh_currency_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Currency instruments updated from their latest stored quote."""
    quotes = I.latest_quotes(read_table(spark, base, "quote_responses"))
    return I.refresh_currency_quotes(read_table(spark, base, "symbols"), quotes)


REFRESH_CURRENCY_QUOTES_SQL = "WITH " + QUOTES_CTE + f"""
SELECT s.symbol_key, s.symbol, s.name, s.exchange, 'Currency' AS type, s.category,
       q.currency AS currency, q.currency AS unit, {LAST_PRICE_SQL} AS last_price,
       q.year_low, q.year_high, q.market_cap, q.avg_daily_volume
FROM symbols s JOIN quotes q ON q.symbol = s.symbol WHERE s.type = 'currency'"""


def refresh_symbol_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Every instrument updated from its latest stored quote, type capitalised."""
    quotes = I.latest_quotes(read_table(spark, base, "quote_responses"))
    return I.refresh_symbol_quotes(read_table(spark, base, "symbols"), quotes)


REFRESH_SYMBOL_QUOTES_SQL = "WITH " + QUOTES_CTE + f"""
SELECT s.symbol_key, s.symbol, s.name, s.exchange,
       upper(substr(s.type, 1, 1)) || lower(substr(s.type, 2)) AS type, s.category,
       q.currency AS currency, s.unit, {LAST_PRICE_SQL} AS last_price,
       q.year_low, q.year_high, q.market_cap, q.avg_daily_volume
FROM symbols s JOIN quotes q ON q.symbol = s.symbol"""

REFRESHED_SCHEMA = StructType([StructField(c, StringType()) for c in I.REFRESHED_COLUMNS])


def run_refresh(spark: SparkSession, base: str, mode: str, refreshed: str | None = None) -> DataFrame:
    """One refresh run: pick, cap, price and append to the refreshed symbol file.

    ``refreshed`` is the folder of the refreshed file (bare CSV, appended
    to).  Symbols already in it are skipped, so rerunning a stopped run
    resumes where it stopped.  Lines read and rows written are recorded in
    ``<refreshed>_audit``.  Returns the rows written by this run.
    """
    types, cap = I.MODES[mode]
    path = refreshed or f"{run_folder(spark, 'refresh_' + mode)}/refreshed"
    lines = _lines(spark, base)
    done = None
    try:
        done = sinks.read_csv_export(spark, path, REFRESHED_SCHEMA, header=False) \
            .select(F.col("Symbol").alias("symbol"))
        done.limit(1).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    capped = I.cap_run(I.pending(I.candidates(I.clean_lines(lines), types), done), cap)
    quotes = I.latest_quotes(read_table(spark, base, "quote_responses"))
    rows = I.refreshed_rows(capped, quotes, mode)
    out = f"{run_folder(spark, 'refresh_rows')}/rows"
    rows.write.parquet(out)
    written = spark.read.parquet(out)
    sinks.export_csv(written.drop("line_no"), path, quote_all=False, mode="append")
    audit = lines.agg(F.count(F.lit(1)).alias("lines_read")).crossJoin(
        written.agg(F.count(F.lit(1)).alias("rows_written")))
    audit.write.mode("append").parquet(f"{path}_audit")
    return written


def currency_refresh_job(spark: SparkSession, base: str, refreshed: str | None = None) -> DataFrame:
    """Refresh currency instruments from stored quotes (first 8,000 pending lines)."""
    return run_refresh(spark, base, "currency", refreshed)


def symbol_refresh_job(spark: SparkSession, base: str, refreshed: str | None = None) -> DataFrame:
    """Refresh equity and untyped instruments from stored quotes (first 2,000 pending lines)."""
    return run_refresh(spark, base, "equity", refreshed)


def _refresh_job_sql(types: str, cap: int, typ: str, unit: str) -> str:
    return "WITH " + CLEAN_CTE + "," + QUOTES_CTE + f""",
cand AS (SELECT line_no, f FROM cf WHERE len(f) = 12 AND f[2] <> '' AND f[3] <> '' AND f[4] IN ({types})),
capped AS (SELECT * FROM cand ORDER BY line_no LIMIT {cap})
SELECT c.line_no, f[1] AS Symbol, f[2] AS Name, f[3] AS Exchange, {typ} AS Type, f[5] AS Category,
       q.currency AS Currency, {unit} AS Unit, {LAST_PRICE_SQL} AS LastPrice, q.year_low AS YearLow,
       q.year_high AS YearHigh, q.market_cap AS MarketCapitalisation,
       q.avg_daily_volume AS AverageDailyVolume
FROM capped c JOIN quotes q ON q.symbol = c.f[1]"""


CURRENCY_REFRESH_JOB_SQL = _refresh_job_sql("'currency'", I.CURRENCY_CAP, "'Currency'", "q.currency")
SYMBOL_REFRESH_JOB_SQL = _refresh_job_sql("'equity', ''", I.EQUITY_CAP,
                                          "upper(substr(f[4], 1, 1)) || lower(substr(f[4], 2))", "f[7]")
