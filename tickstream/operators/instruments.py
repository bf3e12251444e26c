"""Instrument list maintenance: cleaning raw lines and refreshing from stored quotes.

A refresh run picks clean instrument lines of one kind, skips the symbols a
previous run already refreshed (so a stopped run resumes), caps the run in
file order, prices each symbol from its latest readable stored quote and
appends the rows to the refreshed file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickstream.functions import jsonfields as J

# A field of a clean line: ASCII letters, '&', white space, '-', '.', '(' and ')'.
CLEAN_FIELD = r"^[a-zA-Z&\s\-.()]+\z"
# Columns of a refreshed instrument row, in file order.
REFRESHED_COLUMNS = ("Symbol", "Name", "Exchange", "Type", "Category", "Currency", "Unit",
                     "LastPrice", "YearLow", "YearHigh", "MarketCapitalisation", "AverageDailyVolume")
# Quote fields as sent and the names they get here.
QUOTE_FIELDS = (("Currency", "currency"), ("FiftydayMovingAverage", "fifty_day_average"),
                ("LastTradePriceOnly", "last_trade"), ("YearLow", "year_low"),
                ("YearHigh", "year_high"), ("MarketCapitalization", "market_cap"),
                ("AverageDailyVolume", "avg_daily_volume"))
# Run caps in file order: currency lines and equity (or untyped) lines.
CURRENCY_CAP = 8000
EQUITY_CAP = 2000
MODES = {"currency": (("currency",), CURRENCY_CAP), "equity": (("equity", ""), EQUITY_CAP)}


def clean_flag(line: Column) -> Column:
    fields = F.split(line, "\t", -1)
    return F.forall(fields, lambda f: f.rlike(CLEAN_FIELD))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines whose every tab-separated field is plain text, rewritten comma-separated."""
    return lines.filter(clean_flag(F.col("line"))).select(
        "line_no", F.array_join(F.split(F.col("line"), "\t", -1), ",").alias("line"))


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines_read"), F.count_if(clean_flag(F.col("line"))).alias("lines_kept")]


def _audit(counts: DataFrame) -> DataFrame:
    return counts.withColumn("lines_rejected", F.col("lines_read") - F.col("lines_kept")) \
        .withColumn("kept_ratio", F.try_divide("lines_kept", "lines_read"))


def clean_audit(lines: DataFrame) -> DataFrame:
    """Lines read, kept and rejected by a cleaning run, in one aggregation pass."""
    return _audit(lines.agg(*_counts()))


def write_clean(lines: DataFrame, folder: str) -> None:
    """Writes the clean lines to ``symbols_csv`` and the run's audit to ``audit``.

    The lines are read once: the audit is counted while they are written.  The write
    has no shuffle, so a task that runs again after a lost executor counts once.
    """
    seen = Observation("lines")
    clean_lines(lines.observe(seen, *_counts())).select("line").write.text(f"{folder}/symbols_csv")
    counts = lines.sparkSession.createDataFrame([(seen.get["lines_read"], seen.get["lines_kept"])],
                                                "lines_read long, lines_kept long")
    _audit(counts).write.parquet(f"{folder}/audit")


def candidates(clean: DataFrame, types=("currency",)) -> DataFrame:
    """Clean lines a quote refresh should look up: 12 fields, a name and an
    exchange, and a type among ``types`` (exact, case-sensitive)."""
    f = F.split(F.col("line"), ",", -1)
    return clean.withColumn("f", f).filter(
        (F.size("f") == 12) & (F.col("f")[1] != "") & (F.col("f")[2] != "")
        & F.col("f")[3].isin(*types)) \
        .select("line_no", F.col("f")[0].alias("symbol"), F.col("f")[3].alias("type"), "f")


def pending(cands: DataFrame, refreshed_symbols: DataFrame | None) -> DataFrame:
    """Candidates whose symbol is not yet in the refreshed table (exact match)."""
    if refreshed_symbols is None:
        return cands
    done = refreshed_symbols.select(F.col("symbol").alias("_done")).distinct()
    return cands.join(done, cands["symbol"] == done["_done"], "left_anti")


def cap_run(pend: DataFrame, n: int) -> DataFrame:
    """The first n pending lines by line_no, with ``pos`` from 1.

    ``orderBy().limit(n)`` runs as a per-partition top-n and a merge, so
    only n rows per partition move and the numbering sees n rows at most.
    """
    top = pend.orderBy("line_no").limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy("line_no")))


def readable_quotes(responses: DataFrame) -> DataFrame:
    """Stored fetches whose body holds a JSON object at query.results.quote."""
    j = J.parse_json(F.col("body"))
    q = F.try_variant_get(j, "$.query.results.quote", "variant")
    return responses.withColumn("_q", q).filter(
        F.coalesce(F.schema_of_variant(F.col("_q")).startswith("OBJECT"), F.lit(False)))


def latest_quotes(responses: DataFrame) -> DataFrame:
    """Per requested symbol (exact text), its latest readable quote and all fetches.

    Latest is by fetched_at, ties to the highest fetch_id.  ``max_by`` is
    combined map-side, so a symbol fetched very often never gathers its
    fetches in one task.
    """
    q = F.col("_q")
    fields = [F.try_variant_get(q, f"$.{src}", "string").alias(dst) for src, dst in QUOTE_FIELDS]
    readable = readable_quotes(responses).select(
        "symbol", F.struct(F.col("fetched_at"), F.col("fetch_id")).alias("_order"),
        F.struct("fetch_id", "fetched_at", *fields).alias("_r"))
    latest = readable.groupBy("symbol").agg(F.max_by("_r", "_order").alias("r"))
    fetches = responses.groupBy("symbol").agg(F.count(F.lit(1)).alias("fetches"))
    return latest.join(fetches, "symbol").select(
        "symbol", "r.fetch_id", "r.fetched_at", "fetches", *[f"r.{dst}" for _, dst in QUOTE_FIELDS])


def _prefixed(quotes: DataFrame) -> DataFrame:
    return quotes.select("symbol", *[F.col(dst).alias("q_" + dst) for _, dst in QUOTE_FIELDS])


def last_price() -> Column:
    """The 50-day average when present and non-empty, else the last trade."""
    avg = F.col("q_fifty_day_average")
    return F.when(avg.isNotNull() & (avg != ""), avg).otherwise(F.col("q_last_trade"))


def capitalise(text: Column) -> Column:
    """First character upper-cased, the rest lower-cased; '' and NULL stay."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def _quote_tail() -> list[Column]:
    return [last_price().alias("last_price"), F.col("q_year_low").alias("year_low"),
            F.col("q_year_high").alias("year_high"), F.col("q_market_cap").alias("market_cap"),
            F.col("q_avg_daily_volume").alias("avg_daily_volume")]


def refresh_currency_quotes(symbols: DataFrame, quotes: DataFrame) -> DataFrame:
    """Currency instruments re-typed and priced from their latest readable quote."""
    cur = symbols.filter(F.col("type") == "currency")
    return cur.join(_prefixed(quotes), "symbol").select(
        "symbol_key", "symbol", "name", "exchange", F.lit("Currency").alias("type"), "category",
        F.col("q_currency").alias("currency"), F.col("q_currency").alias("unit"), *_quote_tail())


def refresh_symbol_quotes(symbols: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every instrument with a readable quote: type capitalised, unit kept."""
    return symbols.join(_prefixed(quotes), "symbol").select(
        "symbol_key", "symbol", "name", "exchange", capitalise(F.col("type")).alias("type"),
        "category", F.col("q_currency").alias("currency"), "unit", *_quote_tail())


def refreshed_rows(capped: DataFrame, quotes: DataFrame, mode: str) -> DataFrame:
    """Refreshed instrument rows of a capped run, in the refreshed file's columns."""
    f = F.col("f")
    joined = capped.join(_prefixed(quotes), "symbol")
    if mode == "currency":
        typ, unit = F.lit("Currency"), F.col("q_currency")
    else:
        typ, unit = capitalise(f[3]), f[6]
    return joined.select(
        "line_no", f[0].alias("Symbol"), f[1].alias("Name"), f[2].alias("Exchange"),
        typ.alias("Type"), f[4].alias("Category"), F.col("q_currency").alias("Currency"),
        unit.alias("Unit"), last_price().alias("LastPrice"), F.col("q_year_low").alias("YearLow"),
        F.col("q_year_high").alias("YearHigh"), F.col("q_market_cap").alias("MarketCapitalisation"),
        F.col("q_avg_daily_volume").alias("AverageDailyVolume"))
