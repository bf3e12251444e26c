"""Reference tables and executions: usability rules, enrichment, legs, weights.

Dimension tables (banks, instruments, clearing houses) are joined to the
execution fact table by key.  The joins are plain equi-joins; adaptive
execution broadcasts a dimension when its measured size is under the
broadcast threshold and otherwise runs a sort-merge join, splitting the
partitions of hot keys (one bank or one instrument may carry a large share
of all executions) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.codes import bucket_currency, char_code_id, id_number, weight_text
from tickstream.functions.jsonfields import present_only, utc_date, utc_iso_millis

BANK_COLUMNS = ("bank_key", "name", "country", "city", "branch", "swift")
ORPHAN_REASONS = ("party_missing", "party_unusable", "counterparty_missing",
                  "counterparty_unusable", "symbol_missing", "symbol_unusable")


def bank_usable(swift: Column) -> Column:
    """A bank can be drawn when its SWIFT code is non-empty and holds no '"'."""
    return swift.isNotNull() & (swift != "") & ~swift.contains('"')


def symbol_usable(currency: Column) -> Column:
    """An instrument can be drawn when it has a currency."""
    return currency.isNotNull() & (currency != "")


def usable_banks(banks: DataFrame) -> DataFrame:
    return banks.filter(bank_usable(F.col("swift")))


def usable_symbols(symbols: DataFrame) -> DataFrame:
    return symbols.filter(symbol_usable(F.col("currency")))


def distinct_executions(executions: DataFrame) -> DataFrame:
    """Executions with repeated copies of one trade_id counted once.

    Rows that share a trade_id are exact copies, so a distinct over all
    columns keeps one; it runs as a hash aggregate combined map-side.
    """
    return executions.distinct()


def bucket_currencies(symbols: DataFrame) -> DataFrame:
    return symbols.select("symbol_key", "currency", bucket_currency(F.col("currency")).alias("bucket"))


def encode_category_ids(symbols: DataFrame) -> DataFrame:
    return symbols.select("symbol_key", *[char_code_id(F.col(c)).alias(f"{c}_id")
                                          for c in ("symbol", "exchange", "currency", "type")])


def reference_maxima(banks: DataFrame, symbols: DataFrame) -> DataFrame:
    """The five largest ids over usable reference rows, one row, each at least 0."""
    def mx(col: Column, name: str) -> Column:
        return F.greatest(F.coalesce(F.max(id_number(char_code_id(col))), F.lit(0.0)), F.lit(0.0)).alias(name)

    b = usable_banks(banks).agg(mx(F.substring("swift", 1, 4), "max_bank"),
                                mx(F.col("country"), "max_country"))
    s = usable_symbols(symbols).agg(mx(F.col("symbol"), "max_symbol"),
                                    mx(F.col("currency"), "max_currency"),
                                    mx(F.col("exchange"), "max_exchange"))
    # Both sides are single-row aggregates, so the cross join is one row.
    return b.crossJoin(s).select("max_bank", "max_symbol", "max_country", "max_currency",
                                 "max_exchange")


def _bank_side(banks: DataFrame, role: str, weights: bool = False) -> DataFrame:
    cols = [F.col("bank_key").alias(f"{role}_key"), F.col("swift").alias(f"{role}_swift"),
            F.col("country").alias(f"{role}_country")]
    if weights:
        cols += [weight_text(F.substring("swift", 1, 4)).alias(f"{role}_bank_weight"),
                 weight_text(F.col("country")).alias(f"{role}_country_weight")]
    return banks.select(*cols)


def with_banks(executions: DataFrame, banks: DataFrame, weights: bool = False) -> DataFrame:
    """Executions whose both banks are usable, with their SWIFT codes and countries.

    With ``weights``, each bank's weight texts come along; they are encoded
    once per bank row, before the join, not once per execution.
    """
    ub = usable_banks(banks)
    return executions.join(_bank_side(ub, "party", weights), "party_key") \
        .join(_bank_side(ub, "counterparty", weights), "counterparty_key")


SYMBOL_WEIGHTS = ("exchange_weight", "symbol_weight", "currency_weight")
BANK_WEIGHTS = ("party_bank_weight", "party_country_weight", "counterparty_bank_weight",
                "counterparty_country_weight")


def enrich(executions: DataFrame, banks: DataFrame, symbols: DataFrame, ccps: DataFrame,
           weights: bool = False) -> DataFrame:
    """Executions with both banks, the clearing house code and the instrument attributes.

    Executions whose banks or instrument are missing or unusable drop out;
    ``orphans`` lists them with reasons.  With ``weights``, the banks' and
    the instrument's weight texts are added, encoded on the dimension rows.
    """
    us = usable_symbols(symbols)
    sym_cols = ["symbol_key", "exchange", "symbol", "currency", "type", "category", "unit"]
    if weights:
        us = us.withColumns({"exchange_weight": weight_text(F.col("exchange")),
                             "symbol_weight": weight_text(F.col("symbol")),
                             "currency_weight": weight_text(bucket_currency(F.col("currency")))})
        sym_cols += list(SYMBOL_WEIGHTS)
    cc = ccps.select("ccp_key", F.col("bic_code").alias("ccp"))
    ex = with_banks(distinct_executions(executions), banks, weights).join(us.select(*sym_cols), "symbol_key") \
        .join(cc, "ccp_key", "left")
    extra = list(BANK_WEIGHTS + SYMBOL_WEIGHTS) if weights else []
    return ex.select("trade_id", "exec_time", "party_swift", "party_country", "counterparty_swift",
                     "counterparty_country", "ccp", "exchange", "symbol", "currency", "type",
                     "category", "unit", "side", "price", "volume", *extra)


def flip_side(side: Column) -> Column:
    return F.when(side == "B", "S").when(side == "S", "B").otherwise(side)


def leg_pairs(df: DataFrame, shared: list[str], weights: bool = False) -> DataFrame:
    """Two legs per execution, without a shuffle.

    Leg 0 is the party's view, leg 1 the counterparty's: banks, countries,
    bank weights and the side swap; ``shared`` columns are copied to both.
    """
    def leg(n: int, own: str, other: str, side: Column) -> Column:
        fields = [F.lit(n).alias("leg"), F.col(f"{own}_swift").alias("party"),
                  F.col(f"{other}_swift").alias("counterparty"), side.alias("side"),
                  F.col(f"{own}_country").alias("country")]
        if weights:
            fields += [F.col(f"{own}_bank_weight").alias("party_weight"),
                       F.col(f"{other}_bank_weight").alias("counterparty_weight"),
                       F.col(f"{own}_country_weight").alias("country_weight")]
        return F.struct(*fields)

    legs = F.array(leg(0, "party", "counterparty", F.col("side")),
                   leg(1, "counterparty", "party", flip_side(F.col("side"))))
    return df.select("trade_id", *shared, F.inline(legs))


def expand_legs(executions: DataFrame, banks: DataFrame) -> DataFrame:
    ex = with_banks(distinct_executions(executions), banks)
    return leg_pairs(ex, ["price", "volume"]).select(
        "trade_id", F.col("leg").cast("int"), "party", "counterparty", "side", "country", "price", "volume")


def enriched_legs(executions: DataFrame, banks: DataFrame, symbols: DataFrame,
                  ccps: DataFrame, weights: bool = False) -> DataFrame:
    """Both legs of every enrichable execution with instrument attributes.

    With ``weights`` each leg also carries its six weight texts, encoded on
    the bank and instrument rows before the joins.
    """
    shared = ["exec_time", "ccp", "exchange", "symbol", "currency", "type", "category", "unit",
              "price", "volume"]
    if weights:
        shared += list(SYMBOL_WEIGHTS)
    return leg_pairs(enrich(executions, banks, symbols, ccps, weights), shared, weights) \
        .withColumn("leg", F.col("leg").cast("int"))


def stamp_times(df: DataFrame, ts: str = "exec_time") -> DataFrame:
    """Adds the UTC trade_date and millisecond ISO trade_time text."""
    return df.withColumns({"trade_date": utc_date(F.col(ts)), "trade_time": utc_iso_millis(F.col(ts))})


def orphans(executions: DataFrame, banks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Executions that cannot become legs, with every reason in a fixed order."""
    b = banks.select("bank_key", bank_usable(F.col("swift")).alias("ok"))
    s = symbols.select("symbol_key", symbol_usable(F.col("currency")).alias("ok"))
    ex = distinct_executions(executions).select("trade_id", "party_key", "counterparty_key", "symbol_key")
    ex = ex.join(b.withColumnsRenamed({"bank_key": "party_key", "ok": "p_ok"}), "party_key", "left") \
        .join(b.withColumnsRenamed({"bank_key": "counterparty_key", "ok": "c_ok"}), "counterparty_key", "left") \
        .join(s.withColumnRenamed("ok", "s_ok"), "symbol_key", "left")
    checks = []
    for role, flag in (("party", "p_ok"), ("counterparty", "c_ok"), ("symbol", "s_ok")):
        checks.append(F.when(F.col(flag).isNull(), F.lit(f"{role}_missing")))
        checks.append(F.when(F.col(flag) == F.lit(False), F.lit(f"{role}_unusable")))
    reasons = present_only(checks)
    return ex.select("trade_id", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def production_legs(executions: DataFrame, banks: DataFrame, symbols: DataFrame,
                    ccps: DataFrame) -> DataFrame:
    """Publishable trade legs: enriched, timed, weighted, stamped with the maxima.

    ``value`` is the JSON message of the leg.  The maxima are a single row
    computed once, so attaching them is a one-row broadcast.
    """
    legs = stamp_times(enriched_legs(executions, banks, symbols, ccps, weights=True))
    legs = legs.withColumn("currency", F.upper("currency"))
    legs = legs.crossJoin(F.broadcast(reference_maxima(banks, symbols)))
    fields = ["trade_date", "trade_time", "party", "counterparty", "ccp", "exchange", "symbol",
              "currency", "side", "type", "category", "price", "volume", "unit", "country",
              "max_bank", "max_symbol", "max_country", "max_currency", "max_exchange",
              "party_weight", "counterparty_weight", "exchange_weight", "country_weight",
              "symbol_weight", "currency_weight"]
    value = F.to_json(F.struct(*[F.col("trade_date").cast("string").alias("trade_date")]
                               + [F.col(c) for c in fields[1:]]),
                      {"ignoreNullFields": "false"})
    return legs.select("trade_id", "leg", "trade_date", "trade_time", "party", "counterparty", "ccp",
                       "exchange", "symbol", "currency", "side", "type", "category", "unit",
                       "country", "price", "volume", value.alias("value"), *fields[15:])


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """n rows without replacement, in key order; all rows when there are n or fewer.

    Every row gets a seeded hash; the n smallest win.  ``orderBy().limit()``
    runs as a per-partition top-n and a merge, never a full sort.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h").orderBy(key)
