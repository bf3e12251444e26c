"""Totals over a stream of executions that take late rows and count repeats once.

Every micro-batch writes partial totals under its own number, and a reader merges
them.  So a late row counts where it belongs, however late it comes, and the state of
the stream holds only the trade ids seen so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.functions.jsonfields import utc_date
from tickstream.operators import refdata as R
from tickstream.streaming.jobs import overwrite_batch, start


def start_partials(executions: DataFrame, totals: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                   available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Write ``totals`` of each micro-batch's new executions to ``path``.

    A repeated micro-batch replaces its own totals, so after a restart every
    execution still counts once.
    """
    writer = executions.dropDuplicates(["trade_id"]).writeStream \
        .foreachBatch(lambda rows, number: overwrite_batch(totals(rows), path, number)) \
        .option("checkpointLocation", checkpoint)
    return start(writer, available_now, interval)


def price_totals(executions: DataFrame, length: str = "1 hour") -> DataFrame:
    """Partial price bars per instrument; ``first`` and ``last`` remember when they were traded."""
    price, volume = F.col("price"), F.col("volume")
    trade = F.struct("exec_time", "trade_id", "price")
    return executions.groupBy(F.window("exec_time", length)["start"].alias("bar_start"), "symbol_key").agg(
        F.min(trade).alias("first"), F.max(trade).alias("last"), F.max(price).alias("high"),
        F.min(price).alias("low"), F.sum(volume).alias("volume"),
        F.sum(price * volume).alias("value"), F.count(F.lit(1)).alias("trades"))


def price_bars(totals: DataFrame) -> DataFrame:
    """Open, high, low and close price, volume and mean price of each bar."""
    merged = totals.groupBy("bar_start", "symbol_key").agg(
        F.min("first")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last")["price"].alias("close"), F.sum("volume").alias("volume"),
        F.sum("value").alias("value"), F.sum("trades").alias("trades"))
    return merged.select("bar_start", "symbol_key", "open", "high", "low", "close", "volume",
                         F.try_divide("value", "volume").alias("vwap"), "trades")


def country_of(swift: Column) -> Column:
    """Upper-case country letters of a SWIFT code, NULL when they are not two letters."""
    country = F.upper(F.substring(F.regexp_replace(swift, r"^\s+|\s+\z", ""), 5, 2))
    return F.when(country.rlike(r"^[A-Z]{2}\z"), country)


FLOW = ["trade_date", "seller_country", "buyer_country", "currency"]


def flow_totals(executions: DataFrame, banks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Partial trade counts and amounts between countries, per day and currency.

    Joins the stream with the reference tables as they are at that moment.
    """
    home = R.usable_banks(banks).select("bank_key", country_of(F.col("swift")).alias("country")) \
        .filter(F.col("country").isNotNull())
    party, other = (home.select(F.col("bank_key").alias(f"{role}_key"), F.col("country").alias(f"{role}_country"))
                    for role in ("party", "counterparty"))
    money = R.usable_symbols(symbols).select("symbol_key", F.upper("currency").alias("currency"))
    buys = F.col("side") == "B"
    return executions.filter(F.col("side").isin("B", "S")) \
        .join(party, "party_key").join(other, "counterparty_key").join(money, "symbol_key") \
        .select(utc_date(F.col("exec_time")).alias("trade_date"), "currency",
                F.when(buys, F.col("counterparty_country")).otherwise(F.col("party_country")).alias("seller_country"),
                F.when(buys, F.col("party_country")).otherwise(F.col("counterparty_country")).alias("buyer_country"),
                (F.col("price") * F.col("volume")).alias("amount")) \
        .groupBy(*FLOW).agg(F.count(F.lit(1)).alias("trades"), F.sum("amount").alias("amount"))


def country_flows(totals: DataFrame) -> DataFrame:
    """Trades and amounts between countries over all partial totals."""
    return totals.groupBy(*FLOW).agg(F.sum("trades").alias("trades"), F.sum("amount").alias("amount"))
