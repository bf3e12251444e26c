"""What banks hold: daily holdings, closing prices, valuation and historical risk.

Trades are summed per bank, instrument and day first.  Prices travel as one array
of daily closes per instrument, so joins and windows see a row per trading day at
most, and values of single days are summed where they arise, before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.jsonfields import utc_date
from tickstream.operators import refdata as R


def priced_trades(executions: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct executions with a side and a priced instrument: ``trade_date`` and ``currency`` added."""
    currencies = R.usable_symbols(symbols).select("symbol_key", F.upper("currency").alias("currency"))
    trades = executions.filter(F.col("side").isin("B", "S")).select(
        "trade_id", "exec_time", "party_key", "counterparty_key", "symbol_key", "side", "price", "volume")
    return R.distinct_executions(trades).join(currencies, "symbol_key") \
        .withColumn("trade_date", utc_date(F.col("exec_time")))


def trade_dates(trades: DataFrame) -> list[dt.date]:
    """All trade dates in order.  The list grows with the calendar, not with the trades."""
    return sorted(row[0] for row in trades.select("trade_date").distinct().collect())


def _numbered(trades: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Trades with ``day``, the place of their date in ``dates``."""
    calendar = trades.sparkSession.createDataFrame(list(enumerate(dates)), "day int, trade_date date")
    return trades.join(F.broadcast(calendar), "trade_date")


def daily_closes(trades: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per instrument: ``first_day`` traded and ``closes`` of that and every later day.

    The close of a day is the price of the latest execution so far; of executions
    at the same time the one with the highest trade_id counts.
    """
    days = _numbered(trades, dates).groupBy("symbol_key", "day").agg(
        F.max_by("price", F.struct("exec_time", "trade_id")).alias("close"))
    until = F.lead("day", 1, len(dates)).over(Window.partitionBy("symbol_key").orderBy("day"))
    runs = days.withColumn("run", F.array_repeat("close", until - F.col("day")))
    return runs.groupBy("symbol_key").agg(
        F.min("day").alias("first_day"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("day", "run"))), lambda r: r["run"]))
        .alias("closes"))


def _entries(trades: DataFrame) -> DataFrame:
    """Both banks' side of each trade: signed volume and signed cash."""
    amount, volume = F.col("price") * F.col("volume"), F.col("volume")
    buys = F.col("side") == "B"
    buyer = F.when(buys, F.col("party_key")).otherwise(F.col("counterparty_key"))
    seller = F.when(buys, F.col("counterparty_key")).otherwise(F.col("party_key"))
    return trades.withColumns({"buyer": buyer, "seller": seller}).select(
        "trade_date", "symbol_key", "currency", F.inline(F.array(
            F.struct(F.col("buyer").alias("bank_key"), volume.alias("bought"), (-amount).alias("cash")),
            F.struct(F.col("seller").alias("bank_key"), (-volume).alias("bought"), amount.alias("cash")))))


def _rounded(value: Column) -> Column:
    # Adding 0.0 turns -0.0 into 0.0.
    return F.round(value, 4) + F.lit(0.0)


def bank_valuation(executions: DataFrame, symbols: DataFrame) -> DataFrame:
    """Value of each bank's holdings at each day's closes, with the cash they cost or brought.

    One row per trade date, bank and currency, from the bank's first trade in the
    currency to the last trade date, also for days without trades of its own.
    Prices and cash of all banks of a day and currency sum to 0.
    """
    trades = priced_trades(executions, symbols)
    dates = trade_dates(trades)
    pair = Window.partitionBy("bank_key", "symbol_key").orderBy("day")
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = _numbered(_entries(trades), dates).groupBy("bank_key", "symbol_key", "currency", "day") \
        .agg(F.sum("bought").alias("bought"), F.sum("cash").alias("cash")) \
        .select("bank_key", "symbol_key", "currency", "day", F.sum("bought").over(so_far).alias("position"),
                F.sum("cash").over(so_far).alias("cash"), F.lead("day", 1, len(dates)).over(pair).alias("until"))
    # A holding lasts until the pair's next trading day; each of its days has its own close.
    start = F.col("day") - F.col("first_day") + 1
    lasting = held.join(daily_closes(trades, dates), "symbol_key").select(
        "bank_key", "currency", "position", "cash", "day",
        F.posexplode(F.slice("closes", start, F.col("until") - F.col("day"))).alias("later", "close"))
    totals = lasting.groupBy("bank_key", "currency", (F.col("day") + F.col("later")).alias("day")) \
        .agg(F.sum(F.col("position") * F.col("close")).alias("value"), F.sum("cash").alias("cash"))
    calendar = F.array(*map(F.lit, dates)) if dates else F.lit(None).cast("array<date>")
    return totals.select(F.get(calendar, F.col("day")).alias("trade_date"), "bank_key", "currency",
                         _rounded(F.col("value")).alias("value"), _rounded(F.col("cash")).alias("cash"),
                         _rounded(F.col("value") + F.col("cash")).alias("result"))


def bank_risk(executions: DataFrame, symbols: DataFrame, percent: int = 95) -> DataFrame:
    """Each bank's loss on its present holdings, had past days' price moves come again.

    ``worst`` is the largest loss of a day; ``value_at_risk`` the smallest loss that
    at least ``percent`` of the days do not exceed.  Gains are negative losses.
    Days on which no price moved count as losses of 0.
    """
    trades = priced_trades(executions, symbols)
    dates = trade_dates(trades)
    n = max(len(dates) - 1, 0)
    held = _entries(trades).groupBy("bank_key", "symbol_key", "currency").agg(F.sum("bought").alias("position"))
    moves = daily_closes(trades, dates).select("symbol_key", "first_day", F.zip_with(
        F.slice("closes", 2, max(n, 1)), F.slice("closes", 1, F.size("closes") - 1),
        lambda now, before: now - before).alias("moves"))
    losses = held.join(moves, "symbol_key") \
        .select("bank_key", "currency", "position", "first_day", F.posexplode_outer("moves").alias("later", "move")) \
        .groupBy("bank_key", "currency", (F.col("first_day") + F.col("later")).alias("day")) \
        .agg(F.sum(-F.col("position") * F.col("move")).alias("loss"))
    # Sums without a move are NULL and left out of the list; zeros take the place of absent days.
    found = losses.groupBy("bank_key", "currency").agg(F.collect_list("loss").alias("found"))
    every = F.sort_array(F.concat("found", F.array_repeat(F.lit(0.0), F.lit(n) - F.size("found"))))
    rank = -(-n * percent // 100)
    return found.withColumn("losses", every).select(
        "bank_key", "currency", F.lit(n).alias("days"),
        _rounded(F.get("losses", F.lit(n - 1))).alias("worst"),
        _rounded(F.get("losses", F.lit(rank - 1))).alias("value_at_risk"))
