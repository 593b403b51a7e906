"""End-of-day figures of every symbol, from trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.classify import imbalance, is_block, is_buy, vwap_exact
from tickfold.operators.bars import notional_columns
from tickfold.sinks.staged_table import epoch_day



def has_price(price: F.Column) -> F.Column:
    """True for a finite price above 0."""
    return F.coalesce((price > 0) & (price < float("inf")), F.lit(False))


def session_report(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume, VWAP, blocks and imbalance per UTC day and symbol.

    Trades without a price count for the volume only.  Among trades at the first or last
    time, the lowest price is taken.  All figures are aggregates that merge, so tasks
    reduce their own trades first and no symbol's day is gathered or sorted in one task.
    """
    price = F.when(has_price(F.col("price")), F.col("price"))
    at, priced = F.unix_micros("ts"), price.isNotNull()
    sums = trades.groupBy(epoch_day(F.col("ts")).alias("day"), "symbol").agg(
        F.min(F.when(priced, F.struct(at.alias("at"), price.alias("price")))).alias("first"),
        F.min(F.when(priced, F.struct((-at).alias("at"), price.alias("price")))).alias("last"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("qty").alias("total_qty"),
        F.sum(F.when(is_buy(F.col("side")), F.col("qty")).otherwise(0)).alias("buy_qty"),
        F.count_if(is_block(F.col("qty"))).alias("block_trades"),
        *notional_columns(F.col("price"), F.col("qty")),
    )
    sell = F.col("total_qty") - F.col("buy_qty")
    return sums.select(
        F.date_from_unix_date("day").alias("session_date"),
        "symbol",
        F.col("first.price").alias("open"),
        "high",
        "low",
        F.col("last.price").alias("close"),
        "trade_count",
        "total_qty",
        "buy_qty",
        sell.alias("sell_qty"),
        vwap_exact(F.col("notional_exact"), F.col("notional"), F.col("inexact"), F.col("total_qty")).alias("vwap"),
        "block_trades",
        imbalance(F.col("buy_qty"), sell, F.col("total_qty")).alias("imbalance"),
    )
