"""The trade archive and the flow-signal log.

The archive keeps complete trades with decimal prices, one row per
(ts, symbol, side, qty, price).  Real identical trades share that key and merge
into one row, so the archive must never feed bars.  The signal log records every
bar whose flow call is not neutral.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.classify import block_ratio, flow_color
from tickfold.schemas import ARCHIVE_KEY


def archive_rows(trades: DataFrame) -> DataFrame:
    """Complete trades keyed for the archive; equal keys merge (aggressor: any)."""
    price = F.col("price").try_cast("decimal(18,6)")
    complete = trades.select(
        "ts", "symbol", "side", "qty", price.alias("price"), "aggressor"
    ).dropna(subset=["ts", "symbol", "side", "qty", "price", "aggressor"])
    return merge_archive(complete)


def merge_archive(rows: DataFrame) -> DataFrame:
    """Fold rows to one per archive key; aggressor is true if any copy is."""
    return rows.groupBy(*ARCHIVE_KEY).agg(F.max("aggressor").alias("aggressor"))


def flow_signals(bars: DataFrame) -> DataFrame:
    """One signal per non-neutral bar: ts, symbol, flow call and JSON metrics."""
    color = flow_color(F.col("imbalance"))
    details = F.to_json(
        F.struct(
            F.col("imbalance").alias("imbalance"),
            block_ratio(F.col("block_trades"), F.col("trade_count")).alias("block_ratio"),
            F.lit(0.0).alias("vwap_slippage_bps"),
        )
    )
    return (
        bars.select(
            F.col("window_start").alias("ts"),
            "symbol",
            color.alias("signal"),
            details.alias("details"),
        )
        .filter(F.col("signal") != F.lit("neutral"))
    )
