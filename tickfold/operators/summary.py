"""Buy/sell flow summaries of bars, as the summary service computes them.

A summary describes one bar: its imbalance, block ratio, a flow call (buy, sell,
mixed or neutral), a confidence and a one-line narrative.  A request with no bar
gets a neutral summary with evidence ``no_recent_data`` and confidence 0.3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.config import NO_DATA_CONFIDENCE, NO_DATA_EVIDENCE
from tickfold.functions.classify import block_ratio, confidence, fixed, flow_color
from tickfold.schemas import SUMMARY_FIELDS


def classify_bars(bars: DataFrame) -> DataFrame:
    """Block ratio, flow call and confidence of every bar (other columns kept)."""
    return bars.select(
        "*",
        block_ratio(F.col("block_trades"), F.col("trade_count")).alias("block_ratio"),
        flow_color(F.col("imbalance")).alias("flow_color"),
        confidence(F.col("imbalance")).alias("confidence"),
    )


def narrative(interval: Column, symbol: Column, imb: Column, ratio: Column, trades: Column) -> Column:
    """'Latest <interval> for <symbol>: imbalance=<x>, block_ratio=<y> (trade_count=<n>).'"""
    return F.format_string(
        "Latest %s for %s: imbalance=%s, block_ratio=%s (trade_count=%s).",
        interval,
        symbol,
        fixed(imb, 3),
        fixed(ratio, 3),
        trades.cast("string"),
    )


def summary_columns(
    interval: Column,
    symbol: Column,
    has_bar: Column,
    imbalance: Column,
    block_trades: Column,
    trade_count: Column,
) -> dict[str, Column]:
    """The six summary fields for a (possibly missing) bar."""
    ratio = block_ratio(block_trades, trade_count)
    return {
        "flow_color": F.when(has_bar, flow_color(imbalance)).otherwise(F.lit("neutral")),
        "evidence": F.when(
            has_bar, F.array(narrative(interval, symbol, imbalance, ratio, trade_count))
        ).otherwise(F.array(F.lit(NO_DATA_EVIDENCE))),
        "imbalance": F.when(has_bar, imbalance).otherwise(F.lit(0.0)),
        "block_ratio": F.when(has_bar, ratio).otherwise(F.lit(0.0)),
        "vwap_slippage_bps": F.lit(0.0),
        "confidence": F.when(has_bar, confidence(imbalance)).otherwise(F.lit(NO_DATA_CONFIDENCE)),
    }


def summarize_bars(bars: DataFrame, interval: Column | None = None) -> DataFrame:
    """Summaries of existing bars; keeps every input column, adds the six fields.

    ``bars`` carries ``symbol``, ``imbalance``, ``block_trades``, ``trade_count``
    and, unless ``interval`` is given, an ``interval`` column.
    """
    iv = F.col("interval") if interval is None else interval
    cols = summary_columns(
        iv,
        F.col("symbol"),
        F.lit(True),
        F.col("imbalance"),
        F.col("block_trades"),
        F.col("trade_count"),
    )
    keep = [c for c in bars.columns if c not in SUMMARY_FIELDS]
    return bars.select(*keep, *[cols[name].alias(name) for name in SUMMARY_FIELDS])


def summary_struct(prefix: str = "") -> Column:
    """The summary as the service's nested document (symbol, interval, ..., metrics)."""
    p = prefix
    return F.struct(
        F.col(f"{p}symbol").alias("symbol"),
        F.col(f"{p}interval").alias("interval"),
        F.col(f"{p}flow_color").alias("flow_color"),
        F.col(f"{p}evidence").alias("evidence"),
        F.struct(
            F.col(f"{p}imbalance").alias("imbalance"),
            F.col(f"{p}block_ratio").alias("block_ratio"),
            F.col(f"{p}vwap_slippage_bps").alias("vwap_slippage_bps"),
        ).alias("metrics"),
        F.col(f"{p}confidence").alias("confidence"),
    )


def summary_json(summaries: DataFrame) -> Column:
    """JSON text of each summary document."""
    return F.to_json(summary_struct(), {"ignoreNullFields": "false"})
