"""Reports over all trades, historical and live, and over the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators import block_impact as blocks
from tickfold.operators import features, flow_research, sessions, slippage
from tickfold.operators.bars import build_bar_sets
from tickfold.operators.reconcile import differing_bars
from tickfold.operators.trades import trades_from_history
from tickfold.plans.topic_bars import topic_trades
from tickfold.schemas import WIRE_TRADE_SCHEMA
from tickfold.session import written_once
from tickfold.sources.tables import read_all_bars, read_table

_TRADE = ["ts", "symbol", "side", "qty", "price"]


def all_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the history and of the landed topic (payload time); repeated ones all count."""
    history = trades_from_history(read_table(spark, data_dir, "trade_history", WIRE_TRADE_SCHEMA))
    return history.select(*_TRADE).unionByName(topic_trades(spark, data_dir).select(*_TRADE))


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day report per symbol and UTC day: prices, volume, VWAP, blocks and imbalance."""
    return sessions.session_report(all_trades(spark, data_dir))


def reconcile_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that are missing, unexpected or different from what the trades give."""
    return differing_bars(build_bar_sets(all_trades(spark, data_dir)), read_all_bars(spark, data_dir))


def vwap_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far buyers and sellers of the landed topic traded from each bar's VWAP."""
    return slippage.vwap_slippage(topic_trades(spark, data_dir))


def unusual_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each symbol's latest stored imbalance is against its own history."""
    return flow_research.unusual_flow(read_all_bars(spark, data_dir))


def backtest_flow_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether stored flow calls foretell the VWAP of the next bar."""
    return flow_research.backtest_flow_calls(read_all_bars(spark, data_dir))


def block_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each block trade of the landed topic moved its symbol's price in five minutes."""
    return blocks.block_impact(written_once(topic_trades(spark, data_dir), "decoded"))


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participation rate and largest trade of the past hour, per symbol and minute."""
    return features.trade_features(topic_trades(spark, data_dir))


def regular_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars with quiet windows filled in."""
    return features.regular_bars(read_all_bars(spark, data_dir))
