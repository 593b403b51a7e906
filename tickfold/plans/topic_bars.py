"""Jobs that build bars and per-trade features from the landed trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators.bars import build_bar_sets, build_bars
from tickfold.operators.latest import latest_bars
from tickfold.operators.summary import summarize_bars
from tickfold.operators.trades import decode_trades
from tickfold.session import new_run_dir
from tickfold.sinks.text_log import update_lines, write_lines
from tickfold.sources.topic import read_records

# Relative rank error of the approximate median: 1 / accuracy.
MEDIAN_ACCURACY = 1_000


def topic_trades(spark: SparkSession, data_dir: str, time: str = "payload") -> DataFrame:
    """Decoded trades of the landed topic, each (partition, offset) once."""
    return decode_trades(read_records(spark, data_dir), time=time)


def bars_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second bars per symbol from the landed topic (payload time)."""
    return build_bars(topic_trades(spark, data_dir), "5s")


def bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute bars per symbol from the landed topic (payload time)."""
    return build_bars(topic_trades(spark, data_dir), "1m")


def bars_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute bars per symbol from the landed topic (payload time)."""
    return build_bars(topic_trades(spark, data_dir), "5m")


def bars_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s, 1 min and 5 min bars in one job, tagged by interval."""
    return build_bar_sets(topic_trades(spark, data_dir))


def bars_record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three bar sizes timed by each record's topic timestamp."""
    return build_bar_sets(topic_trades(spark, data_dir, time="record"))


def trade_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which way each symbol traded in its latest minute, from the raw topic."""
    bars = build_bars(topic_trades(spark, data_dir), "1m")
    latest = latest_bars(bars, by=("symbol",))
    summary = summarize_bars(latest, interval=F.lit("1m"))
    return summary.select(
        "symbol",
        "window_start",
        "flow_color",
        "evidence",
        "imbalance",
        "block_ratio",
        "vwap_slippage_bps",
        "confidence",
    )


def _minute_groups(spark: SparkSession, data_dir: str):
    from tickfold.functions.classify import window_start

    trades = topic_trades(spark, data_dir)
    return trades.groupBy(window_start(F.col("ts"), 60).alias("window_start"), "symbol")


def median_trade_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median trade size per symbol and minute.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    median is computed with partial aggregation (a hot symbol never lands whole
    on one task); its rank error is at most trade_count / MEDIAN_ACCURACY.
    """
    return _minute_groups(spark, data_dir).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.percentile_approx("qty", 0.5, MEDIAN_ACCURACY).cast("bigint").alias("median_qty"),
    )


def max_trade_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest trade per symbol and minute (negative quantities included)."""
    return _minute_groups(spark, data_dir).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.max("qty").alias("max_qty"),
    )


def update_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The aggregator's update log for the final bars, written as a text log.

    Returns the lines with their bar keys; the text log holds the lines alone.
    """
    lines = update_lines(topic_trades(spark, data_dir))
    target = out_dir or new_run_dir(spark, "update_log")
    return write_lines(spark, lines, target)

