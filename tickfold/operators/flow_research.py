"""What flow calls are worth: how unusual an imbalance is, and what prices do after a call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.classify import block_ratio, flow_color
from tickfold.operators.latest import latest_bars
from tickfold.sinks.staged_table import epoch_day


def unusual_confidence(z: Column, ratio: Column) -> Column:
    """Confidence (0 to 1) that a bar shows real one-sided interest.

    Two signs speak for it.  An imbalance ``z`` standard deviations from the symbol's mean
    is rare: whatever the distribution, at most 1 / (1 + z²) of it lies so far out on
    one side (Cantelli's inequality), so the first sign has a weight of z² / (1 + z²).  The
    second is the share of block trades, as blocks come from large investors.  Either sign
    alone may convince, so the confidence is the chance that not both fail:
    1 - (1 - first) * (1 - second).  A null ``z`` counts as 0.
    """
    square = F.pow(F.coalesce(z, F.lit(0.0)), 2)
    doubt = 1 / (1 + square)
    return 1 - doubt * (1 - F.greatest(F.lit(0.0), F.least(F.lit(1.0), ratio)))


def unusual_flow(bars: DataFrame) -> DataFrame:
    """The latest imbalance of every symbol and interval against its own history.

    ``z_imbalance`` counts standard deviations from the mean of all earlier bars with a finite
    imbalance.  It is null with fewer than two of them, if they are all equal, or if the latest
    imbalance is not finite.
    """
    finite = F.abs("imbalance") < float("inf")
    latest = latest_bars(bars).select(
        "interval", "symbol", "window_start", "imbalance", block_ratio(F.col("block_trades"), F.col("trade_count")).alias("block_ratio")
    )
    ends = latest.select("interval", "symbol", F.col("window_start").alias("end"))
    earlier = bars.filter(finite).join(ends, ["interval", "symbol"]).filter("window_start < end")
    history = earlier.groupBy("interval", "symbol").agg(
        F.count(F.lit(1)).alias("history_bars"),
        F.avg("imbalance").alias("mean"),
        F.stddev_samp("imbalance").alias("deviation"),
        (F.min("imbalance") < F.max("imbalance")).alias("varies"),
    )
    z = F.when(F.col("varies") & finite, (F.col("imbalance") - F.col("mean")) / F.col("deviation"))
    rated = latest.join(history, ["interval", "symbol"], "left").withColumn("z_imbalance", z)
    return rated.select(
        "interval",
        "symbol",
        "window_start",
        "imbalance",
        "block_ratio",
        F.coalesce("history_bars", F.lit(0)).cast("long").alias("history_bars"),
        "z_imbalance",
        unusual_confidence(F.col("z_imbalance"), F.col("block_ratio")).alias("confidence"),
    )


def backtest_flow_calls(bars: DataFrame) -> DataFrame:
    """How the VWAP moves from a bar to the symbol's next bar of the day, by flow call.

    Pairs need a VWAP above 0 on both sides.  A day has a bounded number of windows, so no
    task sorts more than that for a symbol, however long the history.
    """
    day = Window.partitionBy("interval", "symbol", epoch_day(F.col("window_start"))).orderBy("window_start")
    moves = bars.select("interval", flow_color(F.col("imbalance")).alias("flow_color"), "vwap", F.lead("vwap").over(day).alias("next"))
    moves = moves.filter("vwap > 0 and next > 0")
    vwap = F.col("vwap").cast("double")
    return moves.groupBy("interval", "flow_color").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("next") > F.col("vwap")).alias("up_moves"),
        F.count_if(F.col("next") < F.col("vwap")).alias("down_moves"),
        F.avg((F.col("next") - F.col("vwap")).cast("double") / vwap * 10_000).alias("mean_move_bps"),
    )
