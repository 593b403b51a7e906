"""Folding trades into per-symbol tumbling-window bars.

A bar holds six sums (trades, quantity, buy quantity, blocks, notional and the
sell quantity derived from them), so aggregation is fully partial: each task
pre-aggregates its trades by ``(window, symbol)`` before the shuffle, which keeps
a hot symbol from landing whole on one reducer.

Several bar sizes are built in one job by first summing at the finest size and
then rolling those partial sums up to the coarser sizes (the sizes must divide
each other).  Both levels are computed from trades, never from stored bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.config import BLOCK_QTY, INTERVAL_SECONDS, check_labels, interval_seconds
from tickfold.functions.classify import imbalance, is_block, is_buy, vwap_exact, window_start
from tickfold.schemas import BAR_COLUMNS, TAGGED_BAR_COLUMNS, TAGGED_BAR_SCHEMA

_SUM_TYPES = {
    "trade_count": T.LongType(),
    "total_qty": T.LongType(),
    "buy_qty": T.LongType(),
    "block_trades": T.LongType(),
    "notional": T.DoubleType(),
    "notional_exact": T.DecimalType(38, 6),
    "inexact": T.LongType(),
}
_SUMS = list(_SUM_TYPES)
# Summed bar state as it is stored between micro-batches.
BAR_SUMS_SCHEMA = T.StructType([*TAGGED_BAR_SCHEMA.fields[:3], *[T.StructField(c, t) for c, t in _SUM_TYPES.items()]])

# Notional is summed exactly as a decimal (price rounded to 10 places) so that
# VWAP does not depend on summation order; prices that do not fit (NaN, infinite
# or beyond 10^18) are counted in ``inexact`` and their bars fall back to the
# double sum.
_PRICE_EXACT = "decimal(28,10)"


def notional_columns(price, qty) -> list:
    """Aggregate expressions for the double and exact notional and the misfit count."""
    exact_price = price.try_cast(_PRICE_EXACT)
    exact = F.try_multiply(exact_price, qty.cast("decimal(20,0)"))
    return [
        F.sum(price * qty.cast("double")).alias("notional"),
        F.try_sum(exact).alias("notional_exact"),
        F.count_if(exact.isNull() & price.isNotNull()).alias("inexact"),
    ]


def _partial_sums(trades: DataFrame, seconds: int, block_qty: int) -> DataFrame:
    """Per (window_start, symbol) sums of one bar size, straight from trades."""
    return trades.groupBy(
        window_start(F.col("ts"), seconds).alias("window_start"), F.col("symbol")
    ).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("qty").alias("total_qty"),
        F.sum(F.when(is_buy(F.col("side")), F.col("qty")).otherwise(F.lit(0))).alias("buy_qty"),
        F.count_if(is_block(F.col("qty"), block_qty)).alias("block_trades"),
        *notional_columns(F.col("price"), F.col("qty")),
    )


def add_sums(partials: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Partial sums added up by ``keys``, with ``more`` aggregates if given.

    A partial whose exact notional did not fit counts as inexact, so that its bar
    falls back to the double sum.
    """
    lost = F.col("inexact") + F.col("notional_exact").isNull().cast("bigint")
    totals = {c: F.try_sum(c) if c == "notional_exact" else F.sum(lost if c == "inexact" else c) for c in _SUMS}
    return partials.groupBy(*keys).agg(*[total.alias(c) for c, total in totals.items()], *more)


def finish_bars(sums: DataFrame) -> DataFrame:
    """Turn summed state into the nine bar columns (plus any leading tag columns)."""
    lead = [c for c in sums.columns if c not in _SUMS and c not in ("window_start", "symbol")]
    return sums.select(
        *lead,
        "window_start",
        "symbol",
        F.col("trade_count").cast("bigint").alias("trade_count"),
        F.col("total_qty").cast("bigint").alias("total_qty"),
        F.col("buy_qty").cast("bigint").alias("buy_qty"),
        (F.col("total_qty") - F.col("buy_qty")).cast("bigint").alias("sell_qty"),
        vwap_exact(F.col("notional_exact"), F.col("notional"), F.col("inexact"), F.col("total_qty")).alias("vwap"),
        F.col("block_trades").cast("bigint").alias("block_trades"),
        imbalance(
            F.col("buy_qty"), F.col("total_qty") - F.col("buy_qty"), F.col("total_qty")
        ).alias("imbalance"),
    )


def build_bars(trades: DataFrame, interval: str = "1m", block_qty: int = BLOCK_QTY) -> DataFrame:
    """Bars of one size from trades ``(ts, symbol, side, qty, price)``.

    One row per (window_start, symbol) holding at least one trade.
    """
    seconds = interval_seconds(interval)
    return finish_bars(_partial_sums(trades, seconds, block_qty)).select(*BAR_COLUMNS)


def bar_sums(
    trades: DataFrame,
    intervals: Sequence[str] = ("5s", "1m", "5m"),
    block_qty: int = BLOCK_QTY,
) -> DataFrame:
    """Summed bar state of several sizes, tagged with ``interval``.

    Trades are summed once at the finest size; each partial row is then fanned out
    to every requested size and summed again.  The second aggregation reads only
    the (small) partial sums, so the trades are scanned and shuffled once.
    """
    labels = check_labels(intervals)
    sizes = sorted({interval_seconds(label) for label in labels})
    finest = sizes[0]
    if any(s % finest for s in sizes):
        raise ValueError(f"interval sizes {sizes} are not multiples of the finest")
    partial = _partial_sums(trades, finest, block_qty)
    targets = F.array(
        *[
            F.struct(F.lit(label).alias("interval"), F.lit(INTERVAL_SECONDS[label]).alias("seconds"))
            for label in labels
        ]
    )
    fanned = partial.select("*", F.explode(targets).alias("_t")).select(
        F.col("_t.interval").alias("interval"),
        F.timestamp_micros(
            F.unix_micros("window_start")
            - F.pmod(F.unix_micros("window_start"), F.col("_t.seconds").cast("bigint") * 1_000_000)
        ).alias("window_start"),
        "symbol",
        *_SUMS,
    )
    return add_sums(fanned, ["interval", "window_start", "symbol"])


def build_bar_sets(
    trades: DataFrame,
    intervals: Sequence[str] = ("5s", "1m", "5m"),
    block_qty: int = BLOCK_QTY,
) -> DataFrame:
    """Bars of several sizes in one job, tagged with their interval label."""
    return finish_bars(bar_sums(trades, intervals, block_qty)).select(*TAGGED_BAR_COLUMNS)
