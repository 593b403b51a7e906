"""Trade tags, bar metrics and the flow call, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfold.config import (
    BLOCK_QTY,
    BUY_SELL_THRESHOLD,
    CONFIDENCE_BASE,
    CONFIDENCE_SPAN,
    MIXED_THRESHOLD,
    VWAP_LIMIT,
)
from tickfold.schemas import VWAP_TYPE


def is_buy(side: Column) -> Column:
    """A buy is a side equal to 'buy' ignoring ASCII case, untrimmed.

    Anything else is a sell: ' buy', 'short' and a null side included.
    """
    return F.coalesce(F.lower(side) == F.lit("buy"), F.lit(False))


def is_block(qty: Column, threshold: int = BLOCK_QTY) -> Column:
    """A block trade has at least ``threshold`` shares."""
    return F.coalesce(qty >= F.lit(threshold), F.lit(False))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 unless the denominator is positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")).otherwise(
        F.lit(0.0)
    )


def imbalance(buy_qty: Column, sell_qty: Column, total_qty: Column) -> Column:
    """(buy - sell) / total, 0.0 unless total is positive."""
    return ratio_or_zero(buy_qty - sell_qty, total_qty)


def block_ratio(block_trades: Column, trade_count: Column) -> Column:
    """Share of trades that are blocks, 0.0 unless there are trades."""
    return ratio_or_zero(block_trades, trade_count)


def vwap_double(notional: Column, total_qty: Column) -> Column:
    """Volume-weighted price as a double: notional / total, 0.0 unless total > 0."""
    return F.when(total_qty > 0, notional / total_qty.cast("double")).otherwise(F.lit(0.0))


def vwap_decimal(notional: Column, total_qty: Column) -> Column:
    """VWAP as stored: decimal(18,6) rounded half up, null when it cannot be stored.

    Non-finite values and magnitudes of 10^12 or more do not fit the column and
    become null; the bar itself is kept.
    """
    v = vwap_double(notional, total_qty)
    fits = ~F.isnan(v) & (F.abs(v) < F.lit(VWAP_LIMIT))
    return F.when(fits, v.try_cast(VWAP_TYPE)).otherwise(F.lit(None).cast(VWAP_TYPE))


def vwap_exact(notional_exact: Column, notional: Column, inexact: Column, total_qty: Column) -> Column:
    """Stored VWAP from an exact decimal notional, or the double one as a fallback.

    Decimal division rounds half up to six places once; a result that does not
    fit decimal(18,6) is null.  Bars holding a price that could not be summed
    exactly (``inexact`` > 0), or whose exact sum overflowed, use the double
    notional.
    """
    exact = F.when(
        total_qty > 0, (notional_exact / total_qty.cast("decimal(20,0)")).try_cast(VWAP_TYPE)
    ).otherwise(F.lit(0).cast(VWAP_TYPE))
    use_double = (inexact > 0) | ((total_qty > 0) & notional_exact.isNull())
    return F.when(use_double, vwap_decimal(notional, total_qty)).otherwise(exact)


def vwap_raw(notional_exact: Column, notional: Column, inexact: Column, total_qty: Column) -> Column:
    """VWAP as a double before storage rounding (exact notional when available).

    The exact notional is divided as a double, not at the stored scale, so text
    rounded from it is rounded once.
    """
    exact = F.when(
        total_qty > 0, notional_exact.cast("double") / total_qty.cast("double")
    ).otherwise(F.lit(0.0))
    use_double = (inexact > 0) | ((total_qty > 0) & notional_exact.isNull())
    return F.when(use_double, vwap_double(notional, total_qty)).otherwise(exact)


def flow_color(imb: Column) -> Column:
    """'buy' above +0.05, 'sell' below -0.05, 'mixed' beyond ±0.01, else 'neutral'.

    All comparisons are strict; NaN compares false everywhere, so it is neutral.
    """
    return (
        F.when(F.isnan(imb), F.lit("neutral"))
        .when(imb > F.lit(BUY_SELL_THRESHOLD), F.lit("buy"))
        .when(imb < F.lit(-BUY_SELL_THRESHOLD), F.lit("sell"))
        .when(F.abs(imb) > F.lit(MIXED_THRESHOLD), F.lit("mixed"))
        .otherwise(F.lit("neutral"))
    )


def confidence(imb: Column) -> Column:
    """min(1, 0.5 + min(0.4, |imbalance|)): 0.5 to 0.9; NaN stays NaN."""
    c = F.least(F.lit(1.0), F.lit(CONFIDENCE_BASE) + F.least(F.lit(CONFIDENCE_SPAN), F.abs(imb)))
    return F.when(F.isnan(imb), F.lit(float("nan"))).otherwise(c)


def fixed(x: Column, places: int) -> Column:
    """Text of a double with exactly ``places`` decimals, rounded half up.

    Rounding starts from the shortest decimal form of the double (0.0625 gives
    0.063 at three places), a negative value keeps its sign when it rounds to
    zero (-0.0001 gives -0.000), and non-finite values print as NaN, Infinity or
    -Infinity.
    """
    return F.format_string(f"%.{int(places)}f", x)


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))
