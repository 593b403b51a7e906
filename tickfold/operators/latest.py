"""Latest bar per symbol, and reads of the stored bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.schemas import BAR_COLUMNS


def latest_bars(bars: DataFrame, by=("interval", "symbol")) -> DataFrame:
    """The bar with the greatest ``window_start`` for each key in ``by``.

    An aggregate (``max_by``), not a window: it pre-aggregates before the shuffle,
    so a symbol with most of the rows is reduced map-side instead of being sorted
    on a single task.  ``(window_start, symbol)`` is unique per table, so there
    are no ties.
    """
    keys = list(by)
    carried = [c for c in bars.columns if c not in keys]
    # One max_by per column keeps this a hash aggregation; a struct would be sorted.
    best = bars.groupBy(*keys).agg(
        *[F.max_by(c, "window_start").alias(c) for c in carried if c != "window_start"],
        F.max("window_start").alias("window_start"),
    )
    return best.select(*keys, *carried)


def filter_bars(bars: DataFrame, symbol=None, start=None, end=None) -> DataFrame:
    """Exact, case-sensitive symbol filter and an inclusive window_start range."""
    cond = F.lit(True)
    if symbol is not None:
        cond = cond & (F.col("symbol") == F.lit(symbol))
    if start is not None:
        cond = cond & (F.col("window_start") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("window_start") <= F.lit(end).cast("timestamp"))
    return bars.filter(cond)


def recent_bars(bars: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent bars over all symbols, newest first.

    Top-k: each task keeps its own n best and only those are merged.  Ties on
    ``window_start`` are broken by symbol.
    """
    if int(n) < 0:
        raise ValueError("n must not be negative")
    return bars.orderBy(F.col("window_start").desc(), F.col("symbol")).limit(int(n)).select(
        *BAR_COLUMNS
    )


def symbol_list(bars: DataFrame) -> DataFrame:
    """Distinct symbols, ascending by code point."""
    return bars.select("symbol").distinct().orderBy("symbol")
