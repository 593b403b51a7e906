"""Stored bars against the trades they should summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.schemas import TAGGED_BAR_COLUMNS

_KEY = ["interval", "window_start", "symbol"]
_EXACT = ["trade_count", "total_qty", "buy_qty", "sell_qty", "block_trades"]
VWAP_TOLERANCE = 0.01


def differing_bars(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Every bar that is missing, unexpected or different in ``stored``; both are tagged bars.

    Counts and quantities must be equal, and the VWAPs within ``VWAP_TOLERANCE`` of each
    other or both null.  Agreeing bars have no row.
    """
    e, s = expected.select(*TAGGED_BAR_COLUMNS).alias("e"), stored.select(*TAGGED_BAR_COLUMNS).alias("s")
    both = e.join(s, _KEY, "full_outer")
    unequal = F.col("e.vwap").isNull() != F.col("s.vwap").isNull()
    unequal = unequal | F.coalesce(F.abs(F.col("e.vwap") - F.col("s.vwap")) > F.lit(VWAP_TOLERANCE).cast("decimal(3,2)"), F.lit(False))
    for c in _EXACT:
        unequal = unequal | (F.col(f"e.{c}") != F.col(f"s.{c}"))
    status = (
        F.when(F.col("s.trade_count").isNull(), "missing")
        .when(F.col("e.trade_count").isNull(), "unexpected")
        .when(unequal, "different")
    )
    return both.select(
        *_KEY,
        status.alias("status"),
        F.col("e.trade_count").alias("expected_trades"),
        F.col("s.trade_count").alias("stored_trades"),
        F.col("e.total_qty").alias("expected_qty"),
        F.col("s.total_qty").alias("stored_qty"),
    ).filter("status is not null")
