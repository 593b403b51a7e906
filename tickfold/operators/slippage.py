"""How far buyers and sellers traded from a bar's average price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.functions.classify import is_buy
from tickfold.operators.bars import bar_sums
from tickfold.operators.sessions import has_price


def vwap_slippage(trades: DataFrame) -> DataFrame:
    """Slippage of each side in basis points of the bar's VWAP, for all three bar sizes.

    A positive value is worse than the VWAP: buyers paid more, or sellers got less.  A side
    without trades has null, and the other one then has 0.  Only trades with a quantity
    above 0 and a finite price above 0 count.

    Each side is summed like a bar of its own, exactly and at the finest size first, and
    the two sides of a bar are then set against each other.
    """
    counted = trades.filter((F.col("qty") > 0) & has_price(F.col("price")))
    # The side joins the symbol as a key, so that both sides come from one pass.
    sides = bar_sums(counted.withColumn("symbol", F.struct("symbol", is_buy(F.col("side")).alias("buy"))))
    # One price too large for the exact sum makes that side's sum a double.
    inexact = (F.col("inexact") > 0) | F.col("notional_exact").isNull()
    value = F.when(inexact, F.col("notional")).otherwise(F.col("notional_exact").cast("double"))
    sides = sides.withColumns({"value": value, "buy": F.col("symbol.buy"), "symbol": F.col("symbol.symbol")})
    of_side = lambda column, buy: F.sum(F.when(F.col("buy") == buy, F.col(column)))
    both = sides.groupBy("interval", "window_start", "symbol").agg(
        (F.sum("value") / F.sum("total_qty")).alias("average"),
        (of_side("value", True) / of_side("total_qty", True)).alias("buy_price"),
        (of_side("value", False) / of_side("total_qty", False)).alias("sell_price"),
    )

    def worse(difference: Column) -> Column:
        return F.round(difference / F.col("average") * 10_000, 4)

    return both.select(
        "interval",
        "window_start",
        "symbol",
        worse(F.col("buy_price") - F.col("average")).alias("buy_slippage_bps"),
        worse(F.col("average") - F.col("sell_price")).alias("sell_slippage_bps"),
    )
