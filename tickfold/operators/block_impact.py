"""How far block trades move prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.config import BLOCK_QTY
from tickfold.functions.classify import is_block, is_buy
from tickfold.operators.sessions import has_price

REACH_SECONDS = 300
_LAST_MICROS = 2**63 - 1


def latest_prices(prices: DataFrame, moments: DataFrame, reach: int) -> DataFrame:
    """``moments`` (symbol, at, ...) with ``found``: the latest (at, price) up to ``at``.

    ``prices`` holds one price for each (symbol, at).  Times are in microseconds, and nothing
    earlier than ``reach`` is sure to be found.  Time is cut into slots of that length, each
    of which also gets the last price of the slot before it.  So a task sorts one
    slot of a symbol at a time, and no symbol's day.
    """
    slot = F.expr(f"at div {int(reach)}")
    price = F.struct("at", "price")
    slots = prices.select("symbol", slot.alias("slot"), "at", price.alias("seen"))
    carried = slots.groupBy("symbol", (F.col("slot") + 1).alias("slot")).agg(F.max("seen").alias("seen"))
    carried = carried.select("symbol", "slot", "seen.at", "seen")
    asked = moments.select("symbol", slot.alias("slot"), "at", F.struct(*moments.columns).alias("asked"))
    rows = slots.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    # At equal times, prices come before the moments that ask for them.
    order = Window.partitionBy("symbol", "slot").orderBy("at", F.col("asked").isNotNull())
    found = F.last("seen", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("asked", found.alias("found")).filter("asked is not null").select("asked.*", "found")


def block_impact(trades: DataFrame, threshold: int = BLOCK_QTY, reach_seconds: int = REACH_SECONDS) -> DataFrame:
    """Every block trade with its symbol's last price before it and in the minutes after it.

    Trades without a finite price above 0 are left out.  Trades at the block's own time
    count for neither price, and of several trades at one time the lowest price counts.
    ``impact_bps`` is positive if the price went the block's way.  ``trades`` is read
    several times.
    """
    reach = int(reach_seconds) * 1_000_000
    priced = trades.filter(has_price(F.col("price"))).withColumn("micros", F.unix_micros("ts"))
    prices = priced.groupBy("symbol", F.col("micros").alias("at")).agg(F.min("price").alias("price"))
    blocks = priced.filter(is_block(F.col("qty"), threshold))
    end = F.coalesce(F.try_add("micros", F.lit(reach)), F.lit(_LAST_MICROS))
    asks = F.array(F.struct((F.col("micros") - 1).alias("at"), F.lit(False).alias("later")), F.struct(end.alias("at"), F.lit(True).alias("later")))
    # Blocks of one time share their answer.
    moments = blocks.select("symbol", "micros").distinct().select("symbol", "micros", F.inline(asks))
    found = latest_prices(prices, moments, reach)
    before = ~F.col("later") & (F.col("found.at") >= F.col("micros") - reach)
    after = F.col("later") & (F.col("found.at") > F.col("micros"))
    around = found.groupBy("symbol", "micros").agg(
        F.max(F.when(before, F.col("found.price"))).alias("price_before"), F.max(F.when(after, F.col("found.price"))).alias("price_after")
    )
    buy = is_buy(F.col("side"))
    move = (F.col("price_after") - F.col("price_before")) / F.col("price_before") * 10_000
    return blocks.join(around, ["symbol", "micros"]).select(
        "partition", "offset", "ts", "symbol", buy.alias("is_buy"), "qty", "price", "price_before", "price_after",
        F.when(buy, move).otherwise(-move).alias("impact_bps"),
    )
