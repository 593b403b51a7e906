"""A trade table that volume and VWAP can be trusted on: no re-sent trades, no absurd figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.operators.sessions import has_price
from tickfold.operators.trades import TRADE_COLUMNS, spread_for_parsing, with_decoded
from tickfold.sinks.staged_table import epoch_day

# How far a price or quantity may lie from the symbol's typical one of the day.
PRICE_FACTOR = 10
QTY_FACTOR = 1000


def sent_once(records: DataFrame) -> DataFrame:
    """Decoded trades without those that a producer sent again.

    A re-sent trade has the text of an earlier record, its own time included; the earliest
    record stays.  Without a time of its own, equal texts may be different trades, so
    only copies of the same record are dropped.  Texts are compared by their SHA-256
    digests, so the shuffle carries no text.
    """
    repeatable = F.col("reason").isNull() & F.col("payload_ts").isNotNull()
    position = F.struct("timestamp", "partition", "offset")
    rows = with_decoded(spread_for_parsing(records)).select(
        F.when(repeatable, F.unhex(F.sha2("value", 256))).alias("text"),
        F.when(~repeatable, position).alias("record"),
        position.alias("position"),
        *TRADE_COLUMNS[2:],
        F.col("reason").isNull().alias("decoded"),
    )
    # The filter follows the aggregation: below it, the JSON would be parsed twice.
    first = rows.groupBy("text", "record", *TRADE_COLUMNS[2:]).agg(F.min("position").alias("position"), F.max("decoded").alias("decoded"))
    return first.filter("decoded").select("position.partition", "position.offset", *TRADE_COLUMNS[2:])


def lower_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value) with the exact median of each group, the lower one of an even number.

    Equal values are counted before they are sorted, so a hot group costs one row for
    each different value.
    """
    group = Window.partitionBy(*keys)
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.select(*keys, value, F.sum("n").over(group.orderBy(value)).alias("upto"), F.sum("n").over(group).alias("total"))
    return ranked.filter("2 * upto >= total").groupBy(*keys).agg(F.min(value).alias(value))


def _clipped_qty(qty: Column, typical: Column) -> Column:
    most = typical.cast("decimal(20,0)") * QTY_FACTOR
    return F.greatest(F.lit(0), F.least(qty.cast("decimal(20,0)"), most)).cast("long")


def clip_trades(trades: DataFrame) -> DataFrame:
    """Trades with prices and quantities near the typical ones of their symbol and UTC day.

    Typical is the median of the finite prices, or the quantities, above 0.  A price that is not finite
    or not above 0 becomes the typical one.  A symbol without typical value that day gets 0.
    ``corrected`` tells the changed trades.  ``trades`` is read three times.
    """
    keys = ["day", "symbol"]
    dated = trades.withColumn("day", epoch_day(F.col("ts")))
    prices = lower_median(dated.filter(has_price(F.col("price"))), keys, "price").withColumnRenamed("price", "usual_price")
    sizes = lower_median(dated.filter("qty > 0"), keys, "qty").withColumnRenamed("qty", "usual_qty")
    usual_price, usual_qty = F.col("usual_price"), F.col("usual_qty")
    near = F.greatest(usual_price / PRICE_FACTOR, F.least(F.col("price"), usual_price * PRICE_FACTOR))
    price = F.coalesce(F.when(has_price(F.col("price")), near).otherwise(usual_price), F.lit(0.0))
    qty = F.when(usual_qty.isNull(), 0).otherwise(_clipped_qty(F.col("qty"), usual_qty))
    rows = dated.join(prices, keys, "left").join(sizes, keys, "left").withColumns({"new_price": price, "new_qty": qty})
    kept = {"price": F.col("new_price").alias("price"), "qty": F.col("new_qty").alias("qty")}
    changed = (F.col("new_price") != F.col("price")) | (F.col("new_qty") != F.col("qty"))
    return rows.select(*[kept.get(c, F.col(c)) for c in trades.columns], changed.alias("corrected"))
