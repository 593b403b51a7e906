"""Series for charts and models: bars without gaps, and trade features by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.config import INTERVAL_SECONDS
from tickfold.functions.classify import window_start
from tickfold.schemas import BAR_METRICS, TAGGED_BAR_COLUMNS, TAGGED_BAR_SCHEMA
from tickfold.sinks.staged_table import epoch_day

_HOUR = 3600


def regular_bars(bars: DataFrame) -> DataFrame:
    """Tagged bars, with a row for every quiet window between a symbol's bars of one UTC day.

    Added rows are ``filled``: they hold no volume and the last VWAP above 0 of that day, if any.
    A day has a bounded number of windows, and a task sorts no more than that for a symbol.
    """
    day = Window.partitionBy("interval", "symbol", epoch_day(F.col("window_start"))).orderBy("window_start")
    size = F.element_at(F.create_map(*[F.lit(x * 1_000_000 if isinstance(x, int) else x) for kv in INTERVAL_SECONDS.items() for x in kv]), F.col("interval"))
    rows = bars.select(
        *TAGGED_BAR_COLUMNS,
        F.unix_micros("window_start").alias("start"),
        size.alias("size"),
        F.unix_micros(F.lead("window_start").over(day)).alias("next"),
        F.last(F.when(F.col("vwap") > 0, F.col("vwap")), ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("known"),
    )
    quiet = F.col("start") - F.pmod("start", "size") + F.col("size")
    gaps = F.when(quiet < F.col("next"), F.sequence(quiet, F.col("next") - 1, F.col("size")))
    starts = F.concat(F.array("start"), F.coalesce(gaps, F.array().cast("array<bigint>")))
    rows = rows.select("*", F.posexplode(starts).alias("k", "at"))
    filled = F.col("k") > 0
    metrics = {c: F.when(filled, F.lit(0).cast(TAGGED_BAR_SCHEMA[c].dataType)).otherwise(F.col(c)) for c in BAR_METRICS}
    metrics["vwap"] = F.when(filled, F.col("known")).otherwise(F.col("vwap"))
    return rows.select(
        "interval", F.timestamp_micros("at").alias("window_start"), "symbol", *[m.alias(c) for c, m in metrics.items()], filled.alias("filled")
    )


def trade_features(trades: DataFrame) -> DataFrame:
    """Each symbol's share of a minute's volume, and its largest trade of the hour up to then.

    Only trades with a quantity above 0 count.  Trades are reduced to one row for each minute
    and symbol first.  The hour then slides within days, each of which also gets the last 59
    minutes of the day before, so no symbol's whole history is sorted in one task.
    """
    minutes = trades.groupBy(window_start(F.col("ts"), 60).alias("window_start"), "symbol").agg(
        F.sum(F.when(F.col("qty") > 0, F.col("qty").cast("decimal(20,0)"))).alias("volume"), F.max("qty").alias("max_qty")
    )
    # A filter on the trades themselves would be pushed below their decoding, and decode them twice.
    minutes = minutes.filter("max_qty > 0")
    share = F.col("volume").cast("double") / F.sum("volume").over(Window.partitionBy("window_start")).cast("double")
    start = F.col("window_start")
    days = F.array_distinct(F.array(epoch_day(start), epoch_day(start + F.expr("interval 59 minutes"))))
    # Shares come first, as minutes near midnight are doubled below.
    shares = minutes.select("*", share.alias("participation_rate"), F.unix_seconds(start).alias("at"))
    rows = shares.select("*", F.explode(days).alias("day"))
    hour = Window.partitionBy("symbol", "day").orderBy("at").rangeBetween(60 - _HOUR, 0)
    rows = rows.select("*", F.max("max_qty").over(hour).alias("max_qty_1h"))
    return rows.filter(F.col("day") == epoch_day(start)).select("window_start", "symbol", "participation_rate", "max_qty_1h")
