"""Per-record lateness of zero-grace tumbling windows, in batch.

A live aggregator with zero grace drops a trade when its window has already
closed for the topic partition it came from: the partition's *stream time* is
the largest trade time seen so far in offset order, and a trade is late for a
window size when ``window_end <= stream_time``.  One trade can be late for 5 s
bars and on time for 5 min bars.

Stream time is a running maximum in offset order within each topic partition.
A single window over a whole partition would put a hot partition on one task,
so the scan is split into fixed-size offset chunks: the running maximum is taken
within each chunk (bounded work per task), and the maxima of all earlier chunks
of the same partition come from a small per-chunk summary.  Verbatim copies of a
record (same partition and offset) are dropped in the same sorted pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.config import BLOCK_QTY, check_labels, interval_seconds
from tickfold.functions.classify import is_block, is_buy, window_start
from tickfold.operators.bars import finish_bars, notional_columns
from tickfold.schemas import TAGGED_BAR_COLUMNS

# Offsets per chunk: bounds the rows one task sorts for the running maximum.
DEFAULT_CHUNK = 1 << 20


def late_flag_name(interval: str) -> str:
    return f"late_{interval}"


def with_stream_time(trades: DataFrame, chunk: int = DEFAULT_CHUNK, before: DataFrame | None = None) -> DataFrame:
    """Add ``stream_time`` to trades, one row per distinct (partition, offset).

    ``trades`` needs ``partition``, ``offset`` and ``ts``; copies of a record may
    be present and are dropped here.  With a ``reason`` column, rows whose reason
    is set (records that did not decode) neither advance stream time nor appear
    in the output.  ``before`` (partition, stream_time) says how far each topic
    partition had come before these trades.
    """
    has_reason = "reason" in trades.columns
    valid = F.col("reason").isNull() if has_reason else F.lit(True)
    chunked = trades.withColumn("_chunk", F.floor(F.col("offset") / F.lit(int(chunk)))).withColumn(
        "_valid_ts", F.when(valid, F.col("ts"))
    )
    in_chunk = Window.partitionBy("partition", "_chunk").orderBy("offset")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = chunked.select(
        "*",
        F.lag("offset").over(in_chunk).alias("_prev_offset"),
        F.max("_valid_ts").over(running).alias("_run_max"),
    ).filter(
        (F.col("_prev_offset").isNull() | (F.col("_prev_offset") != F.col("offset")))
        & F.col("_valid_ts").isNotNull()
    )

    earlier = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_max = chunked.groupBy("partition", "_chunk").agg(F.max("_valid_ts").alias("_chunk_max"))
    chunk_start = chunk_max.select(
        "partition", "_chunk", F.max("_chunk_max").over(earlier).alias("_before")
    )
    if before is not None:
        saved = before.select("partition", F.col("stream_time").alias("_saved"))
        chunk_start = chunk_start.join(saved, "partition", "left").select(
            "partition", "_chunk", F.greatest("_before", "_saved").alias("_before")
        )
    out = scanned.join(chunk_start, ["partition", "_chunk"], "left").withColumn(
        "stream_time", F.greatest("_run_max", "_before")
    )
    dropped = ["_chunk", "_valid_ts", "_prev_offset", "_run_max", "_before"]
    if has_reason:
        dropped.append("reason")
    return out.drop(*dropped)


def flag_late(
    trades: DataFrame,
    intervals: Sequence[str] = ("5s", "1m", "5m"),
    chunk: int = DEFAULT_CHUNK,
    before: DataFrame | None = None,
) -> DataFrame:
    """Trades with ``stream_time`` and one ``late_<interval>`` flag per size."""
    timed = with_stream_time(trades, chunk, before)
    flags = []
    for label in check_labels(intervals):
        seconds = interval_seconds(label)
        end = F.timestamp_micros(
            F.unix_micros(window_start(F.col("ts"), seconds)) + F.lit(seconds * 1_000_000)
        )
        flags.append((end <= F.col("stream_time")).alias(late_flag_name(label)))
    return timed.select("*", *flags)


def late_report(flagged: DataFrame, intervals: Sequence[str] = ("5s", "1m", "5m")) -> DataFrame:
    """Per (interval, symbol): late trades, their quantity and the largest delay."""
    labels = check_labels(intervals)
    per_size = F.explode(
        F.array(
            *[
                F.struct(F.lit(label).alias("interval"), F.col(late_flag_name(label)).alias("late"))
                for label in labels
            ]
        )
    )
    rows = flagged.select("symbol", "qty", "ts", "stream_time", per_size.alias("_s")).filter(
        F.col("_s.late")
    )
    return rows.groupBy(F.col("_s.interval").alias("interval"), "symbol").agg(
        F.count(F.lit(1)).alias("late_trades"),
        F.sum("qty").cast("bigint").alias("late_qty"),
        F.max(F.unix_millis("stream_time") - F.unix_millis("ts")).cast("bigint").alias("max_delay_ms"),
    )


def on_time_rows(flagged: DataFrame, intervals: Sequence[str] = ("5s", "1m", "5m")) -> DataFrame:
    """One row per (trade, size) the trade counts for: ``interval, window_start, ...``.

    ``flagged`` carries ``late_<interval>`` flags (from ``flag_late`` or its
    streaming form); a trade is fanned out only to the sizes it is on time for.
    """
    labels = check_labels(intervals)
    per_size = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias("interval"),
                    window_start(F.col("ts"), interval_seconds(label)).alias("window_start"),
                    F.col(late_flag_name(label)).alias("late"),
                )
                for label in labels
            ]
        )
    )
    return (
        flagged.select(per_size.alias("_s"), "symbol", "side", "qty", "price")
        .filter(~F.col("_s.late"))
        .select("_s.interval", "_s.window_start", "symbol", "side", "qty", "price")
    )


def sized_bar_sums(rows: DataFrame, block_qty: int = BLOCK_QTY) -> DataFrame:
    """Summed bar state per (interval, window_start, symbol) of ``on_time_rows``."""
    return rows.groupBy("interval", "window_start", "symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("qty").alias("total_qty"),
        F.sum(F.when(is_buy(F.col("side")), F.col("qty")).otherwise(F.lit(0))).alias("buy_qty"),
        F.count_if(is_block(F.col("qty"), block_qty)).alias("block_trades"),
        *notional_columns(F.col("price"), F.col("qty")),
    )


def on_time_bar_sums(flagged: DataFrame, intervals: Sequence[str] = ("5s", "1m", "5m")) -> DataFrame:
    """Bars of each size counting only the trades on time for that size (one aggregation)."""
    return finish_bars(sized_bar_sums(on_time_rows(flagged, intervals))).select(*TAGGED_BAR_COLUMNS)
