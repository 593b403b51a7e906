"""Live bars under one event-time watermark for the whole topic.

The watermark is the latest record time of all earlier micro-batches, less a grace period.
A trade at or behind it is dropped, and a bar leaves the open state when the watermark
passes the end of its window.

With zero grace no copy of an earlier record is ahead of the watermark, so nothing is
remembered for each record: the state is the open bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.operators.lateness import late_flag_name, on_time_rows, sized_bar_sums
from tickfold.operators.trades import TRADE_COLUMNS, distinct_records
from tickfold.streaming.live_bars import LiveBars


def watermark_bar_updates(rows: DataFrame, watermark: int | None, intervals=("5s", "1m", "5m")) -> DataFrame:
    """What the trades ahead of ``watermark`` (epoch microseconds) add to the sums of their bars.

    ``rows`` are decoded rows with ``reason``; copies of a record count once.
    """
    ahead = F.lit(True) if watermark is None else F.unix_micros("ts") > watermark
    trades = rows.filter(F.col("reason").isNull() & ahead).select(*TRADE_COLUMNS, F.lit(False).alias("late"))
    trades = distinct_records(trades, "late", TRADE_COLUMNS)
    return sized_bar_sums(on_time_rows(trades.withColumns({late_flag_name(i): F.col("late") for i in intervals}), intervals))


class WatermarkBars(LiveBars):
    """Live bars whose lateness follows a watermark with ``grace`` seconds."""

    timed = "true"  # rejected records move the watermark too

    def __init__(self, *args, grace: int = 0, **options):
        super().__init__(*args, **options)
        self.grace = grace

    def _passed(self, reached: Column) -> Column:
        return F.max(reached) - self.grace * 1_000_000

    def _unread(self, rows: DataFrame, before: DataFrame, closed: int, batch_id: int) -> DataFrame:
        """The rows without copies of earlier ones that are still ahead of the watermark."""
        if not self.grace:
            return rows
        known = self.rows.all().filter((F.col("batch_id") < batch_id) & (F.unix_micros("ts") > closed))
        return rows.join(known.select("partition", "offset"), ["partition", "offset"], "left_anti")

    def _added(self, rows: DataFrame, before: DataFrame | None, closed: int | None) -> DataFrame:
        return watermark_bar_updates(rows, closed, self.intervals)
