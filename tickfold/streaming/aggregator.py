"""Start and stop streaming queries.

The live aggregator proper, with per-record lateness, is
:mod:`tickfold.streaming.live_bars`; :mod:`tickfold.streaming.watermark_bars` has bars
under an event-time watermark.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickfold.operators.trades import TRADE_COLUMNS, with_decoded
from tickfold.sinks.bar_changelog import BarChangeLog
from tickfold.streaming.live_bars import LiveBars


def decode_stream(records: DataFrame, time: str = "record") -> DataFrame:
    """Trade columns, ``reason`` (null when decoded) and record time of a record stream.

    Rejected records are dropped by the next stateful step (the lateness state or
    a de-duplication), not by a filter right here: the optimizer would push such a
    filter into the scan and parse every record twice.
    """
    return with_decoded(records, time).select(
        *TRADE_COLUMNS, "reason", F.col("timestamp").alias("_record_ts")
    )


@contextmanager
def state_partitions(spark, partitions: int | None):
    """Start streaming queries with ``partitions`` state (shuffle) partitions.

    A query copies the session's settings when it starts and its checkpoint
    keeps the number of state partitions from then on, so the setting is only
    held while queries are started and is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    if not partitions:
        yield
        return
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def start_bar_sink(
    updates: DataFrame,
    sink: BarChangeLog | LiveBars,
    checkpoint: str,
    trigger: str | None = "1 second",
    query_name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run bar updates, or the raw records of live bars, into their sink.

    ``trigger`` is a processing-time interval (progress is committed at every
    trigger); ``None`` processes everything available and stops.
    ``partitions`` sets the number of state partitions on the first start.
    """
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    with state_partitions(updates.sparkSession, partitions):
        return writer.start()


def run_until_processed(query: StreamingQuery) -> None:
    """Let a continuously triggered query process all available input, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def keep_tables_current(query: StreamingQuery, live: LiveBars, seconds: int = 10) -> None:
    """Wait for a running aggregator, bringing its store's tables up to date every few seconds.

    So the tables also follow when no more trades arrive.  Returns when the query ends.
    """
    while not query.awaitTermination(seconds):
        live.fold()
    live.fold()
