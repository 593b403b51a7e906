"""Streaming jobs over the landed topic, run until caught up.

Each job reads ``trade_records`` of ``data_dir`` as a stream from its earliest
file with the fixed record schema, keeps its progress and state in a checkpoint
under ``work_dir`` (a fresh folder by default) and returns the final result.
Run again with the same ``work_dir`` a job resumes from its saved progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators.latest import latest_bars
from tickfold.operators.summary import summarize_bars
from tickfold.operators.trades import TRADE_COLUMNS, rejected_records
from tickfold.schemas import SUMMARY_FIELDS
from tickfold.session import new_run_dir
from tickfold.sinks.bar_store import BarStore
from tickfold.sources.tables import read_all_bars
from tickfold.sources.topic import read_record_stream
from tickfold.streaming import aggregator as agg
from tickfold.streaming.live_bars import LiveBars
from tickfold.streaming.live_summaries import LiveSummaries
from tickfold.streaming.watermark_bars import WatermarkBars


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic as a stream; the table may be one file or a folder of them.

    As a pattern the path may name a file, which Spark's file stream refuses otherwise.
    """
    return read_record_stream(spark, os.path.join(data_dir, "{trade_records.parquet}"))


def run_exact_aggregator(
    spark: SparkSession,
    records: DataFrame,
    work_dir: str,
    time: str = "record",
    trigger: str | None = None,
    store: BarStore | None = None,
    base: DataFrame | None = None,
    summaries: LiveSummaries | None = None,
):
    """Start (or resume) the aggregator with per-record lateness into ``work_dir``.

    With a ``store``, its tables (begun from ``base``) get the live bars regularly; with
    ``summaries``, their table follows at each trigger.
    """
    live = LiveBars(spark, os.path.join(work_dir, "bars"), time, store=store, base=base, summaries=summaries)
    return agg.start_bar_sink(records, live, os.path.join(work_dir, "checkpoint"), trigger), live


def _land(rows: DataFrame, work: str, name: str) -> DataFrame:
    """Append a stream to a table and read it back, one row for each (partition, offset).

    Copies of a record may arrive at any time, so they are dropped on reading, not
    within a time limit.
    """
    out = os.path.join(work, name)
    writer = rows.writeStream.format("parquet").option("path", out)
    query = writer.option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start()
    agg.run_until_caught_up(query)
    return rows.sparkSession.read.schema(rows.schema).parquet(out).dropDuplicates(["partition", "offset"])


def stream_source(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decoded trades of the topic read as a stream; undecodable records dropped."""
    work = work_dir or new_run_dir(spark, "stream_source")
    rows = agg.decode_stream(_records(spark, data_dir), time="payload").drop("_record_ts")
    return _land(rows, work, "trades").filter(F.col("reason").isNull()).select(*TRADE_COLUMNS)


def stream_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live dead-letter table: records that do not decode, with a reason, exactly once."""
    work = work_dir or new_run_dir(spark, "stream_quarantine")
    return _land(rejected_records(_records(spark, data_dir)), work, "quarantine")


def stream_bars_to_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, trigger: str = "1 second"
) -> DataFrame:
    """The live aggregator (record time, per-record lateness) upserting into the stored tables.

    It runs with a processing-time trigger (progress committed about every
    second), is stopped once everything landed so far is processed, and returns
    the stored tables with its bars upserted.  Run again with the same
    ``work_dir`` it resumes from its checkpoint.
    """
    work = work_dir or new_run_dir(spark, "stream_bars_to_tables")
    return _run_to_tables(spark, data_dir, work, trigger).read_all()


def _run_to_tables(
    spark: SparkSession, data_dir: str, work: str, trigger: str = "1 second", summaries: LiveSummaries | None = None
) -> BarStore:
    """Run the live aggregator into the bar tables until everything landed is processed."""
    store = BarStore(spark, os.path.join(work, "tables"))
    base = read_all_bars(spark, data_dir)
    records = _records(spark, data_dir)
    query, live = run_exact_aggregator(spark, records, work, trigger=trigger, store=store, base=base, summaries=summaries)
    agg.run_until_processed(query)
    live.fold()
    return store


def live_summaries(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The summary table that the live aggregator keeps, after its last trigger.

    It has the symbols whose latest bar the stream built.  The bar tables are kept too.
    """
    work = work_dir or new_run_dir(spark, "live_summaries")
    summaries = LiveSummaries(spark, os.path.join(work, "summaries"), base=read_all_bars(spark, data_dir))
    _run_to_tables(spark, data_dir, work, summaries=summaries)
    return summaries.read()


def stream_drop_late(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bars of all sizes from a stream (payload time) under the exact per-record lateness rule."""
    work = work_dir or new_run_dir(spark, "stream_drop_late")
    query, log = run_exact_aggregator(spark, _records(spark, data_dir), work, time="payload")
    agg.run_until_caught_up(query)
    return log.current()


def stream_summary(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Flow summaries of the tables the live aggregator maintains, after its last trigger."""
    tables = stream_bars_to_tables(spark, data_dir, work_dir)
    return summarize_bars(latest_bars(tables)).select("interval", "symbol", *SUMMARY_FIELDS)


def stream_watermark(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bars of all sizes under a zero-grace watermark (record time); final revisions."""
    work = work_dir or new_run_dir(spark, "stream_watermark")
    live = WatermarkBars(spark, os.path.join(work, "bars"), with_log=False)
    query = agg.start_bar_sink(_records(spark, data_dir), live, os.path.join(work, "checkpoint"), trigger=None)
    agg.run_until_caught_up(query)
    return live.current()


def stream_updates(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every bar revision the live aggregator emits, with the micro-batch that emitted it."""
    work = work_dir or new_run_dir(spark, "stream_updates")
    query, log = run_exact_aggregator(spark, _records(spark, data_dir), work, time="record")
    agg.run_until_caught_up(query)
    return log.changes()


def stream_update_log(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The update-log lines the live aggregator writes, one per bar revision."""
    work = work_dir or new_run_dir(spark, "stream_update_log")
    query, log = run_exact_aggregator(spark, _records(spark, data_dir), work, time="record")
    agg.run_until_caught_up(query)
    return log.log_lines().select(F.col("value").alias("line"), "batch_id")
