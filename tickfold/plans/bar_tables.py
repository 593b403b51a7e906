"""Jobs that maintain the keyed bar tables: topic replay and history backfill.

Both build bars of all three sizes and upsert them into a ``BarStore``.  The
store is created from the stored bar tables of ``data_dir`` when it does not
exist yet; running a job again with the same input leaves the store unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators.bars import build_bar_sets
from tickfold.operators.lateness import flag_late, on_time_bar_sums
from tickfold.operators.trades import decoded_rows, trades_from_history
from tickfold.plans.topic_bars import topic_trades
from tickfold.schemas import TAGGED_BAR_COLUMNS, WIRE_TRADE_SCHEMA
from tickfold.session import new_run_dir, written_once
from tickfold.sinks.bar_store import BarStore
from tickfold.sinks.signal_log import SignalLog
from tickfold.sources.tables import read_all_bars, read_bars, read_table
from tickfold.sources.topic import read_records


def _upsert(spark: SparkSession, data_dir: str, bars: DataFrame, store_dir: str | None, name: str) -> DataFrame:
    store = BarStore(spark, store_dir or new_run_dir(spark, name))
    store.upsert(bars, base=read_all_bars(spark, data_dir))
    return store.read_all().select(*TAGGED_BAR_COLUMNS)


def upsert_bars(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the landed topic into the bar tables: build all sizes, merge by key."""
    return _upsert(spark, data_dir, build_bar_sets(topic_trades(spark, data_dir)), store_dir, "upsert_bars")


def replay_live_bars(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the topic in batch exactly as the live aggregator would store it.

    Record time, and a trade counts for a size only when that size's window was
    still open for its topic partition (per-record lateness); the bars are merged
    into the stored tables.  The result equals the tables the streaming
    aggregator leaves after reading the same topic, without running a stream:
    use it to rebuild or audit the live tables.
    """
    rows = written_once(decoded_rows(read_records(spark, data_dir), time="record"), "decoded")
    flagged = flag_late(rows)
    return _upsert(spark, data_dir, on_time_bar_sums(flagged), store_dir, "replay_live_bars")


def _history_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades_from_history(read_table(spark, data_dir, "trade_history", WIRE_TRADE_SCHEMA))


def backfill_bars(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build all sizes from typed historical trades and merge them into the bar tables."""
    return _upsert(spark, data_dir, build_bar_sets(_history_trades(spark, data_dir)), store_dir, "backfill_bars")


def refresh_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill the 1-minute bars from historical trades, and keep the flow-signal log true to them.

    The log starts with the signals of the stored bars.  Only bars that the backfill built
    can change a signal, so only their days are rewritten.
    """
    out = out_dir or new_run_dir(spark, "refresh_signals")
    log = SignalLog(spark, os.path.join(out, "signals_flow"))
    if not log.exists():
        log.refresh(read_bars(spark, data_dir, "1m"))
    built = written_once(build_bar_sets(_history_trades(spark, data_dir), ["1m"]), "backfilled-bars")
    BarStore(spark, os.path.join(out, "bars")).upsert(built, base=read_all_bars(spark, data_dir, ["1m"]))
    log.refresh(built)
    return log.read()
