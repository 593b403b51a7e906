"""Trade archive and flow-signal log against plain-Python versions."""

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from tickfold.operators.archive import flow_signals
from tickfold.plans import bar_tables, stored_bars
from tickfold.schemas import ARCHIVE_SCHEMA
from tickfold.sinks.signal_log import SignalLog
from tickfold.sinks.trade_archive import TradeArchive


def _color(imb):
    if imb != imb:
        return "neutral"
    if imb > 0.05:
        return "buy"
    if imb < -0.05:
        return "sell"
    return "mixed" if abs(imb) > 0.01 else "neutral"


def test_archive_rewrites_only_touched_days(spark, scratch_dir):
    def trades(*rows):
        made = [(dt.datetime(2024, 1, day, 9), "QQ", "buy", qty, Decimal(2), aggressor) for day, qty, aggressor in rows]
        return spark.createDataFrame(made, ARCHIVE_SCHEMA)

    def files():
        return {d: sorted(os.listdir(os.path.join(scratch_dir, d))) for d in os.listdir(scratch_dir) if d[0] == "e"}

    archive = TradeArchive(spark, scratch_dir)
    archive.add(trades())
    assert archive.read().count() == 0
    archive.add(trades((1, 5, False), (2, 5, False)))
    before = files()
    archive.add(trades((2, 5, True), (2, 6, False), (3, 1, False)))
    after = files()
    assert [d for d in sorted(before) if before[d] == after[d]] == sorted(before)[:1]
    got = sorted((r.ts.day, r.qty, r.aggressor) for r in archive.read().collect())
    assert got == [(1, 5, False), (2, 5, True), (2, 6, False), (3, 1, False)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flow_signals(spark, data_root, folder, scratch_dir):
    path = os.path.join(data_root, folder)
    expected = {}
    for b in pq.read_table(os.path.join(path, "trades_agg_1m.parquet")).to_pylist():
        color = _color(b["imbalance"])
        if color == "neutral":
            continue
        ratio = b["block_trades"] / b["trade_count"] if b["trade_count"] > 0 else 0.0
        expected[(b["window_start"].timestamp(), b["symbol"])] = (color, b["imbalance"], ratio)
    got = {}
    for r in stored_bars.flow_signals(spark, path, out_dir=scratch_dir).collect():
        d = json.loads(r.details)
        assert d["vwap_slippage_bps"] == 0.0
        got[(r.ts.replace(tzinfo=dt.timezone.utc).timestamp(), r.symbol)] = (r.signal, d["imbalance"], d["block_ratio"])
    assert got == expected


def test_changed_and_neutral_bars_leave_no_stale_signal(spark, scratch_dir):
    def log(*bars):
        folder = os.path.join(scratch_dir, f"bars-{len(os.listdir(scratch_dir))}")
        rows = [(dt.datetime(2024, 1, 1, 9, minute), "AAPL", 10, 100, 50, 50, None, 1, imb) for minute, imb in bars]
        columns = "window_start timestamp, symbol string, trade_count bigint, total_qty bigint, buy_qty bigint, "
        columns += "sell_qty bigint, vwap decimal(18,6), block_trades bigint, imbalance double"
        spark.createDataFrame(rows, columns).write.parquet(os.path.join(folder, "trades_agg_1m.parquet"))
        signals = stored_bars.flow_signals(spark, folder, out_dir=os.path.join(scratch_dir, "log")).collect()
        return {r.ts.minute: r.signal for r in signals}

    assert log((0, 0.5), (1, 0.5), (2, 0.5)) == {0: "buy", 1: "buy", 2: "buy"}
    assert log((1, -0.5), (2, 0.0)) == {0: "buy", 1: "sell"}


def one_minute_bars(spark, *bars):
    """Made-up bars (day, imbalance) of one symbol."""
    rows = [(dt.datetime(2024, 1, day, 9), "AAPL", 10, 1, imb) for day, imb in bars]
    return spark.createDataFrame(rows, "window_start timestamp, symbol string, trade_count long, block_trades long, imbalance double")


def test_a_day_can_lose_all_signals(spark, scratch_dir):
    log = SignalLog(spark, scratch_dir)
    assert log.read().count() == 0
    log.refresh(one_minute_bars(spark, (1, 0.5), (2, 0.5), (3, 0.0)))
    untouched = sorted(os.listdir(os.path.join(scratch_dir, "epoch_day=19723")))
    for _ in range(2):
        log.refresh(one_minute_bars(spark, (2, 0.0), (3, -0.5)))
        assert {r.ts.day: r.signal for r in log.read().collect()} == {1: "buy", 3: "sell"}
    assert sorted(os.listdir(os.path.join(scratch_dir, "epoch_day=19723"))) == untouched


def test_a_refresh_that_dies_half_way_loses_nothing(spark, scratch_dir, monkeypatch):
    log = SignalLog(spark, scratch_dir)
    log.refresh(one_minute_bars(spark, (1, 0.5), (2, 0.5)))

    def die(self, run):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SignalLog, "_apply", die)
        log.refresh(one_minute_bars(spark, (2, -0.5)))
    assert {r.ts.day: r.signal for r in log.read().collect()} == {1: "buy", 2: "buy"}
    log.refresh(one_minute_bars(spark, (3, 0.5)))
    assert {r.ts.day: r.signal for r in log.read().collect()} == {1: "buy", 2: "sell", 3: "buy"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_signals_equal_those_of_the_merged_bars(spark, data_root, folder, scratch_dir):
    path = os.path.join(data_root, folder)
    details = lambda rows: {(r.ts, r.symbol): (r.signal, json.loads(r.details)) for r in rows}
    merged = bar_tables.backfill_bars(spark, path).filter("interval = '1m'")
    want = flow_signals(merged).collect()
    for _ in range(2):
        got = bar_tables.refresh_signals(spark, path, out_dir=scratch_dir).collect()
        assert len(got) == len(want) and details(got) == details(want)
