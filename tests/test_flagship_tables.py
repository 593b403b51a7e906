"""The flagship summary and the bar-table merges against plain-Python versions."""

import datetime as dt
import math
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.test_requests import TABLES, _color
from tickfold.plans import bar_tables, topic_bars

UTC = dt.timezone.utc


def _topic_trades(path):
    seen, out = set(), []
    for r in pq.read_table(os.path.join(path, "trade_records.parquet")).to_pylist():
        if (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        reason, f = brute.decode(r["value"], int(r["timestamp"].timestamp() * 1000))
        if reason is None:
            out.append((f["ts_ms"], f["symbol"], f["side"], f["qty"], f["price"]))
    return out


def _ms(t):
    return int(t.replace(tzinfo=UTC).timestamp() * 1000) if t.tzinfo is None else int(t.timestamp() * 1000)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trade_flow_summary(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    bars = brute.bars(_topic_trades(path), 60)
    latest = {}
    for (start, sym), bar in bars.items():
        if sym not in latest or start > latest[sym][0]:
            latest[sym] = (start, bar)
    got = {r.symbol: r for r in topic_bars.trade_flow_summary(spark, path).collect()}
    assert set(got) == set(latest)
    for sym, (start, (n, total, buy, sell, vwap, blocks, imb)) in latest.items():
        r = got[sym]
        ratio = blocks / n
        assert _ms(r.window_start) == start
        assert (r.flow_color, r.block_ratio, r.vwap_slippage_bps) == (_color(imb), ratio, 0.0)
        assert r.imbalance == pytest.approx(imb, abs=1e-12)
        assert r.evidence == [
            f"Latest 1m for {sym}: imbalance={brute.half_up(imb, 3)}, "
            f"block_ratio={brute.half_up(ratio, 3)} (trade_count={n})."
        ]


def _stored(path):
    out = {}
    for label, table in TABLES.items():
        for b in pq.read_table(os.path.join(path, f"{table}.parquet")).to_pylist():
            out[(label, _ms(b["window_start"]), b["symbol"])] = (
                b["trade_count"], b["total_qty"], b["buy_qty"], b["sell_qty"], b["vwap"], b["block_trades"], b["imbalance"]
            )
    return out


def _check_merge(got_rows, expected):
    got = {(r.interval, _ms(r.window_start), r.symbol): tuple(r)[3:] for r in got_rows}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert g[:4] == e[:4] and g[5] == e[5], key
        assert (g[4] is None) == (e[4] is None), key
        if e[4] is not None:
            assert abs(Decimal(g[4]) - Decimal(e[4])) <= Decimal("0.000001"), key
        assert g[6] == pytest.approx(e[6], abs=1e-12), key


@pytest.mark.parametrize("folder", ["odd"])
def test_upsert_bars(spark, data_root, folder, scratch_dir):
    path = os.path.join(data_root, folder)
    expected = _stored(path)
    trades = _topic_trades(path)
    for label, seconds in (("5s", 5), ("1m", 60), ("5m", 300)):
        for (start, sym), bar in brute.bars(trades, seconds).items():
            expected[(label, start, sym)] = bar
    _check_merge(bar_tables.upsert_bars(spark, path, os.path.join(scratch_dir, "store")).collect(), expected)


@pytest.mark.parametrize("folder", ["odd"])
def test_backfill_bars(spark, data_root, folder, scratch_dir):
    path = os.path.join(data_root, folder)
    expected = _stored(path)
    trades = [
        (h["tsEpochMillis"], h["symbol"], h["side"], h["qty"] or 0, 0.0 if h["price"] is None else h["price"])
        for h in pq.read_table(os.path.join(path, "trade_history.parquet")).to_pylist()
        if h["symbol"] is not None and h["tsEpochMillis"] is not None
    ]
    for label, seconds in (("5s", 5), ("1m", 60), ("5m", 300)):
        for (start, sym), bar in brute.bars(trades, seconds).items():
            expected[(label, start, sym)] = bar
    assert any(math.isnan(t[4]) for t in trades)
    _check_merge(bar_tables.backfill_bars(spark, path, os.path.join(scratch_dir, "store")).collect(), expected)
