"""Bars against a brute-force fold, the fixture windows, and the roll-up law."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import assert_same_rows
from tickfold.operators.bars import build_bar_sets, build_bars
from tickfold.plans.topic_bars import bars_1m, bars_all, bars_record_time

T0 = dt.datetime(2024, 1, 1)
TRADE_DDL = "ts timestamp, symbol string, side string, qty bigint, price double"

# Window edges, side spellings, the block threshold and non-positive totals.
FIXTURE = [
    (0, "AAPL", "buy", 100, 200.0),
    (4999, "AAPL", "SELL", 300, 201.0),
    (5000, "AAPL", "BUY", 20000, 199.5),
    (59999, "AAPL", None, 19999, 200.5),
    (60000, "AAPL", "short", 500, 202.0),
    (61000, "MSFT", "buy", 0, 430.0),
    (299999, "MSFT", "buy", 105, 431.0),
    (300000, "MSFT", "sell", -50, 429.0),
]


def _trades(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(milliseconds=ms), s, side, q, p) for ms, s, side, q, p in rows], TRADE_DDL
    )


def test_fixture_one_minute(spark):
    got = {(r.window_start, r.symbol): r for r in build_bars(_trades(spark, FIXTURE), "1m").collect()}
    a = got[(T0, "AAPL")]
    assert (a.trade_count, a.total_qty, a.buy_qty, a.sell_qty, a.block_trades) == (4, 40399, 20100, 20299, 1)
    assert str(a.vwap) == "200.007414"
    assert a.imbalance == pytest.approx(-0.0049258645015965745, abs=1e-15)
    m = got[(T0 + dt.timedelta(minutes=5), "MSFT")]
    assert (m.total_qty, str(m.vwap), m.imbalance) == (-50, "0.000000", 0.0)
    assert got[(T0 + dt.timedelta(minutes=1), "MSFT")].total_qty == 0


def test_fixture_five_minutes_and_seconds(spark):
    rows = build_bar_sets(_trades(spark, FIXTURE)).collect()
    by = {(r.interval, r.window_start, r.symbol): r for r in rows}
    a5 = by[("5m", T0, "AAPL")]
    assert (a5.trade_count, a5.total_qty, str(a5.vwap)) == (5, 40899, "200.031773")
    assert a5.imbalance == pytest.approx(-0.017090882417663024, abs=1e-15)
    assert by[("5s", T0, "AAPL")].imbalance == -0.5
    assert by[("5s", T0 + dt.timedelta(seconds=5), "AAPL")].block_trades == 1
    assert len([r for r in rows if r.interval == "5s"]) == 7


def test_vwap_too_large_or_nan_is_null(spark):
    rows = [(0, "X", "buy", 10, 5e12), (0, "Y", "buy", 10, float("nan"))]
    got = {r.symbol: r.vwap for r in build_bars(_trades(spark, rows), "1m").collect()}
    assert got == {"X": None, "Y": None}


def test_extreme_products_do_not_fail(spark):
    # Quantities and prices far beyond real trades: the exact sum overflows and
    # the bar falls back to the double notional instead of failing the job.
    rows = [(0, "Z", "buy", 10**17, 9e17), (1, "Z", "buy", 10**17, 9e17)]
    (row,) = build_bars(_trades(spark, rows), "1m").collect()
    assert row.total_qty == 2 * 10**17 and row.vwap is None


@pytest.mark.parametrize("job", [bars_all, bars_record_time])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bars_match_brute_force(spark, data_root, folder, job):
    path = os.path.join(data_root, folder)
    seen, trades = set(), []
    for r in pq.read_table(os.path.join(path, "trade_records.parquet")).to_pylist():
        if (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        ms = int(r["timestamp"].timestamp() * 1000)
        reason, f = brute.decode(r["value"], ms)
        if reason is None:
            trades.append((f["ts_ms"] if job is bars_all else ms, f["symbol"], f["side"], f["qty"], f["price"]))
    got = job(spark, path).collect()
    for label, seconds in (("5s", 5), ("1m", 60), ("5m", 300)):
        expected = [
            (dt.datetime.fromtimestamp(k[0] / 1000, dt.timezone.utc), k[1], *v)
            for k, v in brute.bars(trades, seconds).items()
        ]
        mine = {(r.window_start, r.symbol): tuple(r)[3:] for r in got if r.interval == label}
        assert len(mine) == len(expected)
        for start, symbol, n, total, buy, sell, vwap, blocks, imb in expected:
            row = mine[(start.replace(tzinfo=None), symbol)]
            assert row[:4] == (n, total, buy, sell)
            assert row[5] == blocks and row[6] == pytest.approx(imb, abs=1e-12)
            # VWAP may differ by one unit in the sixth place (summation order).
            if vwap is None or row[4] is None:
                assert vwap is None and row[4] is None, (start, symbol)
            else:
                assert abs(float(row[4]) - float(vwap)) <= 1.000001e-6, (start, symbol, row[4], vwap)


def test_rolled_up_minutes_equal_direct_ones(spark, sf001):
    direct = [tuple(r) for r in bars_1m(spark, sf001).collect()]
    rolled = [tuple(r)[1:] for r in bars_all(spark, sf001).filter("interval = '1m'").collect()]
    assert_same_rows(direct, rolled)
