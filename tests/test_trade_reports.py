"""Reports over trades and stored bars against plain-Python versions."""

import datetime as dt
import math
import os
import statistics
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import assert_same_rows
from tickfold.operators.flow_research import backtest_flow_calls, unusual_flow
from tickfold.operators.reconcile import differing_bars
from tickfold.operators.sessions import session_report
from tickfold.operators.slippage import vwap_slippage
from tickfold.plans import trade_reports
from tickfold.schemas import TAGGED_BAR_SCHEMA

SIZES = {"5s": 5, "1m": 60, "5m": 300}
TABLES = {"5s": "trades_agg_5s", "1m": "trades_agg_1m", "5m": "trades_agg_5m"}
UTC = dt.timezone.utc
moment = lambda ms: dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(milliseconds=ms)


def topic_rows(folder):
    records = {}
    for r in pq.read_table(os.path.join(folder, "trade_records.parquet")).to_pylist():
        records[r["partition"], r["offset"]] = r
    for r in records.values():
        reason, f = brute.decode(r["value"], round(r["timestamp"].replace(tzinfo=UTC).timestamp() * 1000))
        if reason is None:
            yield f["ts_ms"], f["symbol"], f["side"], f["qty"], f["price"]


def all_rows(folder):
    yield from topic_rows(folder)
    for h in pq.read_table(os.path.join(folder, "trade_history.parquet")).to_pylist():
        if h["symbol"] is not None and h["tsEpochMillis"] is not None:
            yield h["tsEpochMillis"], h["symbol"], h["side"], h["qty"] or 0, 0.0 if h["price"] is None else h["price"]


def stored_bars(folder):
    return {label: pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist() for label, table in TABLES.items()}


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_session_report(spark, folder):
    trades = list(all_rows(folder))
    prices = defaultdict(list)
    for ms, symbol, _, _, price in trades:
        if math.isfinite(price) and price > 0:
            prices[ms // 86_400_000, symbol].append((ms, price))
    want = []
    for (start, symbol), (n, total, buy, sell, vwap, blocks, imb) in brute.bars(trades, 86_400).items():
        own = prices[start // 86_400_000, symbol]
        first, last = min(own, default=None), min(own, key=lambda p: (-p[0], p[1]), default=None)
        values = [p for _, p in own]
        ohlc = (first[1], max(values), min(values), last[1]) if own else (None,) * 4
        want.append((moment(start).date(), symbol, *ohlc, n, total, buy, sell, vwap, blocks, imb))
    got = [tuple(r) for r in trade_reports.session_report(spark, folder).collect()]
    key = lambda r: (r[0], r[1])
    for a, b in zip(sorted(got, key=key), sorted(want, key=key), strict=True):
        assert a[:10] == b[:10] and a[11] == b[11] and a[12] == pytest.approx(b[12])
        assert (a[10] is None) == (b[10] is None) and (b[10] is None or abs(a[10] - b[10]) <= max(Decimal("1e-6"), abs(b[10]) * Decimal("1e-12")))


def test_session_prices_at_equal_times(spark):
    """Made-up trades: ties at both ends, prices that do not count, and a day without any price."""
    day = dt.datetime(2024, 3, 1)
    at = lambda s: day + dt.timedelta(seconds=s)
    rows = [(at(5), "A", 9.0), (at(5), "A", 7.0), (at(1), "A", math.nan), (at(6), "A", 20.0), (at(9), "A", 8.0), (at(9), "A", 12.0)]
    rows += [(at(10), "A", math.inf), (at(11), "A", 0.0), (at(0), "B", -1.0), (at(86_400), "A", 3.0)]
    trades = spark.createDataFrame([(t, s, "buy", 1, p) for t, s, p in rows], "ts timestamp, symbol string, side string, qty long, price double")
    got = {(r.session_date.day, r.symbol): (r.open, r.high, r.low, r.close, r.trade_count, r.vwap) for r in session_report(trades).collect()}
    assert got == {
        (1, "A"): (7.0, 20.0, 7.0, 8.0, 8, None),
        (1, "B"): (None, None, None, None, 1, Decimal("-1")),
        (2, "A"): (3.0, 3.0, 3.0, 3.0, 1, Decimal("3")),
    }


def test_reconcile_trades(spark, folder):
    trades, want = list(all_rows(folder)), []
    for label, rows in stored_bars(folder).items():
        expected = brute.bars(trades, SIZES[label])
        stored = {(round(r["window_start"].replace(tzinfo=UTC).timestamp() * 1000), r["symbol"]): r for r in rows}
        for key in expected.keys() | stored.keys():
            e, s = expected.get(key), stored.get(key)
            if e and s:
                same = e[:4] + e[5:6] == (s["trade_count"], s["total_qty"], s["buy_qty"], s["sell_qty"], s["block_trades"])
                close = e[4] is s["vwap"] is None or (None not in (e[4], s["vwap"]) and abs(e[4] - s["vwap"]) <= Decimal("0.01"))
                if same and close:
                    continue
            status = "different" if e and s else "missing" if e else "unexpected"
            counts = e and e[0], s and s["trade_count"], e and e[1], s and s["total_qty"]
            want.append((label, moment(key[0]), key[1], status, *counts))
    assert {w[3] for w in want} == {"different", "missing", "unexpected"}
    assert_same_rows([tuple(r) for r in trade_reports.reconcile_trades(spark, folder).collect()], want)


def test_what_counts_as_a_difference(spark):
    start = dt.datetime(2024, 3, 1)
    bar = lambda symbol, n=2, vwap="5.00": ("1m", start, symbol, n, 10, 10, 0, None if vwap is None else Decimal(vwap), 0, 1.0)
    expected = [bar("SAME"), bar("NEAR"), bar("FAR"), bar("NULL", vwap=None), bar("NULLS", vwap=None), bar("COUNT"), bar("GONE")]
    stored = [bar("SAME"), bar("NEAR", vwap="5.01"), bar("FAR", vwap="5.010001"), bar("NULL"), bar("NULLS", vwap=None), bar("COUNT", 3), bar("NEW")]
    frames = [spark.createDataFrame(rows, TAGGED_BAR_SCHEMA) for rows in (expected, stored)]
    got = {r.symbol: (r.status, r.expected_trades, r.stored_trades) for r in differing_bars(*frames).collect()}
    assert got == {
        "FAR": ("different", 2, 2), "NULL": ("different", 2, 2), "COUNT": ("different", 2, 3),
        "GONE": ("missing", 2, None), "NEW": ("unexpected", None, 2),
    }


def test_vwap_slippage(spark, folder):
    sides = defaultdict(lambda: [[Decimal(0), 0], [Decimal(0), 0]])
    for ms, symbol, side, qty, price in topic_rows(folder):
        if qty > 0 and math.isfinite(price) and price > 0:
            for label, seconds in SIZES.items():
                own = sides[label, ms - ms % (seconds * 1000), symbol][brute.is_buy(side)]
                own[0] += Decimal(repr(price)) * qty
                own[1] += qty
    want = {}
    for key, (sold, bought) in sides.items():
        average = (sold[0] + bought[0]) / (sold[1] + bought[1])
        buy = (bought[0] / bought[1] - average) / average * 10_000 if bought[1] else None
        sell = (average - sold[0] / sold[1]) / average * 10_000 if sold[1] else None
        want[key] = (buy, sell)
    got = trade_reports.vwap_slippage(spark, folder).collect()
    assert len(got) == len(want) and {None} < {r.buy_slippage_bps for r in got}
    for r in got:
        pair = want[r.interval, round(r.window_start.replace(tzinfo=UTC).timestamp() * 1000), r.symbol]
        for a, b in zip((r.buy_slippage_bps, r.sell_slippage_bps), pair):
            assert (a is None) == (b is None) and (a is None or abs(a - float(b)) <= 1.01e-4)


def test_slippage_of_one_and_two_sides(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [("A", "buy", 10, 102.0), ("A", "sell", 10, 98.0), ("B", "BUY", 3, 0.1), ("B", "buy", 7, 0.3), ("C", None, 5, 1e13), ("D", "buy", 0, 5.0)]
    trades = spark.createDataFrame([(start, *r) for r in rows], "ts timestamp, symbol string, side string, qty long, price double")
    got = {r.symbol: (r.buy_slippage_bps, r.sell_slippage_bps) for r in vwap_slippage(trades).filter("interval = '5m'").collect()}
    assert got == {"A": (200.0, 200.0), "B": (0.0, None), "C": (None, 0.0)}


def test_unusual_flow(spark, folder):
    want = {}
    for label, rows in stored_bars(folder).items():
        own = defaultdict(list)
        for r in rows:
            own[r["symbol"]].append((r["window_start"], r["imbalance"], r["block_trades"], r["trade_count"]))
        for symbol, bars in own.items():
            *history, (start, imb, blocks, n) = sorted(bars)
            past = [x for _, x, _, _ in history if math.isfinite(x)]
            z = (imb - statistics.mean(past)) / statistics.stdev(past) if len(past) > 1 and len(set(past)) > 1 and math.isfinite(imb) else None
            want[label, symbol] = (start.replace(tzinfo=None), imb, blocks / n if n > 0 else 0.0, len(past), z)
    got = trade_reports.unusual_flow(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        start, imb, ratio, n, z = want[r.interval, r.symbol]
        assert (r.window_start, r.imbalance, r.block_ratio, r.history_bars) == (start, imb, ratio, n)
        assert r.z_imbalance == (None if z is None else pytest.approx(z, rel=1e-6, abs=1e-9)) and 0 <= r.confidence <= 1


def tagged(spark, rows):
    """Made-up 1-minute bars (symbol, minute, imbalance, vwap, blocks of 10 trades)."""
    start = dt.datetime(2024, 3, 1, 23, 0)
    return spark.createDataFrame(
        [("1m", start + dt.timedelta(minutes=m), s, 10, 10, 5, 5, None if v is None else Decimal(v), b, i) for s, m, i, v, b in rows],
        TAGGED_BAR_SCHEMA,
    )


def test_odd_histories_and_confidence(spark):
    nan = math.nan
    rows = [("ONE", 0, 0.5, "1", 0), ("EQUAL", 0, 0.1, "1", 0), ("EQUAL", 1, 0.1, "1", 0), ("EQUAL", 2, 0.9, "1", 0)]
    rows += [("NAN", 0, 0.1, "1", 0), ("NAN", 1, 0.2, "1", 0), ("NAN", 2, nan, "1", 5)]
    for k, latest in enumerate((0.2, 0.4, -0.9)):
        for blocks in (0, 4, 10):
            rows += [(f"Z{k}-{blocks:02}", m, i, "1", blocks) for m, i in enumerate((0.1, nan, -0.1, latest))]
    got = {r.symbol: r for r in unusual_flow(tagged(spark, rows)).collect()}
    assert [got[s].z_imbalance for s in ("ONE", "EQUAL", "NAN")] == [None] * 3 and got["NAN"].history_bars == 2
    by_z = [[got[f"Z{k}-{b:02}"].confidence for k in range(3)] for b in (0, 4)]
    assert all(a < b < c for a, b, c in by_z) and all(a < b for a, b in zip(*by_z))
    assert got["ONE"].confidence == 0 and got["Z0-10"].confidence == 1


def test_backtest_flow_calls(spark, folder):
    color = lambda i: "buy" if i > 0.05 else "sell" if i < -0.05 else "mixed" if abs(i) > 0.01 else "neutral"
    moves = defaultdict(list)
    for label, rows in stored_bars(folder).items():
        days = defaultdict(list)
        for r in rows:
            days[r["symbol"], r["window_start"].date()].append(r)
        for own in days.values():
            own.sort(key=lambda r: r["window_start"])
            for a, b in zip(own, own[1:]):
                if a["vwap"] and b["vwap"] and min(a["vwap"], b["vwap"]) > 0:
                    moves[label, color(a["imbalance"])].append((b["vwap"] - a["vwap"]) / a["vwap"] * 10_000)
    want = {k: (len(m), sum(x > 0 for x in m), sum(x < 0 for x in m), float(sum(m) / len(m))) for k, m in moves.items()}
    got = {(r.interval, r.flow_color): tuple(r)[2:] for r in trade_reports.backtest_flow_calls(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_pairs_of_bars(spark):
    """A gap still makes a pair; a missing price, or midnight, does not."""
    rows = [("A", 0, 0.5, "100", 0), ("A", 40, 0.5, "101", 0), ("A", 41, 0.5, None, 0), ("A", 42, 0.5, "50", 0), ("A", 70, 0.5, "60", 0)]
    assert [tuple(r) for r in backtest_flow_calls(tagged(spark, rows)).collect()] == [("1m", "buy", 1, 1, 0, 100.0)]
