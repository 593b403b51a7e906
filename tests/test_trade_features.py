"""Clean trades, block impact, regular bars and minute features against plain-Python versions."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import assert_same_rows
from tickfold.operators.block_impact import block_impact
from tickfold.operators.clean import clip_trades, lower_median
from tickfold.operators.features import regular_bars, trade_features
from tickfold.plans import trade_reports
from tickfold.schemas import TAGGED_BAR_SCHEMA, TRADE_SCHEMA

DAY, MINUTE = 86_400_000, 60_000
UTC = dt.timezone.utc
SIZES = {"5s": 5_000, "1m": MINUTE, "5m": 5 * MINUTE}
TABLES = {"5s": "trades_agg_5s", "1m": "trades_agg_1m", "5m": "trades_agg_5m"}


def moment(ms):
    return dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(milliseconds=ms)


def millis(t):
    return round(t.replace(tzinfo=UTC).timestamp() * 1000)


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def decoded(folder):
    """Decoded records with their record time and text, copies once."""
    records = {(r["partition"], r["offset"]): r for r in pq.read_table(os.path.join(folder, "trade_records.parquet")).to_pylist()}
    for r in records.values():
        reason, f = brute.decode(r["value"], millis(r["timestamp"]))
        if reason is None:
            yield r, f


def priced(price):
    return math.isfinite(price) and price > 0


def median(values):
    return sorted(values)[(len(values) - 1) // 2] if values else None


def trades_of(spark, rows):
    """Made-up trades (seconds, symbol, side, qty, price), numbered by offset."""
    start = dt.datetime(2024, 3, 1, 12)
    rows = [(0, k, start + dt.timedelta(seconds=s), symbol, side, qty, price, False) for k, (s, symbol, side, qty, price) in enumerate(rows)]
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def test_clipping(spark):
    huge = 2**63 - 1
    rows = [(0, "A", "buy", 5, 10.0), (1, "A", "buy", 9_000, 900.0), (2, "A", "buy", -3, 0.5), (3, "A", "buy", 5, math.nan), (4, "A", "buy", 6, 10.0)]
    rows += [(0, "B", "buy", 0, -1.0), (1, "B", None, -2, math.inf), (0, "C", "buy", huge, 1e308), (0, "D", "buy", 0, 0.0)]
    got = [(r.price, r.qty, r.corrected) for r in clip_trades(trades_of(spark, rows)).orderBy("offset").collect()]
    a = [(10.0, 5, False), (100.0, 5_000, True), (1.0, 0, True), (10.0, 5, True), (10.0, 6, False)]
    assert got == a + [(0.0, 0, True), (0.0, 0, True), (1e308, huge, False), (0.0, 0, False)]
    assert clip_trades(trades_of(spark, [])).count() == 0


def test_lower_median(spark):
    rows = [("even", v) for v in (4, 1, 3, 2)] + [("odd", v) for v in (9, 9, 1)] + [("one", 7)]
    got = lower_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()
    assert dict(map(tuple, got)) == {"even": 2, "odd": 9, "one": 7}


def impacts(trades):
    """(key, is_buy, qty, price, before, after, bps) by comparing each block with every trade of its symbol."""
    by_symbol = defaultdict(list)
    for t in trades:
        if priced(t[5]):
            by_symbol[t[2]].append(t)
    for own in by_symbol.values():
        for partition, offset, symbol, side, qty, price, ms in own:
            if qty < 20_000:
                continue
            before = min(((-t[6], t[5]) for t in own if ms - 5 * MINUTE <= t[6] < ms), default=(0, None))[1]
            after = min(((-t[6], t[5]) for t in own if ms < t[6] <= ms + 5 * MINUTE), default=(0, None))[1]
            bps = None if before is None or after is None else (after - before) / before * 10_000 * (1 if brute.is_buy(side) else -1)
            yield partition, offset, moment(ms), symbol, brute.is_buy(side), qty, price, before, after, bps


def test_block_impact(spark, folder):
    want = list(impacts((r["partition"], r["offset"], f["symbol"], f["side"], f["qty"], f["price"], f["ts_ms"]) for r, f in decoded(folder)))
    assert want
    assert_same_rows([tuple(r) for r in trade_reports.block_impact(spark, folder).collect()], want)


def test_block_impact_at_the_edges(spark):
    """Made-up trades exactly five minutes away, at equal times, and just out of reach."""
    rows = [(0, "A", "buy", 1, 10.0), (300, "A", "buy", 20_000, 50.0), (300, "A", "sell", 30_000, 60.0), (600, "A", "buy", 1, 12.0), (600, "A", "buy", 1, 11.0)]
    rows += [(0, "B", "buy", 1, 10.0), (301, "B", "buy", 20_000, 50.0), (602, "B", "buy", 1, 12.0), (302, "a", "buy", 20_000, 9.0)]
    got = {r.offset: (r.price_before, r.price_after, r.impact_bps) for r in block_impact(trades_of(spark, rows)).collect()}
    assert got == {1: (10.0, 11.0, pytest.approx(1000)), 2: (10.0, 11.0, pytest.approx(-1000)), 6: (None, None, None), 8: (None, None, None)}


def test_regular_bars(spark, folder):
    want = []
    for label, table in TABLES.items():
        days = defaultdict(dict)
        for b in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist():
            days[millis(b["window_start"]) // DAY, b["symbol"]][millis(b["window_start"])] = b
        for (_, symbol), own in days.items():
            known = None
            for at in range(min(own), max(own) + 1, SIZES[label]):
                b = own.get(at)
                if b is None:
                    want.append((label, moment(at), symbol, 0, 0, 0, 0, known, 0, 0.0, True))
                    continue
                known = b["vwap"] if b["vwap"] is not None and b["vwap"] > 0 else known
                want.append((label, moment(at), symbol, *[b[c] for c in TAGGED_BAR_SCHEMA.names[3:]], False))
    assert_same_rows([tuple(r) for r in trade_reports.regular_bars(spark, folder).collect()], want)


def test_gaps_end_with_the_day(spark):
    at = lambda *t: dt.datetime(2024, 3, *t)
    bar = lambda t, vwap: ("5m", t, "A", 1, 1, 1, 0, vwap, 0, 1.0)
    rows = [bar(at(1, 23, 40), None), bar(at(1, 23, 50), Decimal(7)), bar(at(2, 0, 0), Decimal(0)), bar(at(2, 0, 10), Decimal(3))]
    got = regular_bars(spark.createDataFrame(rows, TAGGED_BAR_SCHEMA)).filter("filled").orderBy("window_start").collect()
    assert [(r.window_start, r.vwap, r.total_qty) for r in got] == [(at(1, 23, 45), None, 0), (at(2, 0, 5), None, 0)]


def features(trades):
    minutes, totals = defaultdict(list), defaultdict(int)
    for symbol, qty, ms in trades:
        if qty > 0:
            minutes[symbol, ms // MINUTE].append(qty)
            totals[ms // MINUTE] += qty
    for (symbol, m), own in minutes.items():
        largest = max(max(minutes.get((symbol, k), [0])) for k in range(m - 59, m + 1))
        yield moment(m * MINUTE), symbol, sum(own) / totals[m], largest


def test_trade_features(spark, folder):
    want = list(features((f["symbol"], f["qty"], f["ts_ms"]) for _, f in decoded(folder)))
    assert_same_rows([tuple(r) for r in trade_reports.trade_features(spark, folder).collect()], want)


def test_the_hour_passes_midnight(spark):
    """Made-up trades: the largest one is 59, then 60 minutes old, across a change of day."""
    rows = [(41_400, "A", "buy", 90, 1.0), (41_400 + 59 * 60, "A", "buy", 5, 1.0), (41_400 + 60 * 60, "A", "buy", 4, 1.0), (0, "B", "buy", 0, 1.0)]
    got = trade_features(trades_of(spark, rows)).orderBy("window_start").collect()
    assert [(r.symbol, r.participation_rate, r.max_qty_1h) for r in got] == [("A", 1.0, 90), ("A", 1.0, 90), ("A", 1.0, 5)]
