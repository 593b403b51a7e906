"""Scans, reports and audits of stored bars against plain-Python versions."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tickfold.operators.quality import audit_rules
from tickfold.plans import stored_bars

SECONDS = {"5s": 5, "1m": 60, "5m": 300}
EPOCH = dt.datetime(1970, 1, 1)
BARS = (
    "interval string, window_start timestamp, symbol string, trade_count long, total_qty long, buy_qty long,"
    " sell_qty long, vwap decimal(18,6), block_trades long, imbalance double"
)


def stored(folder, interval):
    rows = pq.read_table(os.path.join(folder, f"trades_agg_{interval}.parquet")).to_pylist()
    return [b | {"window_start": b["window_start"].replace(tzinfo=None)} for b in rows]


def micros(time):
    return (time - EPOCH) // dt.timedelta(microseconds=1)


def ratio(a, b):
    return a / b if b > 0 else 0.0


def color(x):
    if x > 0.05:
        return "buy"
    if x < -0.05:
        return "sell"
    return "mixed" if abs(x) > 0.01 else "neutral"


def broken_rules(bar, seconds):
    total, net = bar["total_qty"], bar["buy_qty"] - bar["sell_qty"]
    if total - bar["buy_qty"] != bar["sell_qty"]:
        yield "sell_mismatch"
    if bar["trade_count"] < bar["block_trades"]:
        yield "blocks_exceed"
    if bar["trade_count"] < 1:
        yield "nonpositive_count"
    if abs(bar["imbalance"]) > 1:
        yield "imbalance_range"
    if abs(bar["imbalance"] - ratio(net, total)) > (1e-9 if total > 0 else 0):
        yield "imbalance_formula"
    if bar["vwap"] is None:
        yield "vwap_null"
    elif bar["vwap"] != 0 and total <= 0:
        yield "vwap_nonzero_empty"
    if micros(bar["window_start"]) % (seconds * 1_000_000):
        yield "misaligned"
    if bar["symbol"] != bar["symbol"].upper():
        yield "not_upper"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("interval", SECONDS)
def test_scans_and_symbols(spark, folder, interval):
    bars = stored(folder, interval)
    assert_same_rows([tuple(r) for r in stored_bars.scan_bars(spark, folder, interval).collect()], [tuple(b.values()) for b in bars])
    got = [r.symbol for r in stored_bars.symbols(spark, folder, interval).collect()]
    assert got == sorted({b["symbol"] for b in bars})
    with pytest.raises(ValueError):
        stored_bars.scan_bars(spark, folder, interval + " ")


def test_activity_counts_both_ends_of_a_period(spark, folder):
    bars = stored(folder, "1m")
    times = sorted({b["window_start"] for b in bars})
    start, end = times[len(times) // 4], times[len(times) // 2]
    for low, high in [(None, None), (str(start), str(end))]:
        groups = defaultdict(list)
        for b in bars:
            if low is None or start <= b["window_start"] <= end:
                groups[b["symbol"]].append(b)
        expected = []
        for symbol, rows in groups.items():
            trades, total, buy, sell, blocks = (
                sum(b[c] for b in rows) for c in ("trade_count", "total_qty", "buy_qty", "sell_qty", "block_trades")
            )
            expected.append((symbol, len(rows), trades, total, buy, sell, blocks, ratio(buy - sell, total)))
        assert expected
        assert_same_rows([tuple(r) for r in stored_bars.symbol_activity(spark, folder, "1m", low, high).collect()], expected)


def test_flow_calls_are_counted(spark, folder):
    expected = Counter((i, color(b["imbalance"])) for i in SECONDS for b in stored(folder, i))
    got = stored_bars.color_distribution(spark, folder).collect()
    assert {(r.interval, r.flow_color): r.bars for r in got} == expected


def test_tables_are_compared_by_five_minutes(spark, folder):
    sums = defaultdict(lambda: [0] * 6)
    for k, interval in enumerate(SECONDS):
        for b in stored(folder, interval):
            start = EPOCH + dt.timedelta(seconds=micros(b["window_start"]) // 300_000_000 * 300)
            sums[start, b["symbol"]][k] += b["trade_count"]
            sums[start, b["symbol"]][3 + k] += b["total_qty"]
    expected = [(*key, *s, len(set(s[:3])) == len(set(s[3:])) == 1) for key, s in sums.items()]
    assert_same_rows([tuple(r) for r in stored_bars.reconcile_intervals(spark, folder).collect()], expected)


def test_audit_of_stored_bars(spark, folder):
    expected = [(i, b["window_start"], b["symbol"], rule) for i, s in SECONDS.items() for b in stored(folder, i) for rule in broken_rules(b, s)]
    assert_same_rows([tuple(r) for r in stored_bars.audit_bars(spark, folder).collect()], expected)


def test_every_rule_can_fail(spark):
    good = ("1m", dt.datetime(2026, 3, 2, 15, 0), "ABC", 4, 10, 7, 3, Decimal("2.5"), 1, 0.4)
    names = [column.split()[0] for column in BARS.split(", ")]
    broken = {
        "sound": ({}, set()),
        "sells": ({"total_qty": 11, "imbalance": 4 / 11}, {"sell_mismatch"}),
        "blocks": ({"block_trades": 5}, {"blocks_exceed"}),
        "count": ({"trade_count": 0, "block_trades": 0}, {"nonpositive_count"}),
        "range": ({"imbalance": -1.5}, {"imbalance_range", "imbalance_formula"}),
        "formula": ({"imbalance": 0.4001}, {"imbalance_formula"}),
        "no price": ({"vwap": None}, {"vwap_null"}),
        "empty": ({"total_qty": 0, "buy_qty": 0, "sell_qty": 0, "imbalance": 0.0}, {"vwap_nonzero_empty"}),
        "time": ({"window_start": dt.datetime(1969, 12, 31, 23, 59, 30)}, {"misaligned"}),
        "case": ({}, {"not_upper"}),
    }
    rows = []
    for name, (changes, _) in broken.items():
        symbol = name if name == "case" else name.upper()
        rows.append(tuple((dict(zip(names, good)) | changes | {"symbol": symbol}).values()))
    got = defaultdict(set)
    for r in audit_rules(spark.createDataFrame(rows, BARS)).collect():
        got[r.symbol.lower()].add(r.rule)
    assert got == {name: rules for name, (_, rules) in broken.items() if rules}
