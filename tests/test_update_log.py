"""Update-log lines and the late-trade report against plain-Python renderings."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests import brute
from tickfold.plans import topic_bars


def _decoded(path):
    seen, out = set(), []
    for r in pq.read_table(os.path.join(path, "trade_records.parquet")).to_pylist():
        if (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        reason, f = brute.decode(r["value"], int(r["timestamp"].timestamp() * 1000))
        if reason is None:
            out.append((r["partition"], r["offset"], f))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_lines(spark, data_root, folder, scratch_dir):
    path = os.path.join(data_root, folder)
    trades = [(f["ts_ms"], f["symbol"], f["side"], f["qty"], f["price"]) for _, _, f in _decoded(path)]
    expected = set()
    for label, seconds in (("5s", 5), ("1m", 60), ("5m", 300)):
        sums = {}
        for ts, sym, side, qty, price in trades:
            key = (ts - ts % (seconds * 1000), sym)
            a = sums.setdefault(key, [0, 0, 0, 0, 0])
            a[0] += 1
            a[1] += qty
            a[2] += qty if brute.is_buy(side) else 0
            a[3] += 1 if qty >= 20000 else 0
            a[4] += brute.Decimal(repr(price)) * qty
        for (start, sym), (n, total, buy, blocks, notional) in sums.items():
            sell = total - buy
            v = float(notional) / total if total > 0 else 0.0
            imb = (buy - sell) / total if total > 0 else 0.0
            expected.add(
                (label, f"UPSERT {sym} @ {start} -> trades={n} qty={total} buy={buy} sell={sell} "
                        f"vwap={brute.half_up(v, 4)} block={blocks} imb={brute.half_up(imb, 4)}")
            )
    got = {(r.interval, r.line) for r in topic_bars.update_log(spark, path, out_dir=scratch_dir).collect()}
    assert got == expected
    assert os.path.isdir(os.path.join(scratch_dir, "update_log"))
