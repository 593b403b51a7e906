"""Answers to the logged summary requests against a plain-Python service model."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tests import brute
from tickfold.plans import requests

TABLES = {"5s": "trades_agg_5s", "1m": "trades_agg_1m", "5m": "trades_agg_5m"}


def _latest(path):
    out = {}
    for label, table in TABLES.items():
        for b in pq.read_table(os.path.join(path, f"{table}.parquet")).to_pylist():
            key = (label, b["symbol"])
            if key not in out or b["window_start"] > out[key]["window_start"]:
                out[key] = b
    return out


def _color(imb):
    if imb > 0.05:
        return "buy"
    if imb < -0.05:
        return "sell"
    return "mixed" if abs(imb) > 0.01 else "neutral"


def _expected(q, latest):
    symbol, interval, endpoint = q["symbol"], q["interval"], q["endpoint"]
    if symbol is None and endpoint == "summarize":
        symbol = "AAPL"
    elif symbol is not None:
        symbol = symbol.upper()
    if interval is None or (endpoint == "latest" and interval == ""):
        interval = "1m"
    if endpoint == "latest" and q["symbol"] is None:
        return (symbol, interval, None, "BadRequest")
    if interval not in TABLES:
        return (symbol, interval, None, "SchemaValidationError")
    bar = latest.get((interval, symbol))
    if bar is None:
        return (symbol, interval, ("neutral", ("no_recent_data",), 0.0, 0.0, 0.0, 0.3), None)
    imb = bar["imbalance"]
    ratio = bar["block_trades"] / bar["trade_count"] if bar["trade_count"] > 0 else 0.0
    text = (f"Latest {interval} for {symbol}: imbalance={brute.half_up(imb, 3)}, "
            f"block_ratio={brute.half_up(ratio, 3)} (trade_count={bar['trade_count']}).")
    conf = min(1.0, 0.5 + min(0.4, abs(imb)))
    return (symbol, interval, (_color(imb), (text,), imb, ratio, 0.0, conf), None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summarize_requests(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    latest = _latest(path)
    log = pq.read_table(os.path.join(path, "summary_requests.parquet")).to_pylist()
    got = {r.request_id: r for r in requests.summarize_requests(spark, path).collect()}
    assert len(got) == len(log)
    for q in log:
        r = got[q["request_id"]]
        symbol, interval, summary, error = _expected(q, latest)
        assert (r.symbol, r.interval, r.error) == (symbol, interval, error), q
        if summary is None:
            assert r.flow_color is None and r.evidence is None and r.confidence is None
        else:
            color, evidence, imb, ratio, slip, conf = summary
            assert (r.flow_color, tuple(r.evidence)) == (color, evidence), q
            assert (r.imbalance, r.block_ratio, r.vwap_slippage_bps) == (imb, ratio, slip)
            assert r.confidence == pytest.approx(conf, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_responses(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    latest = _latest(path)
    got = {r.request_id: r for r in requests.request_responses(spark, path).collect()}
    log = pq.read_table(os.path.join(path, "summary_requests.parquet")).to_pylist()
    assert len(got) == len(log)
    for q in log:
        r = got[q["request_id"]]
        symbol, interval, _, error = _expected(q, latest)
        assert r.error == error
        if error == "BadRequest":
            assert r.document is r.messages is r.raw is None
            continue
        # Labels in other case find their bar but are no valid answer.
        bar = latest.get((interval.lower(), symbol)) if interval.isascii() else None
        text, imb, ratio, conf = "no_recent_data", 0.0, 0.0, 0.3
        if bar:
            imb, conf = bar["imbalance"], min(1.0, 0.5 + min(0.4, abs(bar["imbalance"])))
            ratio = bar["block_trades"] / bar["trade_count"] if bar["trade_count"] > 0 else 0.0
            text = (f"Latest {interval} for {symbol}: imbalance={brute.half_up(imb, 3)}, "
                    f"block_ratio={brute.half_up(ratio, 3)} (trade_count={bar['trade_count']}).")
        want = {"symbol": symbol, "interval": interval, "flow_color": _color(imb), "evidence": [text], "confidence": conf}
        want["metrics"] = {"imbalance": imb, "block_ratio": ratio, "vwap_slippage_bps": 0.0}
        assert json.loads(r.raw if error else r.document) == want, q
        assert (r.document is None, r.raw is None) == (error is not None, error is None)
        assert (r.messages is None) if error is None else "interval" in r.messages
