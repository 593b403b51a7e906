"""Plain-Python models of tickfold's rules, used as brute-force checks.

They run on the driver over small inputs only; the library itself never does.
"""

from __future__ import annotations

import json
import math
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ("tsEpochMillis", "symbol", "side", "qty", "price", "aggressor")


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=list, parse_constant=_reject_constant)


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _to_long(x):
    if _is_number(x):
        if isinstance(x, float) and not math.isfinite(x):
            return None
        v = int(Decimal(repr(x)).to_integral_value(ROUND_DOWN)) if isinstance(x, float) else x
    elif isinstance(x, str):
        try:
            d = Decimal(x.strip())
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
        v = int(d.to_integral_value(ROUND_DOWN))
    else:
        return None
    return v if -(2**63) <= v < 2**63 else None


def _to_double(x):
    if _is_number(x):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.strip())
        except ValueError:
            return None
    return None


def decode(value, record_ms):
    """Return (reason, fields) for one topic value; reason is None when it decodes."""
    if value is None:
        return "null_value", None
    text = value.lstrip(" \t\r\n")
    if not text.startswith("{"):
        return "not_json", None
    try:
        pairs, _ = _DECODER.raw_decode(text)
    except (ValueError, RecursionError):
        return "not_json", None
    if any(k not in FIELDS for k, _ in pairs):
        return "unknown_field", None
    d = dict(pairs)
    bad = False
    for name in ("tsEpochMillis", "qty"):
        if d.get(name) is not None and _to_long(d[name]) is None:
            bad = True
    if d.get("tsEpochMillis") is not None and _to_long(d["tsEpochMillis"]) is not None:
        if abs(_to_long(d["tsEpochMillis"])) > (2**63 - 1) // 1000:
            bad = True
    if d.get("price") is not None and _to_double(d["price"]) is None:
        bad = True
    ag = d.get("aggressor")
    if ag is not None and not isinstance(ag, bool) and not _is_number(ag) and not (
        isinstance(ag, str) and ag.lower() in ("true", "false")
    ):
        bad = True
    sym = d.get("symbol")
    if sym is not None and (isinstance(sym, (bool, list, dict))):
        bad = True
    side = d.get("side")
    if side is not None and isinstance(side, (list, dict)):
        bad = True
    if bad:
        return "bad_type", None
    if sym is None:
        return "no_symbol", None
    ts = _to_long(d["tsEpochMillis"]) if d.get("tsEpochMillis") is not None else record_ms
    return None, {
        "ts_ms": ts,
        "payload_time": d.get("tsEpochMillis") is not None,
        "symbol": sym if isinstance(sym, str) else str(sym),
        "side": None if side is None else (side if isinstance(side, str) else json.dumps(side)),
        "qty": 0 if d.get("qty") is None else _to_long(d["qty"]),
        "price": 0.0 if d.get("price") is None else _to_double(d["price"]),
        "aggressor": False if ag is None else (ag if isinstance(ag, bool) else (ag != 0 if _is_number(ag) else ag.lower() == "true")),
    }


def half_up(x: float, places: int) -> str:
    """Fixed-point text rounded half up from the shortest decimal form of x."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    q = Decimal(repr(abs(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return ("-" if x < 0 or (x == 0 and math.copysign(1, x) < 0) else "") + format(q, "f")


def is_buy(side):
    return side is not None and side.lower() == "buy" and side.isascii()


def bars(trades, seconds):
    """trades: iterable of (ts_ms, symbol, side, qty, price) -> dict key -> bar tuple."""
    acc = {}
    for ts_ms, symbol, side, qty, price in trades:
        start = ts_ms - ts_ms % (seconds * 1000)
        a = acc.setdefault((start, symbol), [0, 0, 0, 0, Decimal(0)])
        a[0] += 1
        a[1] += qty
        a[2] += qty if is_buy(side) else 0
        a[3] += 1 if qty >= 20000 else 0
        # Exact notional: VWAP must not depend on summation order.
        a[4] += Decimal(repr(price)) * qty if math.isfinite(price) else Decimal("NaN")
    out = {}
    for key, (n, total, buy, blocks, notional) in acc.items():
        sell = total - buy
        vwap = notional / total if total > 0 else Decimal(0)
        if vwap.is_finite() and abs(vwap) < Decimal(10) ** 12:
            vwap = vwap.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        else:
            vwap = None
        imb = (buy - sell) / total if total > 0 else 0.0
        out[key] = (n, total, buy, sell, vwap, blocks, imb)
    return out


_COLORS = ("buy", "sell", "mixed", "neutral")


def summary_valid(body) -> bool:
    """The summary contract, checked on JSON text."""
    if body is None:
        return False
    try:
        pairs_doc = json.JSONDecoder(parse_constant=_reject_constant).decode(body.strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return False
    if body.strip(" \t\r\n") != body.strip():
        return False
    d = pairs_doc
    if not isinstance(d, dict):
        return False

    def num(x):
        return _is_number(x)

    if not all(k in d for k in ("symbol", "flow_color", "metrics", "confidence")):
        return False
    if not isinstance(d["symbol"], str):
        return False
    if "interval" in d and d["interval"] not in ("5s", "1m", "5m"):
        return False
    if not isinstance(d["flow_color"], str) or d["flow_color"] not in _COLORS:
        return False
    if "evidence" in d and not (isinstance(d["evidence"], list) and all(isinstance(x, str) for x in d["evidence"])):
        return False
    m = d["metrics"]
    if not isinstance(m, dict) or "imbalance" not in m or not num(m["imbalance"]):
        return False
    for k in ("block_ratio", "vwap_slippage_bps"):
        if k in m and not num(m[k]):
            return False
    c = d["confidence"]
    return num(c) and 0 <= c <= 1
