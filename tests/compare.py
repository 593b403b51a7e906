"""Row comparison helpers for tests: order-free, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

UTC = dt.timezone.utc


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{float(v):.9g}")) if abs(v) > 2**53 else ("num", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(got, expected):
    g, e = bag(got), bag(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}"
    )
