"""Fixed parameters of the trade-flow model.

The defaults are the standard values of the bar aggregator and the summary
service; every job takes them as arguments so a deployment can change them.
"""

from __future__ import annotations

# Bar interval labels and their window sizes in seconds (tumbling, epoch-aligned).
INTERVAL_SECONDS: dict[str, int] = {"5s": 5, "1m": 60, "5m": 300}

# Interval label -> name of the keyed bar table that holds that interval.
BAR_TABLES: dict[str, str] = {
    "5s": "trades_agg_5s",
    "1m": "trades_agg_1m",
    "5m": "trades_agg_5m",
}

# A trade of at least this many shares is a block trade.
BLOCK_QTY = 20000

# Flow-call thresholds on imbalance: buy above +0.05, sell below -0.05,
# mixed when |imbalance| is above 0.01, otherwise neutral.
BUY_SELL_THRESHOLD = 0.05
MIXED_THRESHOLD = 0.01

# Confidence = min(1, 0.5 + min(0.4, |imbalance|)); 0.3 when there is no bar.
CONFIDENCE_BASE = 0.5
CONFIDENCE_SPAN = 0.4
NO_DATA_CONFIDENCE = 0.3
NO_DATA_EVIDENCE = "no_recent_data"

# Request defaults of the summary endpoints.
DEFAULT_INTERVAL = "1m"
DEFAULT_SYMBOL = "AAPL"

# Error labels of the summary service.
BAD_REQUEST = "BadRequest"
SCHEMA_ERROR = "SchemaValidationError"

# Largest VWAP magnitude that fits the stored decimal(18,6) column.
VWAP_LIMIT = 1e12

# The six fields of a wire trade, in wire order.
TRADE_FIELDS = ("tsEpochMillis", "symbol", "side", "qty", "price", "aggressor")

# Flow colours, in the summary contract's order.
FLOW_COLORS = ("buy", "sell", "mixed", "neutral")


def interval_seconds(label: str) -> int:
    """Window size of an allow-listed interval label; anything else is refused."""
    if not isinstance(label, str) or label not in INTERVAL_SECONDS:
        raise ValueError(
            f"unknown interval {label!r}; expected one of {sorted(INTERVAL_SECONDS)}"
        )
    return INTERVAL_SECONDS[label]


def bar_table(label: str) -> str:
    """Bar table name for an allow-listed interval label (never built from text)."""
    interval_seconds(label)
    return BAR_TABLES[label]


def check_labels(labels) -> tuple[str, ...]:
    """Validate a sequence of interval labels and return it as a tuple."""
    out = tuple(labels)
    for label in out:
        interval_seconds(label)
    return out
