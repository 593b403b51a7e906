"""Fixed schemas: nothing in tickfold infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# A landed topic record: Kafka's columns, as stored.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# A trade as it is written on the wire (and stored for backfill).
WIRE_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("tsEpochMillis", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("aggressor", T.BooleanType()),
    ]
)

# A decoded trade, identified by its topic position.
TRADE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("aggressor", T.BooleanType()),
    ]
)

VWAP_TYPE = T.DecimalType(18, 6)

# One bar: the keyed row of a bar table, key (window_start, symbol).
BAR_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_count", T.LongType()),
        T.StructField("total_qty", T.LongType()),
        T.StructField("buy_qty", T.LongType()),
        T.StructField("sell_qty", T.LongType()),
        T.StructField("vwap", VWAP_TYPE),
        T.StructField("block_trades", T.LongType()),
        T.StructField("imbalance", T.DoubleType()),
    ]
)
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]
BAR_KEY = ["window_start", "symbol"]
BAR_METRICS = [c for c in BAR_COLUMNS if c not in BAR_KEY]

# Bars of several sizes in one table carry the interval label first.
TAGGED_BAR_SCHEMA = T.StructType([T.StructField("interval", T.StringType())] + BAR_SCHEMA.fields)
TAGGED_BAR_COLUMNS = ["interval"] + BAR_COLUMNS

# Flat summary columns shared by the summary queries.
SUMMARY_FIELDS = [
    "flow_color",
    "evidence",
    "imbalance",
    "block_ratio",
    "vwap_slippage_bps",
    "confidence",
]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Archived trade: complete rows, decimal price, key (ts, symbol, side, qty, price).
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("price", T.DecimalType(18, 6)),
        T.StructField("aggressor", T.BooleanType()),
    ]
)
ARCHIVE_KEY = ["ts", "symbol", "side", "qty", "price"]

# Flow signal log row, key (ts, symbol, signal).
SIGNAL_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("details", T.StringType()),
    ]
)
