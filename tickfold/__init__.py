"""tickfold: per-symbol trade-flow bars on Spark.

Trades arrive as JSON records on a topic.  tickfold decodes them, folds them into
5-second, 1-minute and 5-minute bars per symbol (trade count, buy and sell volume,
VWAP, block trades, order-flow imbalance), keeps keyed bar tables current with
idempotent upserts, and answers time-series, latest-bar and buy/sell summary
queries.  Every job is a plain DataFrame transformation, so the same code serves
batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
