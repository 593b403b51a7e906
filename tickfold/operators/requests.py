"""Summary requests: normalisation and answers, as the summary endpoints give them.

``latest`` (GET) requires a symbol; ``summarize`` (POST) defaults it to AAPL.
Both default the interval to 1m (``latest`` also when it is empty).  Symbols are
upper-cased by Unicode rules but never trimmed, so a padded symbol finds no bar.
Only the labels 5s, 1m and 5m are answerable; the label is looked up in an
allow-list, never turned into a table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.config import BAD_REQUEST, DEFAULT_INTERVAL, DEFAULT_SYMBOL, INTERVAL_SECONDS, SCHEMA_ERROR
from tickfold.operators.summary import summary_columns, summary_struct
from tickfold.operators.validation import error_envelope, violations
from tickfold.schemas import SUMMARY_FIELDS


def normalize_requests(requests: DataFrame) -> DataFrame:
    """request_id, endpoint, normalised symbol and interval, and an ``error`` label."""
    endpoint = F.col("endpoint")
    raw_symbol = F.col("symbol")
    raw_interval = F.col("interval")
    symbol = F.when(
        raw_symbol.isNull() & (endpoint == F.lit("summarize")), F.lit(DEFAULT_SYMBOL)
    ).otherwise(F.upper(raw_symbol))
    interval = F.when(
        raw_interval.isNull() | ((endpoint == F.lit("latest")) & (raw_interval == F.lit(""))),
        F.lit(DEFAULT_INTERVAL),
    ).otherwise(raw_interval)
    error = F.when(
        (endpoint == F.lit("latest")) & raw_symbol.isNull(), F.lit(BAD_REQUEST)
    ).when(~F.coalesce(interval.isin(*INTERVAL_SECONDS), F.lit(False)), F.lit(SCHEMA_ERROR))
    return requests.select(
        "request_id",
        "endpoint",
        symbol.alias("symbol"),
        interval.alias("interval"),
        error.alias("error"),
    )


def answer_requests(normalized: DataFrame, latest: DataFrame) -> DataFrame:
    """Summaries for normalised requests, checked against the summary contract.

    ``latest`` holds one bar per (interval, symbol).  It has one row per symbol
    and interval, so it is small next to the requests and the join is planned by
    AQE from its measured size (broadcast when it is small, shuffled otherwise).

    A request without a symbol gets no summary.  Any other is summarised and the summary
    is checked; one that fails is replaced by a SchemaValidationError.  An interval is
    looked up ignoring ASCII case but keeps its spelling, so ``1M`` finds a bar and then
    fails the check, and an unknown interval fails with a no-data summary.

    Adds ``document``, the summary as JSON, or in its place ``messages``, the failed summary
    as ``raw``, and an ``envelope`` that holds both.
    """
    bars = latest.select(
        F.col("interval").alias("_size"),
        F.col("symbol").alias("_symbol"),
        F.col("window_start").alias("_window_start"),
        F.col("imbalance").alias("_imbalance"),
        F.col("block_trades").alias("_block_trades"),
        F.col("trade_count").alias("_trade_count"),
    )
    same_bar = (F.lower(F.col("interval")) == F.col("_size")) & (F.col("symbol") == F.col("_symbol"))
    joined = normalized.join(bars, same_bar, "left")
    cols = summary_columns(
        F.col("interval"),
        F.col("symbol"),
        F.col("_window_start").isNotNull(),
        F.col("_imbalance"),
        F.col("_block_trades"),
        F.col("_trade_count"),
    )
    summarized = joined.select(
        "request_id", "symbol", "interval", "error", *[cols[n].alias(n) for n in SUMMARY_FIELDS]
    )
    doc = F.to_json(summary_struct(), {"ignoreNullFields": "true"})
    checked = summarized.select("*", doc.alias("_doc"), violations(F.try_parse_json(doc)).alias("_violations"))
    refused = F.coalesce(F.col("error") == BAD_REQUEST, F.lit(False))
    failed = ~refused & (F.size("_violations") > 0)
    final_error = F.when(refused, F.lit(BAD_REQUEST)).when(failed, F.lit(SCHEMA_ERROR))
    ok = ~refused & ~failed
    messages = F.when(refused, F.lit("symbol is required")).when(failed, F.array_join("_violations", "; "))
    raw = F.when(failed, F.col("_doc"))
    return checked.select(
        "request_id",
        "symbol",
        "interval",
        *[F.when(ok, F.col(n)).alias(n) for n in SUMMARY_FIELDS],
        final_error.alias("error"),
        F.when(ok, F.col("_doc")).alias("document"),
        messages.alias("messages"),
        raw.alias("raw"),
        F.when(~ok, error_envelope(final_error, messages, raw)).alias("envelope"),
    )
