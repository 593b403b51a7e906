"""Jobs over the summary service's request log and received documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.config import BAD_REQUEST
from tickfold.operators import latest as lt
from tickfold.operators.requests import answer_requests, normalize_requests as normalize
from tickfold.operators.validation import validate_documents
from tickfold.schemas import DOCUMENT_SCHEMA, REQUEST_SCHEMA, SUMMARY_FIELDS
from tickfold.session import new_run_dir, written_once
from tickfold.sources.tables import read_all_bars, read_table


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests with the endpoints' defaults applied and unanswerable ones flagged."""
    return normalize(read_table(spark, data_dir, "summary_requests", REQUEST_SCHEMA))


def _log_failures(checked: DataFrame, key: str, out_dir: str) -> None:
    """Write the error, its messages and the error envelope of every failure."""
    failures = checked.filter("error is not null").select(key, "error", "messages", "envelope")
    failures.write.mode("overwrite").parquet(os.path.join(out_dir, "failures"))


def _answers(spark: SparkSession, data_dir: str, out_dir: str | None, name: str) -> DataFrame:
    """Every answer, worked out once; failures are written to ``out_dir`` as well."""
    latest = lt.latest_bars(read_all_bars(spark, data_dir))
    answers = written_once(answer_requests(normalize_requests(spark, data_dir), latest), name)
    _log_failures(answers, "request_id", out_dir or new_run_dir(spark, name))
    return answers


def summarize_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every logged request as the service would, checked against the contract.

    The error envelopes of failed requests go to the ``failures`` table in ``out_dir``.
    """
    answers = _answers(spark, data_dir, out_dir, "summarize_requests")
    return answers.select("request_id", "symbol", "interval", *SUMMARY_FIELDS, "error")


def request_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the service sends for every logged request: the summary document, or an error.

    An error comes with readable messages and the summary that failed the contract.  A
    request without a symbol has neither, as none was made.
    """
    answers = _answers(spark, data_dir, out_dir, "request_responses")
    made = F.when(F.col("error") != BAD_REQUEST, F.col("messages"))
    return answers.select("request_id", "document", "error", made.alias("messages"), "raw")


def validate_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check received summary documents against the summary contract.

    The error envelopes of invalid documents go to the ``failures`` table in ``out_dir``.
    """
    docs = read_table(spark, data_dir, "summary_documents", DOCUMENT_SCHEMA)
    checked = written_once(validate_documents(docs).drop("body"), "validate_summaries")
    _log_failures(checked, "doc_id", out_dir or new_run_dir(spark, "validate_summaries"))
    return checked.select("doc_id", "valid", "error")


# The same normalisation in SQL over the request log, used as a cross-check.
NORMALIZE_REQUESTS_SQL = """
SELECT request_id, endpoint,
       CASE WHEN symbol IS NULL AND endpoint = 'summarize' THEN 'AAPL' ELSE upper(symbol) END AS symbol,
       CASE WHEN interval IS NULL OR (endpoint = 'latest' AND interval = '') THEN '1m' ELSE interval END
         AS interval,
       CASE WHEN endpoint = 'latest' AND symbol IS NULL THEN 'BadRequest'
            WHEN coalesce(CASE WHEN interval IS NULL OR (endpoint = 'latest' AND interval = '') THEN '1m'
                               ELSE interval END IN ('5s', '1m', '5m'), false) = false
              THEN 'SchemaValidationError' END AS error
FROM summary_requests
"""

# The summary contract on JSON text, as DuckDB states it; used as a cross-check.
VALIDATE_SUMMARIES_SQL = """
WITH parsed AS (
  SELECT doc_id, body, coalesce(json_valid(body), false) AS ok FROM summary_documents
), typed AS (
  SELECT doc_id,
         json_type(body) = 'OBJECT'
     AND json_type(body, '$.symbol') = 'VARCHAR'
     AND (json_type(body, '$.interval') IS NULL
          OR (json_type(body, '$.interval') = 'VARCHAR'
              AND json_extract_string(body, '$.interval') IN ('5s', '1m', '5m')))
     AND json_type(body, '$.flow_color') = 'VARCHAR'
     AND json_extract_string(body, '$.flow_color') IN ('buy', 'sell', 'mixed', 'neutral')
     AND (json_type(body, '$.evidence') IS NULL
          OR (json_type(body, '$.evidence') = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_extract(body, '$.evidence[*]'),
                                                         lambda x: json_type(x) = 'VARCHAR')), true)))
     AND json_type(body, '$.metrics') = 'OBJECT'
     AND json_type(body, '$.metrics.imbalance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     AND (json_type(body, '$.metrics.block_ratio') IS NULL
          OR json_type(body, '$.metrics.block_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
     AND (json_type(body, '$.metrics.vwap_slippage_bps') IS NULL
          OR json_type(body, '$.metrics.vwap_slippage_bps') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
     AND json_type(body, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     AND json_extract(body, '$.confidence')::DOUBLE BETWEEN 0 AND 1 AS valid
  FROM parsed WHERE ok
)
SELECT p.doc_id, coalesce(t.valid, false) AS valid,
       CASE WHEN coalesce(t.valid, false) THEN NULL ELSE 'SchemaValidationError' END AS error
FROM parsed p LEFT JOIN typed t USING (doc_id)
"""


def _fixed3_sql(x: str) -> str:
    return f"((CASE WHEN {x} < 0 THEN '-' ELSE '' END) || abs({x})::VARCHAR::DECIMAL(18,3)::VARCHAR)"


_RATIO = "CASE WHEN l.trade_count > 0 THEN l.block_trades::DOUBLE / l.trade_count::DOUBLE ELSE 0.0 END"

# Answers to the request log as DuckDB states them; used as a cross-check.
SUMMARIZE_REQUESTS_SQL = f"""
WITH norm AS ({NORMALIZE_REQUESTS_SQL}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY interval, symbol ORDER BY window_start DESC) AS rn FROM (
      SELECT '5s' AS interval, * FROM trades_agg_5s UNION ALL
      SELECT '1m' AS interval, * FROM trades_agg_1m UNION ALL
      SELECT '5m' AS interval, * FROM trades_agg_5m)) WHERE rn = 1
)
SELECT n.request_id, n.symbol, n.interval,
  CASE WHEN n.error IS NOT NULL THEN NULL WHEN l.symbol IS NULL THEN 'neutral'
       WHEN l.imbalance > 0.05 THEN 'buy' WHEN l.imbalance < -0.05 THEN 'sell'
       WHEN abs(l.imbalance) > 0.01 THEN 'mixed' ELSE 'neutral' END AS flow_color,
  CASE WHEN n.error IS NOT NULL THEN NULL WHEN l.symbol IS NULL THEN ['no_recent_data']
       ELSE ['Latest ' || n.interval || ' for ' || n.symbol || ': imbalance=' || {_fixed3_sql("l.imbalance")}
             || ', block_ratio=' || {_fixed3_sql(_RATIO)} || ' (trade_count=' || l.trade_count::VARCHAR || ').']
  END AS evidence,
  CASE WHEN n.error IS NOT NULL THEN NULL WHEN l.symbol IS NULL THEN 0.0 ELSE l.imbalance END AS imbalance,
  CASE WHEN n.error IS NOT NULL THEN NULL WHEN l.symbol IS NULL THEN 0.0 ELSE {_RATIO} END AS block_ratio,
  CASE WHEN n.error IS NOT NULL THEN NULL ELSE 0.0 END AS vwap_slippage_bps,
  CASE WHEN n.error IS NOT NULL THEN NULL WHEN l.symbol IS NULL THEN 0.3
       ELSE least(1.0, 0.5 + least(0.4, abs(l.imbalance))) END AS confidence,
  n.error
FROM norm n LEFT JOIN latest l ON n.error IS NULL AND l.interval = n.interval AND l.symbol = n.symbol
"""
