"""Jobs over the stored bar tables: dashboard series, latest bars and summaries,
quality checks and the flow-signal log.

Interval labels are looked up in an allow-list; no table name is ever built from
caller text.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.config import DEFAULT_INTERVAL, DEFAULT_SYMBOL, INTERVAL_SECONDS, interval_seconds
from tickfold.functions.classify import block_ratio
from tickfold.operators import latest as lt
from tickfold.operators import quality
from tickfold.operators.requests import answer_requests
from tickfold.operators.summary import classify_bars as classify, summarize_bars, summary_json as to_doc
from tickfold.schemas import BAR_COLUMNS, SUMMARY_FIELDS
from tickfold.session import new_run_dir
from tickfold.sinks.signal_log import SignalLog
from tickfold.sources.tables import read_all_bars, read_bars

SUMMARY_COLUMNS = ["interval", "symbol", *SUMMARY_FIELDS]


def _last_hour(start, end):
    """Dashboard default range: the hour ending now."""
    if start is None and end is None:
        now = dt.datetime.now(dt.timezone.utc)  # an aware instant: no session-zone reading
        return now - dt.timedelta(hours=1), now
    return start, end


def scan_bars(
    spark: SparkSession, data_dir: str, interval: str = DEFAULT_INTERVAL, symbol=None, start=None, end=None
) -> DataFrame:
    """The stored bar table of an interval label, optionally filtered by symbol and time."""
    return lt.filter_bars(read_bars(spark, data_dir, interval), symbol, start, end)


def _series(spark, data_dir, interval, symbol, start, end) -> DataFrame:
    start, end = _last_hour(start, end)
    bars = lt.filter_bars(read_bars(spark, data_dir, interval), symbol, start, end)
    return bars.withColumnRenamed("window_start", "time")


def series_imbalance(spark, data_dir, interval=DEFAULT_INTERVAL, symbol=DEFAULT_SYMBOL, start=None, end=None):
    """A symbol's imbalance over time at one interval (default: the last hour)."""
    return _series(spark, data_dir, interval, symbol, start, end).select("time", "imbalance").orderBy("time")


def series_vwap(spark, data_dir, interval=DEFAULT_INTERVAL, symbol=DEFAULT_SYMBOL, start=None, end=None):
    """A symbol's VWAP over time at one interval (default: the last hour)."""
    return _series(spark, data_dir, interval, symbol, start, end).select("time", "vwap").orderBy("time")


def series_volume(spark, data_dir, interval=DEFAULT_INTERVAL, symbol=DEFAULT_SYMBOL, start=None, end=None):
    """A symbol's buy and sell volume over time at one interval (default: the last hour)."""
    return (
        _series(spark, data_dir, interval, symbol, start, end)
        .select("time", "buy_qty", "sell_qty")
        .orderBy("time")
    )


def series_block_ratio(spark, data_dir, interval=DEFAULT_INTERVAL, symbol=DEFAULT_SYMBOL, start=None, end=None):
    """A symbol's block-trade ratio over time at one interval (default: the last hour)."""
    return (
        _series(spark, data_dir, interval, symbol, start, end)
        .select("time", block_ratio(F.col("block_trades"), F.col("trade_count")).alias("block_ratio"))
        .orderBy("time")
    )


def dashboard_panels(spark, data_dir, interval=DEFAULT_INTERVAL, symbol=DEFAULT_SYMBOL, start=None, end=None):
    """One dashboard refresh: all five series of one symbol from a single scan."""
    return (
        _series(spark, data_dir, interval, symbol, start, end)
        .select(
            "time",
            "imbalance",
            "vwap",
            "buy_qty",
            "sell_qty",
            block_ratio(F.col("block_trades"), F.col("trade_count")).alias("block_ratio"),
        )
        .orderBy("time")
    )


def symbols(spark: SparkSession, data_dir: str, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Distinct symbols of a stored bar table, for the dashboard's symbol picker."""
    return lt.symbol_list(read_bars(spark, data_dir, interval))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's most recent stored bar in each bar table."""
    return lt.latest_bars(read_all_bars(spark, data_dir)).select("interval", *BAR_COLUMNS)


def latest_bar(spark: SparkSession, data_dir: str, interval: str = DEFAULT_INTERVAL, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """One symbol's most recent stored bar at one interval (zero or one row)."""
    bars = lt.filter_bars(read_bars(spark, data_dir, interval), symbol)
    return bars.orderBy(F.col("window_start").desc()).limit(1).drop("symbol")


def recent_bars(spark: SparkSession, data_dir: str, n: int = 10, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """The n most recent stored bars over all symbols, newest first."""
    return lt.recent_bars(read_bars(spark, data_dir, interval), n)


def symbol_activity(spark, data_dir, interval=DEFAULT_INTERVAL, start=None, end=None) -> DataFrame:
    """Each symbol's summed activity over a period (default: the whole table)."""
    return quality.symbol_activity(lt.filter_bars(read_bars(spark, data_dir, interval), None, start, end))


def classify_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block ratio, flow call and confidence of every stored bar."""
    return classify(read_all_bars(spark, data_dir)).select(
        "interval", "window_start", "symbol", "block_ratio", "flow_color", "confidence"
    )


def color_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored bars get each flow call, per interval."""
    return quality.color_distribution(read_all_bars(spark, data_dir))


def flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow call of every symbol's latest bar in each stored bar table."""
    latest = lt.latest_bars(read_all_bars(spark, data_dir))
    return summarize_bars(latest).select(*SUMMARY_COLUMNS)


def summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest summary as the JSON document the service returns."""
    summaries = flow_summary(spark, data_dir)
    return summaries.select("interval", "symbol", to_doc(summaries).alias("doc"))


def latest_summary(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """One request's summary: the flow call of a symbol's latest bar at one interval.

    The symbol is upper-cased (not trimmed); the scan reads only that symbol's
    bars.  Without a bar the summary is neutral with evidence ``no_recent_data``.
    """
    interval_seconds(interval)
    wanted = F.upper(F.lit(symbol))
    bars = read_bars(spark, data_dir, interval).filter(F.col("symbol") == wanted)
    latest = lt.latest_bars(bars.withColumn("interval", F.lit(interval)))
    request = spark.range(1).select(
        F.lit(0).cast("bigint").alias("request_id"),
        wanted.alias("symbol"),
        F.lit(interval).alias("interval"),
        F.lit(None).cast("string").alias("error"),
    )
    return answer_requests(request, latest).select("symbol", "interval", *SUMMARY_FIELDS)


def flow_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A flow signal for every non-neutral stored 1-minute bar, upserted into the signal log.

    A bar has one signal at most.  An existing log at ``out_dir`` keeps the signals of
    bars that are not stored here; those of stored bars are replaced, or dropped where
    the bar has turned neutral.
    """
    log = SignalLog(spark, os.path.join(out_dir or new_run_dir(spark, "signals"), "signals_flow"))
    log.refresh(read_bars(spark, data_dir, "1m"))
    return log.read()


def reconcile_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the stored 5 s, 1 min and 5 min tables agree within each 5-minute window?"""
    return quality.reconcile(read_all_bars(spark, data_dir), INTERVAL_SECONDS["5m"])


def audit_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that break an invariant, or that no upper-casing request reaches."""
    return quality.audit_rules(read_all_bars(spark, data_dir))


# SQL statements of the same results over the stored tables (registered as views
# under their table names), used to cross-check the jobs above with their
# default parameters.  Text rounding follows the half-up rule of ``fixed``.

_LATEST_SQL = """
SELECT '{label}' AS interval, window_start, symbol, trade_count, total_qty, buy_qty, sell_qty,
       vwap, block_trades, imbalance
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS rn
      FROM {table}) WHERE rn = 1
"""

LATEST_BARS_SQL = " UNION ALL ".join(
    _LATEST_SQL.format(label=label, table=table)
    for label, table in (("5s", "trades_agg_5s"), ("1m", "trades_agg_1m"), ("5m", "trades_agg_5m"))
)

SCAN_BARS_1M_SQL = "SELECT * FROM trades_agg_1m"

SYMBOLS_1M_SQL = "SELECT DISTINCT symbol FROM trades_agg_1m ORDER BY symbol"

LATEST_BAR_AAPL_1M_SQL = """
SELECT window_start, trade_count, total_qty, buy_qty, sell_qty, vwap, block_trades, imbalance
FROM trades_agg_1m WHERE symbol = 'AAPL' ORDER BY window_start DESC LIMIT 1
"""

SYMBOL_ACTIVITY_1M_SQL = """
SELECT symbol, count(*) AS bars, sum(trade_count)::BIGINT AS trades, sum(total_qty)::BIGINT AS total_qty,
       sum(buy_qty)::BIGINT AS buy_qty, sum(sell_qty)::BIGINT AS sell_qty,
       sum(block_trades)::BIGINT AS block_trades,
       CASE WHEN sum(total_qty) > 0
            THEN (sum(buy_qty) - sum(sell_qty))::DOUBLE / sum(total_qty)::DOUBLE ELSE 0.0 END AS imbalance
FROM trades_agg_1m GROUP BY symbol
"""

_ALL_BARS_SQL = """
(SELECT '5s' AS interval, * FROM trades_agg_5s UNION ALL
 SELECT '1m' AS interval, * FROM trades_agg_1m UNION ALL
 SELECT '5m' AS interval, * FROM trades_agg_5m)
"""

_RATIO_SQL = "CASE WHEN trade_count > 0 THEN block_trades::DOUBLE / trade_count::DOUBLE ELSE 0.0 END"
_COLOR_SQL = """CASE WHEN isnan(imbalance) THEN 'neutral' WHEN imbalance > 0.05 THEN 'buy'
     WHEN imbalance < -0.05 THEN 'sell' WHEN abs(imbalance) > 0.01 THEN 'mixed' ELSE 'neutral' END"""
_CONFIDENCE_SQL = "least(1.0, 0.5 + least(0.4, abs(imbalance)))"


def _fixed3(x: str) -> str:
    return f"((CASE WHEN {x} < 0 THEN '-' ELSE '' END) || abs({x})::VARCHAR::DECIMAL(18,3)::VARCHAR)"


CLASSIFY_BARS_SQL = f"""
SELECT interval, window_start, symbol, {_RATIO_SQL} AS block_ratio, {_COLOR_SQL} AS flow_color,
       {_CONFIDENCE_SQL} AS confidence
FROM {_ALL_BARS_SQL}
"""

COLOR_DISTRIBUTION_SQL = f"""
SELECT interval, {_COLOR_SQL} AS flow_color, count(*) AS bars FROM {_ALL_BARS_SQL} GROUP BY ALL
"""

FLOW_SUMMARY_SQL = f"""
SELECT interval, symbol, {_COLOR_SQL} AS flow_color,
       [ 'Latest ' || interval || ' for ' || symbol || ': imbalance=' || {_fixed3('imbalance')}
         || ', block_ratio=' || {_fixed3(_RATIO_SQL)} || ' (trade_count=' || trade_count::VARCHAR || ').' ]
         AS evidence,
       imbalance, {_RATIO_SQL} AS block_ratio, 0.0::DOUBLE AS vwap_slippage_bps, {_CONFIDENCE_SQL} AS confidence
FROM ({LATEST_BARS_SQL})
"""



LATEST_SUMMARY_AAPL_1M_SQL = f"""
WITH bar AS (
  SELECT * FROM trades_agg_1m WHERE symbol = 'AAPL' ORDER BY window_start DESC LIMIT 1
)
SELECT 'AAPL' AS symbol, '1m' AS interval,
       coalesce((SELECT {_COLOR_SQL} FROM bar), 'neutral') AS flow_color,
       coalesce((SELECT [ 'Latest 1m for AAPL: imbalance=' || {_fixed3('imbalance')}
                          || ', block_ratio=' || {_fixed3(_RATIO_SQL)}
                          || ' (trade_count=' || trade_count::VARCHAR || ').' ] FROM bar),
                ['no_recent_data']) AS evidence,
       coalesce((SELECT imbalance FROM bar), 0.0) AS imbalance,
       coalesce((SELECT {_RATIO_SQL} FROM bar), 0.0) AS block_ratio,
       0.0::DOUBLE AS vwap_slippage_bps,
       coalesce((SELECT {_CONFIDENCE_SQL} FROM bar), 0.3) AS confidence
"""

RECONCILE_INTERVALS_SQL = f"""
SELECT to_timestamp((epoch_us(window_start) // 300000000) * 300) AS window_start, symbol,
       sum(CASE WHEN interval = '5s' THEN trade_count ELSE 0 END)::BIGINT AS trades_5s,
       sum(CASE WHEN interval = '1m' THEN trade_count ELSE 0 END)::BIGINT AS trades_1m,
       sum(CASE WHEN interval = '5m' THEN trade_count ELSE 0 END)::BIGINT AS trades_5m,
       sum(CASE WHEN interval = '5s' THEN total_qty ELSE 0 END)::BIGINT AS qty_5s,
       sum(CASE WHEN interval = '1m' THEN total_qty ELSE 0 END)::BIGINT AS qty_1m,
       sum(CASE WHEN interval = '5m' THEN total_qty ELSE 0 END)::BIGINT AS qty_5m,
       (trades_5s = trades_1m AND trades_1m = trades_5m AND qty_5s = qty_1m AND qty_1m = qty_5m)
         AS consistent
FROM {_ALL_BARS_SQL} GROUP BY ALL
"""

AUDIT_BARS_SQL = f"""
SELECT interval, window_start, symbol, rule FROM (
  SELECT interval, window_start, symbol, unnest([
    CASE WHEN sell_qty <> total_qty - buy_qty THEN 'sell_mismatch' END,
    CASE WHEN block_trades > trade_count THEN 'blocks_exceed' END,
    CASE WHEN trade_count <= 0 THEN 'nonpositive_count' END,
    CASE WHEN imbalance < -1 OR imbalance > 1 THEN 'imbalance_range' END,
    CASE WHEN (total_qty > 0 AND abs(imbalance - (buy_qty - sell_qty)::DOUBLE / total_qty::DOUBLE) > 1e-9)
           OR (total_qty <= 0 AND imbalance <> 0) THEN 'imbalance_formula' END,
    CASE WHEN vwap IS NULL THEN 'vwap_null' END,
    CASE WHEN vwap IS NOT NULL AND vwap <> 0 AND total_qty <= 0 THEN 'vwap_nonzero_empty' END,
    CASE WHEN epoch_us(window_start) % (CASE interval WHEN '5s' THEN 5 WHEN '1m' THEN 60 ELSE 300 END
         * 1000000) <> 0 THEN 'misaligned' END,
    CASE WHEN symbol <> upper(symbol) THEN 'not_upper' END]) AS rule
  FROM {_ALL_BARS_SQL}) WHERE rule IS NOT NULL
"""
