"""Stored-bar and request jobs against their SQL statements, run by DuckDB."""

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tickfold.plans import requests, stored_bars

TABLES = ["trades_agg_5s", "trades_agg_1m", "trades_agg_5m", "summary_requests", "summary_documents"]

CASES = [
    (stored_bars.scan_bars, stored_bars.SCAN_BARS_1M_SQL),
    (stored_bars.symbols, stored_bars.SYMBOLS_1M_SQL),
    (stored_bars.latest_bars, stored_bars.LATEST_BARS_SQL),
    (stored_bars.latest_bar, stored_bars.LATEST_BAR_AAPL_1M_SQL),
    (stored_bars.symbol_activity, stored_bars.SYMBOL_ACTIVITY_1M_SQL),
    (stored_bars.classify_bars, stored_bars.CLASSIFY_BARS_SQL),
    (stored_bars.color_distribution, stored_bars.COLOR_DISTRIBUTION_SQL),
    (stored_bars.flow_summary, stored_bars.FLOW_SUMMARY_SQL),
    (stored_bars.latest_summary, stored_bars.LATEST_SUMMARY_AAPL_1M_SQL),
    (stored_bars.reconcile_intervals, stored_bars.RECONCILE_INTERVALS_SQL),
    (stored_bars.audit_bars, stored_bars.AUDIT_BARS_SQL),
    (requests.normalize_requests, requests.NORMALIZE_REQUESTS_SQL),
    (requests.validate_summaries, requests.VALIDATE_SUMMARIES_SQL),
    (requests.summarize_requests, requests.SUMMARIZE_REQUESTS_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    got = [tuple(r) for r in job(spark, path).collect()]
    expected = _duck(path).execute(sql).fetchall()
    assert_same_rows(got, expected)


def test_latest_summary_of_a_traded_symbol(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    sql = stored_bars.LATEST_SUMMARY_AAPL_1M_SQL.replace("'AAPL'", "'QXVR'").replace("for AAPL", "for QXVR")
    got = [tuple(r) for r in stored_bars.latest_summary(spark, path, "qxvr", "1m").collect()]
    assert_same_rows(got, _duck(path).execute(sql).fetchall())
    assert got[0][2] != "neutral" or got[0][3] != ["no_recent_data"]
