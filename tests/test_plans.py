"""Plan shapes that matter at scale."""

import pytest
from tickfold.plans import stored_bars, streams, topic_bars
from tickfold.sources.topic import read_records


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_streamed_json_is_parsed_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(streams, "_records", read_records)
    monkeypatch.setattr(streams, "_land", lambda rows, work, name: rows)
    plan = _optimized(streams.stream_quarantine(spark, sf001))
    assert plan.count("from_json(") == 1, plan
    assert plan.count("json_object_keys(") <= 1


def test_bars_all_scans_the_topic_once(spark, sf001):
    plan = _optimized(topic_bars.bars_all(spark, sf001))
    assert plan.count("Relation ") == 1


def test_series_filters_reach_the_scan(spark, sf001):
    df = stored_bars.series_vwap(spark, sf001, "1m", "QXVR", "2026-11-16 14:30:00", "2026-11-16 15:30:00")
    plan = _physical(df)
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(window_start), EqualTo(symbol,QXVR)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "trade_count" not in read_schema and "vwap" in read_schema
