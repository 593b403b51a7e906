"""The summary table that follows the live aggregator."""

import os

from tests.compare import assert_same_rows
from tests.test_streams import made_up_topic
from tickfold.operators.latest import latest_bars
from tickfold.operators.summary import summarize_bars
from tickfold.plans import bar_tables, streams
from tickfold.schemas import SUMMARY_FIELDS
from tickfold.sources.tables import read_all_bars
from tickfold.streaming.live_bars import LiveBars
from tickfold.streaming.live_summaries import LiveSummaries

COLUMNS = ["interval", "symbol", "window_start", *SUMMARY_FIELDS]


def test_summaries_of_the_latest_bars_that_the_stream_built(spark, odd_dir):
    got = streams.live_summaries(spark, odd_dir)
    assert got.columns == COLUMNS
    tables = bar_tables.replay_live_bars(spark, odd_dir)
    stored = {(r.interval, r.window_start, r.symbol): r for r in read_all_bars(spark, odd_dir).collect()}
    # The streamed session begins while the stored one still runs, so some latest bars were only stored.
    built = [r for r in summarize_bars(latest_bars(tables)).select(*COLUMNS, "trade_count", "total_qty", "vwap").collect()]
    same = lambda r: (old := stored.get((r.interval, r.window_start, r.symbol))) and (old.trade_count, old.total_qty, old.vwap) == (r.trade_count, r.total_qty, r.vwap)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r)[: len(COLUMNS)] for r in built if not same(r)])


def test_stream_summary_holds_stored_symbols_too(spark, odd_dir):
    tables = bar_tables.replay_live_bars(spark, odd_dir).collect()
    latest = {}
    for r in tables:
        if r.window_start >= latest.get((r.interval, r.symbol), r).window_start:
            latest[r.interval, r.symbol] = r
    got = {(r.interval, r.symbol): r for r in streams.stream_summary(spark, odd_dir).collect()}
    assert got.keys() == latest.keys()
    for key, bar in latest.items():
        assert got[key].imbalance == bar.imbalance
        assert f"(trade_count={bar.trade_count})" in got[key].evidence[0]


def test_older_bars_and_replays_change_nothing(spark, scratch_dir):
    topic = made_up_topic(spark, [[(0, 1, 50, 0), (1, 1, 10, 0)], [(1, 2, 11, 0)], [(0, 2, 50, 0)]])
    stored = LiveBars(spark, os.path.join(scratch_dir, "before"))
    stored.write_batch(topic.filter("offset = 1 and partition = 0").drop("file"), 0)
    base = stored.current()
    later = base.selectExpr("interval", "window_start + interval 1 day as window_start", "'LATER' as symbol", *base.columns[3:])
    summaries = LiveSummaries(spark, os.path.join(scratch_dir, "summaries"), base=base.unionByName(later))
    live = LiveBars(spark, os.path.join(scratch_dir, "live"), summaries=summaries)
    assert summaries.read().count() == 0
    seen = []
    for k in (0, 1, 1, 2, 2):
        live.write_batch(topic.filter(f"file = {k}").drop("file"), k)
        seen.append(sorted(tuple(r) for r in summaries.read().filter("interval = '1m'").collect()))
    assert seen[0] == seen[1] == seen[2] and seen[3] == seen[4] != seen[0]
    assert [len(rows) for rows in seen] == [1] * 5 and seen[0][0][1] == "QQ"
    assert "(trade_count=1)" in seen[0][0][4][0] and "(trade_count=2)" in seen[3][0][4][0]
