"""Streaming jobs equal their batch definitions over the whole topic."""

import os
import shutil
import threading
import time

import pytest

from tests.compare import assert_same_rows
from tickfold.operators.bars import build_bar_sets
from tickfold.operators.lateness import flag_late, on_time_bar_sums
from tickfold.operators.trades import decoded_rows
from tickfold.plans import streams
from tickfold.sinks.bar_store import BarStore
from tickfold.sources.topic import read_record_stream, read_records
from tickfold.streaming.aggregator import keep_tables_current, run_until_caught_up
from tickfold.streaming.live_bars import LiveBars
from tickfold.streaming.watermark_bars import WatermarkBars


@pytest.mark.parametrize("folder", ["odd"])
def test_stream_drop_late_equals_batch_rule(spark, data_root, folder, scratch_dir):
    path = os.path.join(data_root, folder)
    streamed = [tuple(r) for r in streams.stream_drop_late(spark, path, work_dir=scratch_dir).collect()]
    flags = flag_late(decoded_rows(read_records(spark, path)))
    expected = []
    for label in ("5s", "1m", "5m"):
        expected += [tuple(r) for r in build_bar_sets(flags.filter(f"not late_{label}"), [label]).collect()]
    assert_same_rows(streamed, expected)


def test_live_stream_equals_batch_replay(spark, data_root, scratch_dir):
    from tickfold.plans import bar_tables

    path = os.path.join(data_root, "odd")
    streamed = [tuple(r) for r in streams.stream_bars_to_tables(spark, path, work_dir=scratch_dir).collect()]
    replayed = [tuple(r) for r in bar_tables.replay_live_bars(spark, path).collect()]
    assert_same_rows(streamed, replayed)


def test_live_trigger_stop_and_resume(spark, data_root, scratch_dir):
    """A processing-time query is stopped cleanly, resumed, and ends like a replay."""
    path = os.path.join(data_root, "sf0.001")
    land = os.path.join(scratch_dir, "land")
    os.makedirs(land)
    shutil.copyfile(os.path.join(path, "trade_records.parquet"), os.path.join(land, "records-0.parquet"))
    work = os.path.join(scratch_dir, "live")

    def stream():
        return read_record_stream(spark, land, file_glob="*.parquet")

    query, log = streams.run_exact_aggregator(spark, stream(), work, trigger="1 second")
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    assert query.exception() is None
    query, log = streams.run_exact_aggregator(spark, stream(), work)  # resume, catch up, stop
    run_until_caught_up(query)
    live = [tuple(r) for r in log.current().collect()]
    expected = [
        tuple(r) for r in on_time_bar_sums(flag_late(decoded_rows(read_records(spark, path), time="record"))).collect()
    ]
    assert_same_rows(live, expected)


def made_up_topic(spark, batches):
    """Invented trades: one landed file for each batch of (partition, offset, minute, payload minutes ahead)."""
    rows = []
    for k, batch in enumerate(batches):
        for partition, offset, minute, ahead in batch:
            at = 1_790_000_000_000 + minute * 60_000
            value = f'{{"tsEpochMillis":{at + ahead * 60_000},"symbol":"QQ","side":"buy","qty":5,"price":2.0,"aggressor":true}}'
            rows.append((k, partition, offset, at, value))
    df = spark.createDataFrame(rows, "file int, partition int, offset long, ms long, value string")
    return df.selectExpr("file", "partition", "offset", "timestamp_millis(ms) as timestamp", "'QQ' as key", "value")


@pytest.mark.parametrize("time_of", ["record", "payload"])
def test_lagging_partitions_and_future_times_count(spark, scratch_dir, time_of):
    """Partitions three hours apart, each in triggers of its own, and one trade dated a day ahead."""
    topic = made_up_topic(spark, [[(0, 1, 200, 0), (0, 2, 201, 1440)], [(1, 1, 20, 0)], [(1, 1, 20, 0), (1, 2, 80, 0), (1, 3, 60, 0)]])
    table = os.path.join(scratch_dir, "trade_records.parquet")
    for k in range(3):
        topic.filter(f"file = {k}").drop("file").coalesce(1).write.mode("append").parquet(table)
        query, live = streams.run_exact_aggregator(spark, read_record_stream(spark, table), os.path.join(scratch_dir, "work"), time=time_of)
        run_until_caught_up(query)
    expected = on_time_bar_sums(flag_late(decoded_rows(read_records(spark, scratch_dir), time=time_of)))
    assert_same_rows([tuple(r) for r in live.current().collect()], [tuple(r) for r in expected.collect()])
    assert live.current().filter("interval = '5m'").count() == {"record": 3, "payload": 4}[time_of]
    streamed = streams.stream_source(spark, scratch_dir).collect()
    assert sorted((r.partition, r.offset) for r in streamed) == [(0, 1), (0, 2), (1, 1), (1, 2), (1, 3)]


def test_unread_record_behind_progress_is_an_error(spark, scratch_dir):
    live = LiveBars(spark, scratch_dir)
    topic = made_up_topic(spark, [[(0, 5, 1, 0)], [(0, 4, 2, 0)]])
    live.write_batch(topic.filter("file = 0").drop("file"), 0)
    with pytest.raises(ValueError):
        live.write_batch(topic.filter("file = 1").drop("file"), 1)


def test_stop_during_a_table_write(spark, scratch_dir, monkeypatch):
    """The job dies with one interval's table replaced; a restart ends like a single run."""
    topic = made_up_topic(spark, [[(0, 1, 10, 0), (1, 1, 12, 0)], [(0, 2, 10, 0), (1, 2, 30, 0)], [(0, 3, 31, 0)]])
    table = os.path.join(scratch_dir, "trade_records.parquet")
    store = BarStore(spark, os.path.join(scratch_dir, "tables"))

    def run(k):
        topic.filter(f"file = {k}").drop("file").write.mode("append").parquet(table)
        query, live = streams.run_exact_aggregator(
            spark, read_record_stream(spark, table), os.path.join(scratch_dir, "work"), store=store
        )
        run_until_caught_up(query)
        live.fold()

    def die_half_way(self, run_id):
        half = spark.read.parquet(self._staged(run_id)).filter("interval = '5s'")
        writer = half.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("interval", "epoch_day").parquet(self.root)
        raise InterruptedError

    run(0)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(BarStore, "_apply", die_half_way)
        run(1)
    run(2)
    expected = on_time_bar_sums(flag_late(decoded_rows(read_records(spark, scratch_dir), time="record")))
    assert_same_rows([tuple(r) for r in store.read_all().collect()], [tuple(r) for r in expected.collect()])


def run_triggers(spark, topic, folder, n, **options):
    """Feed the first ``n`` made-up files to live bars, one micro-batch each."""
    live = LiveBars(spark, folder, **options)
    for k in range(n):
        live.write_batch(topic.filter(f"file = {k}").drop("file"), k)
    return live


# Two partitions; some bars get trades in several triggers, and one trade is 40 minutes late for the other partition.
STEPS = [[(0, 1, 60, 0), (1, 1, 60, 0)], [(0, 2, 60, 0), (0, 3, 61, 0)], [(0, 4, 101, 0)], [(1, 2, 61, 0), (0, 5, 101, 0)]]


def test_a_trigger_needs_only_the_state_before_it(spark, scratch_dir):
    topic = made_up_topic(spark, STEPS)
    whole, cut = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "cut")
    run_triggers(spark, topic, whole, 2)
    for table in ("bars", "progress"):
        shutil.copytree(os.path.join(whole, table, "batch_id=1"), os.path.join(cut, table, "batch_id=1"))
    after = [LiveBars(spark, folder) for folder in (whole, cut)]
    for live in after:
        live.write_batch(topic.filter("file = 2").drop("file"), 2)
    first, second = ([tuple(r) for r in live.bars.batches([2]).collect()] for live in after)
    assert_same_rows(first, second)


def test_every_revision_and_its_line(spark, scratch_dir):
    live = run_triggers(spark, made_up_topic(spark, STEPS), scratch_dir, 4)
    live.write_batch(made_up_topic(spark, STEPS).filter("file = 3").drop("file"), 3)  # replayed
    got = {(r.batch_id, r.interval, r.window_start.minute, r.trade_count) for r in live.changes().collect()}
    start = live.changes().filter("interval = '1m'").agg({"window_start": "min"}).first()[0].minute
    minute = lambda k: (start + k) % 60
    base = {(0, "1m", minute(0), 2), (1, "1m", minute(0), 3), (1, "1m", minute(1), 1), (2, "1m", minute(41), 1)}
    assert {g for g in got if g[1] == "1m"} == base | {(3, "1m", minute(1), 2), (3, "1m", minute(41), 2)}
    lines = live.log_lines().collect()
    assert len(lines) == live.changes().count()
    told = {r.value.split(" -> ")[1] for r in lines if r.batch_id == 3}  # the 5-minute bar has five trades by then
    assert told == {f"trades={n} qty={5 * n} buy={5 * n} sell=0 vwap=2.0000 block=0 imb=1.0000" for n in (2, 5)}


def test_watermark_drops_trades_behind_it(spark, scratch_dir):
    """Bars close with the watermark, which follows the latest trade of earlier triggers."""
    topic = made_up_topic(spark, [[(0, 1, 10, 0), (0, 2, 30, 0)], [(0, 3, 10, 0), (0, 4, 31, 0)]])
    table = os.path.join(scratch_dir, "trade_records.parquet")
    for k in range(2):
        topic.filter(f"file = {k}").drop("file").coalesce(1).write.mode("append").parquet(table)
        bars = streams.stream_watermark(spark, scratch_dir, work_dir=os.path.join(scratch_dir, "work"))
    assert sorted(r.trade_count for r in bars.filter("interval = '1m'").collect()) == [1, 1, 1]


def test_watermark_state_is_the_open_bars(spark, scratch_dir):
    """Nothing is kept for each trade, and closed bars leave the state."""
    topic = made_up_topic(spark, [[(0, 1, 10, 0), (0, 2, 10, 0), (0, 3, 30, 0)], [(0, 3, 30, 0), (0, 4, 31, 0)]])
    table, work = os.path.join(scratch_dir, "trade_records.parquet"), os.path.join(scratch_dir, "work")
    for k in range(2):
        batch = topic.filter(f"file = {k}").drop("file")
        batch.union(batch).coalesce(1).write.mode("append").parquet(table)  # every record twice
        bars = streams.stream_watermark(spark, scratch_dir, work_dir=work)
    assert not os.path.exists(os.path.join(work, "checkpoint", "state"))
    state = WatermarkBars(spark, os.path.join(work, "bars")).bars.batches([1])
    minutes = lambda rows: sorted((r.window_start, r.trade_count) for r in rows.filter("interval = '1m'").collect())
    assert [n for _, n in minutes(bars)] == [2, 1, 1]
    assert minutes(state) == minutes(bars)[1:]


def test_watermark_with_grace_counts_copies_once(spark, scratch_dir):
    topic = made_up_topic(spark, [[(0, 1, 10, 0), (0, 2, 30, 0)], [(0, 2, 30, 0), (0, 3, 29, 0), (0, 4, 10, 0)]])
    live = WatermarkBars(spark, scratch_dir, grace=600)
    for k in range(2):
        live.write_batch(topic.filter(f"file = {k}").drop("file"), k)
    assert [r.trade_count for r in live.current().filter("interval = '1m'").orderBy("window_start").collect()] == [1, 1, 1]


def test_tables_follow_a_quiet_stream(spark, scratch_dir):
    """No later trigger is needed for the last bars to reach the store."""
    table, store = os.path.join(scratch_dir, "trade_records.parquet"), BarStore(spark, os.path.join(scratch_dir, "tables"))
    made_up_topic(spark, STEPS[:1]).drop("file").write.parquet(table)
    records = read_record_stream(spark, table)
    query, live = streams.run_exact_aggregator(spark, records, os.path.join(scratch_dir, "work"), trigger="1 second", store=store)
    threading.Timer(25, query.stop).start()
    seen = []
    fold = live.fold
    live.fold = lambda: (fold(), seen.append(query.isActive and store.exists()))
    keep_tables_current(query, live, seconds=3)
    assert any(seen) and store.read_all().count() == 3
