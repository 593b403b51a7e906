"""Per-record lateness: the fixture sequence, a brute force, and the stream form."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import assert_same_rows
from tickfold.operators.bars import build_bar_sets
from tickfold.operators.lateness import flag_late
from tickfold.operators.trades import decoded_rows
from tickfold.plans.streams import run_exact_aggregator
from tickfold.sources.topic import read_record_stream, read_records
from tickfold.streaming.aggregator import run_until_caught_up

T0 = dt.datetime(2024, 1, 1)
# Event times (seconds) in arrival order, one partition, four micro-batches.
BATCHES = [[10, 70, 20], [30], [40, 65], [130]]


def _trade_rows(spark, seconds_list, chunk_offset=0):
    rows = [
        (0, chunk_offset + i, T0 + dt.timedelta(seconds=s), "A", "buy", 1, 10.0, False)
        for i, s in enumerate(seconds_list)
    ]
    return spark.createDataFrame(
        rows,
        "partition int, offset bigint, ts timestamp, symbol string, side string, qty bigint, price double, aggressor boolean",
    )


def test_fixture_sequence(spark):
    flat = [s for b in BATCHES for s in b]
    flags = {r.offset: r for r in flag_late(_trade_rows(spark, flat)).collect()}
    on_time = {
        "5s": [flat[o] for o, r in flags.items() if not r.late_5s],
        "1m": [flat[o] for o, r in flags.items() if not r.late_1m],
        "5m": [flat[o] for o, r in flags.items() if not r.late_5m],
    }
    assert sorted(on_time["5s"]) == [10, 70, 130]
    assert sorted(on_time["1m"]) == [10, 65, 70, 130]
    assert sorted(on_time["5m"]) == sorted(flat)


def test_small_chunks_give_the_same_flags(spark):
    flat = [s for b in BATCHES for s in b] * 3
    df = _trade_rows(spark, flat)
    one = sorted(tuple(r) for r in flag_late(df).collect())
    many = sorted(tuple(r) for r in flag_late(df, chunk=2).collect())
    assert one == many


def _brute_flags(path):
    seen, per_part = set(), {}
    for r in pq.read_table(os.path.join(path, "trade_records.parquet")).to_pylist():
        key = (r["partition"], r["offset"])
        if key in seen:
            continue
        seen.add(key)
        reason, f = brute.decode(r["value"], int(r["timestamp"].timestamp() * 1000))
        if reason is None:
            per_part.setdefault(r["partition"], []).append((r["offset"], f["ts_ms"]))
    out = {}
    for part, rows in per_part.items():
        stream = None
        for offset, ts in sorted(rows):
            stream = ts if stream is None else max(stream, ts)
            out[(part, offset)] = tuple(
                (ts - ts % (s * 1000)) + s * 1000 <= stream for s in (5, 60, 300)
            )
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flags_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = _brute_flags(path)
    got = {
        (r.partition, r.offset): (r.late_5s, r.late_1m, r.late_5m)
        for r in flag_late(decoded_rows(read_records(spark, path)), chunk=512).collect()
    }
    assert got == expected


def test_stream_equals_batch_over_many_triggers(spark, scratch_dir):
    """Streaming the fixture in four triggers gives the batch bars of on-time trades."""
    land = os.path.join(scratch_dir, "land")
    os.makedirs(land)
    offset = 0
    for n, batch in enumerate(BATCHES):
        rows = []
        for s in batch:
            ms = int((T0 + dt.timedelta(seconds=s)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
            value = f'{{"tsEpochMillis":{ms},"symbol":"A","side":"buy","qty":1,"price":10.0}}'
            rows.append((0, offset, T0 + dt.timedelta(seconds=s), "A", value))
            offset += 1
        df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key string, value string")
        target = os.path.join(scratch_dir, f"b{n}")
        df.coalesce(1).write.parquet(target)
        for i, f in enumerate(sorted(p for p in os.listdir(target) if p.endswith(".parquet"))):
            dst = os.path.join(land, f"{n:03d}-{i}.parquet")
            os.replace(os.path.join(target, f), dst)
            os.utime(dst, (1_000_000 + n, 1_000_000 + n))
    stream = read_record_stream(spark, land, file_glob="*.parquet", max_files_per_trigger=1)
    query, log = run_exact_aggregator(spark, stream, os.path.join(scratch_dir, "work"), time="payload")
    run_until_caught_up(query)
    got = {(r.interval, r.window_start): r.trade_count for r in log.current().collect()}
    assert got[("1m", T0)] == 1
    assert got[("1m", T0 + dt.timedelta(minutes=1))] == 2
    assert got[("5m", T0)] == 7
    assert ("5s", T0 + dt.timedelta(seconds=20)) not in got
    batch = flag_late(decoded_rows(spark.read.parquet(land)))
    for label in ("5s", "1m", "5m"):
        on_time = batch.filter(f"not late_{label}")
        want = [
            (r.window_start, r.trade_count)
            for r in build_bar_sets(on_time, [label]).collect()
        ]
        mine = [(w, n) for (lab, w), n in got.items() if lab == label]
        assert_same_rows(mine, want)
