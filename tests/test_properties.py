"""Property tests: bar invariants, roll-up equals direct folding, decode inverts encode."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from tickfold.operators.bars import build_bar_sets, build_bars
from tickfold.operators.encode import encode_trades
from tickfold.operators.trades import decode_trades

EPOCH = dt.datetime(1970, 1, 1)
T0_MS = 1_704_067_200_000
SIDES = ["buy", "BUY", "Buy", "sell", "SELL", " buy", "Buy ", "short", None]

trade = st.tuples(
    st.integers(min_value=0, max_value=900_000),
    st.sampled_from(["AAA", "BBB", "aaa"]),
    st.sampled_from(SIDES),
    st.integers(min_value=-100, max_value=70_000),
    st.floats(min_value=0.01, max_value=5000, allow_nan=False).map(lambda p: round(p, 4)),
)

# Each example runs Spark jobs, so examples are few and failures are not shrunk.
SETTINGS = settings(
    max_examples=12,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def _ms(t):
    return (t - EPOCH) // dt.timedelta(milliseconds=1)


def _frame(spark, trades):
    rows = [(EPOCH + dt.timedelta(milliseconds=T0_MS + ms), s, side, q, p) for ms, s, side, q, p in trades]
    return spark.createDataFrame(rows, "ts timestamp, symbol string, side string, qty bigint, price double")


@SETTINGS
@given(st.lists(trade, min_size=1, max_size=60))
def test_bars_match_fold_and_keep_invariants(spark, trades):
    df = _frame(spark, trades)
    sets = build_bar_sets(df).collect()
    for label, seconds in (("5s", 5), ("1m", 60), ("5m", 300)):
        expected = brute.bars([(T0_MS + ms, s, side, q, p) for ms, s, side, q, p in trades], seconds)
        got = {
            (_ms(r.window_start), r.symbol): r
            for r in sets
            if r.interval == label
        }
        assert set(got) == set(expected)
        for key, (n, total, buy, sell, vwap, blocks, imb) in expected.items():
            r = got[key]
            assert (r.trade_count, r.total_qty, r.buy_qty, r.sell_qty, r.block_trades) == (n, total, buy, sell, blocks)
            assert r.buy_qty + r.sell_qty == r.total_qty
            assert r.block_trades <= r.trade_count
            assert abs(r.imbalance - imb) <= 1e-12
            assert (r.vwap is None) == (vwap is None)
            if vwap is not None:
                assert abs(r.vwap - vwap) <= Decimal("0.000001")
    # Folding 1-minute bars directly equals rolling them up from 5-second sums.
    direct = sorted(tuple(r) for r in build_bars(df, "1m").collect())
    rolled = sorted(tuple(r)[1:] for r in sets if r.interval == "1m")
    assert direct == rolled


@SETTINGS
@given(st.lists(trade.filter(lambda t: t[3] > 0), min_size=1, max_size=40))
def test_vwap_lies_within_the_price_range(spark, trades):
    for r in build_bars(_frame(spark, trades), "5m").collect():
        prices = [
            p for ms, s, side, q, p in trades
            if s == r.symbol and (T0_MS + ms) // 300_000 * 300_000 == _ms(r.window_start)
        ]
        assert Decimal(repr(min(prices))) - Decimal("0.000001") <= r.vwap <= Decimal(repr(max(prices))) + Decimal("0.000001")


wire = st.tuples(
    st.integers(min_value=0, max_value=4_102_444_800_000),
    st.text(min_size=1, max_size=8),
    st.text(max_size=6),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.booleans(),
)


@SETTINGS
@given(st.lists(wire, min_size=1, max_size=30))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(
        rows, "tsEpochMillis bigint, symbol string, side string, qty bigint, price double, aggressor boolean"
    )
    records = encode_trades(df).select(
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.timestamp_millis(F.lit(0)).alias("timestamp"),
        "key",
        "value",
    )
    back = sorted(
        (_ms(r.ts), r.symbol, r.side, r.qty, r.price, r.aggressor)
        for r in decode_trades(records).collect()
    )
    assert back == sorted(rows)


# Generated trade values for the test, including malformed JSON on purpose.
FIELD_NAMES = ["tsEpochMillis", "symbol", "side", "qty", "price", "aggressor", "venue"]
json_scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**15), max_value=10**15),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9),
    st.sampled_from(["1200", "3k", "-12.7", " 5 ", "", "buy", "BUY", "true", "NaN", "{x"]),
)
json_value = st.one_of(json_scalar, st.lists(json_scalar, max_size=2), st.dictionaries(st.sampled_from(["a"]), json_scalar, max_size=1))


def _numeric(text):
    try:
        float(text)
        return True
    except ValueError:
        return False


def _render(pairs, lead, tail):
    import json

    body = ",".join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in pairs)
    return lead + "{" + body + "}" + tail


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.lists(st.tuples(st.sampled_from(FIELD_NAMES), json_value), max_size=7),
            st.sampled_from(["", " ", "\n\t"]),
            st.sampled_from(["", " x", "}", "]"]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_decoder_matches_the_rules(spark, cases):
    values = [_render(pairs, lead, tail) for pairs, lead, tail in cases]
    rows = [(0, i, EPOCH + dt.timedelta(milliseconds=T0_MS), "k", v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key string, value string")
    from tickfold.operators.trades import with_decoded

    # Times are compared as epoch milliseconds: generated ones can lie far outside
    # the years a Python datetime holds.
    decoded = with_decoded(records).withColumn("ts_ms", F.unix_millis("ts")).drop("ts", "payload_ts")
    got = {r.offset: r for r in decoded.collect()}
    for i, value in enumerate(values):
        reason, fields = brute.decode(value, T0_MS)
        r = got[i]
        assert r.reason == reason, value
        if reason is None:
            assert r.ts_ms == fields["ts_ms"], value
            assert (r.qty, r.aggressor) == (fields["qty"], fields["aggressor"]), value
            assert r.price == fields["price"], value
            # A numeric symbol becomes the text of its value; integers keep their
            # digits, fractions may be spelled differently (1e3 as 1000.0).
            if not _numeric(fields["symbol"]):
                assert r.symbol == fields["symbol"], value
            elif fields["symbol"].lstrip("-").isdigit():
                assert r.symbol == fields["symbol"], value


record = st.tuples(
    st.integers(min_value=0, max_value=2),  # topic partition
    st.integers(min_value=0, max_value=400_000),  # trade time, ms after T0
    st.booleans(),  # decodes
    st.booleans(),  # landed twice
)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=60), st.sampled_from([1, 2, 3, 7, 1 << 20]))
def test_chunked_lateness_matches_sequential_scan(spark, records, chunk):
    from tickfold.operators.lateness import flag_late

    rows, next_offset, expected, stream = [], {}, {}, {}
    for part, ms, ok, twice in records:
        offset = next_offset.get(part, 100)
        next_offset[part] = offset + 1
        ts = EPOCH + dt.timedelta(milliseconds=T0_MS + ms)
        row = (part, offset, ts, "S", "buy", 1, 1.0, False, None if ok else "bad_type")
        rows.extend([row, row] if twice else [row])
        if ok:
            t = T0_MS + ms
            stream[part] = max(stream.get(part, t), t)
            expected[(part, offset)] = tuple(
                t - t % (s * 1000) + s * 1000 <= stream[part] for s in (5, 60, 300)
            )
    df = spark.createDataFrame(
        rows,
        "partition int, offset bigint, ts timestamp, symbol string, side string, qty bigint, "
        "price double, aggressor boolean, reason string",
    )
    got = {
        (r.partition, r.offset): (r.late_5s, r.late_1m, r.late_5m)
        for r in flag_late(df, chunk=chunk).collect()
    }
    assert got == expected
