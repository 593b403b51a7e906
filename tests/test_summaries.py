"""Summaries, flow calls, request answers and the summary contract."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tickfold.functions.classify import confidence, fixed, flow_color
from tickfold.operators.latest import latest_bars
from tickfold.operators.requests import answer_requests, normalize_requests
from tickfold.operators.summary import summarize_bars
from tickfold.operators.validation import validate_documents

T0 = dt.datetime(2024, 1, 1)
BAR_DDL = (
    "interval string, window_start timestamp, symbol string, trade_count bigint, total_qty bigint, "
    "buy_qty bigint, sell_qty bigint, vwap decimal(18,6), block_trades bigint, imbalance double"
)

# (imbalance, flow call, confidence, text at three places)
EDGES = [
    (0.0, "neutral", 0.5, "0.000"),
    (-0.0001, "neutral", 0.5001, "-0.000"),
    (0.01, "neutral", 0.51, "0.010"),
    (-0.01, "neutral", 0.51, "-0.010"),
    (0.0101, "mixed", 0.5101, "0.010"),
    (0.05, "mixed", 0.55, "0.050"),
    (-0.05, "mixed", 0.55, "-0.050"),
    (0.0501, "buy", 0.5501, "0.050"),
    (-0.0501, "sell", 0.5501, "-0.050"),
    (0.0625, "buy", 0.5625, "0.063"),
    (0.4, "buy", 0.9, "0.400"),
    (-1.0, "sell", 0.9, "-1.000"),
]


def test_classification_edges(spark):
    df = spark.createDataFrame([(e[0],) for e in EDGES], "imb double")
    rows = df.select(flow_color(F.col("imb")), confidence(F.col("imb")), fixed(F.col("imb"), 3)).collect()
    for (imb, color, conf, text), row in zip(EDGES, rows):
        assert row[0] == color, imb
        assert row[1] == pytest.approx(conf, abs=1e-12), imb
        assert row[2] == text, imb


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_DDL)


def test_service_cases(spark):
    """No bar gives the neutral fallback; the latest bar gives its call."""
    bars = _bars(
        spark,
        [
            ("1m", T0, "AAPL", 80, 1, 1, 0, None, 1, -0.5),
            ("1m", T0 + dt.timedelta(minutes=1), "AAPL", 100, 10, 6, 4, None, 5, 0.12),
        ],
    )
    latest = latest_bars(bars)
    requests = spark.createDataFrame(
        [(1, "summarize", "aapl", None), (2, "summarize", "MSFT", "1m"), (3, "latest", None, "1m"),
         (4, "summarize", "AAPL", "2m"), (5, "latest", "AAPL", "")],
        "request_id bigint, endpoint string, symbol string, interval string",
    )
    got = {r.request_id: r for r in answer_requests(normalize_requests(requests), latest).collect()}
    a = got[1]
    assert (a.symbol, a.interval, a.flow_color, a.error) == ("AAPL", "1m", "buy", None)
    assert a.block_ratio == 0.05 and a.confidence == pytest.approx(0.62)
    assert a.evidence == ["Latest 1m for AAPL: imbalance=0.120, block_ratio=0.050 (trade_count=100)."]
    m = got[2]
    assert (m.flow_color, m.evidence, m.imbalance, m.confidence) == ("neutral", ["no_recent_data"], 0.0, 0.3)
    assert got[3].error == "BadRequest" and got[3].flow_color is None
    assert got[4].error == "SchemaValidationError" and got[4].confidence is None
    assert got[5].interval == "1m" and got[5].error is None


def test_summarize_bars_keeps_symbol_case(spark):
    bars = _bars(spark, [("5m", T0, "aapl", 2, 10, 10, 0, None, 0, 1.0)])
    row = summarize_bars(latest_bars(bars)).collect()[0]
    assert row.symbol == "aapl" and row.flow_color == "buy" and row.confidence == 0.9


VALID = '{"symbol":"A","interval":"1m","flow_color":"buy","evidence":["x"],"metrics":{"imbalance":0.1,"block_ratio":0.0,"vwap_slippage_bps":0.0},"confidence":0.5}'

# Made-up summary documents for the test, several deliberately invalid or corrupt.
DOCS = [
    (VALID, True),
    ('{"symbol":"A","flow_color":"buy","metrics":{"imbalance":0.1},"confidence":0.5}', True),
    ('{"symbol":"A","flow_color":"buy","metrics":{"imbalance":1},"confidence":1,"extra":[1]}', True),
    ('{"symbol":"A","flow_color":"buy","metrics":{"imbalance":0.1},"confidence":0}', True),
    ('  ' + VALID + '\n', True),
    (VALID + " x", False),
    (VALID + ",0]", False),
    (VALID + ',"e":0}', False),
    (VALID + ',"d":' + VALID, False),
    # Of a repeated key the last value counts.
    ('{"symbol":7,"symbol":"A","flow_color":"buy","metrics":{"imbalance":"x","imbalance":1},"confidence":0}', True),
    ('{"symbol":"A","symbol":7,"flow_color":"buy","metrics":{"imbalance":0.1},"confidence":0}', False),
    ('{"symbol":"A","flow_color":"buy","metrics":{"imbalance":0.1},"confidence":0,"more":{"a":1,"a":2}}', True),
    ('{"symbol":"A","interval":null,"flow_color":"buy","metrics":{"imbalance":1},"confidence":0,"x":1,"x":2}', False),
    ('{"symbol":"A","flow_color":"buy","evidence":["a"],"metrics":{"imbalance":1},"confidence":0,"x":1,"x":2}', True),
    ('{"symbol":"A","flow_color":"buy","metrics":{"imbalance":0.1},"confidence":-0.01}', False),
    ('{"symbol":"A","flow_color":"buy","metrics":{"imbalance":0.1},"confidence":1.01}', False),
    ('{"symbol":"A","flow_color":"buy","metrics":{"imbalance":0.1},"confidence":"0.5"}', False),
    ('{"symbol":"A","flow_color":"BUY","metrics":{"imbalance":0.1},"confidence":0.5}', False),
    ('{"symbol":"A","interval":"1M","flow_color":"buy","metrics":{"imbalance":0.1},"confidence":0.5}', False),
    ('{"symbol":"A","flow_color":"buy","evidence":[1],"metrics":{"imbalance":0.1},"confidence":0.5}', False),
    ('{"flow_color":"buy","metrics":{"imbalance":0.1},"confidence":0.5}', False),
    ('{"symbol":"A","flow_color":"buy","metrics":{},"confidence":0.5}', False),
    ('{"symbol":"A","flow_color":"buy","metrics":[1],"confidence":0.5}', False),
    ('{"symbol":"A","flow_color":"buy","metrics":{"imbalance":null},"confidence":0.5}', False),
    ('{"symbol":7,"flow_color":"buy","metrics":{"imbalance":0.1},"confidence":0.5}', False),
    ('[' + VALID + ']', False),
    ("", False),
    (None, False),
    ("not json", False),
]


def test_validation_rules(spark):
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(DOCS)], "doc_id bigint, body string")
    got = {r.doc_id: r for r in validate_documents(df).collect()}
    for i, (doc, valid) in enumerate(DOCS):
        r = got[i]
        assert r.valid is valid, doc
        if valid:
            assert r.error is None and r.envelope is None
        else:
            assert r.error == "SchemaValidationError" and r.messages
            assert '"raw"' in r.envelope


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_brute_force(spark, data_root, folder):
    import pyarrow.parquet as pq

    from tests import brute
    from tickfold.plans.requests import validate_summaries

    path = os.path.join(data_root, folder)
    docs = pq.read_table(os.path.join(path, "summary_documents.parquet")).to_pylist()
    expected = {d["doc_id"]: brute.summary_valid(d["body"]) for d in docs}
    got = {r.doc_id: r.valid for r in validate_summaries(spark, path).collect()}
    wrong = [k for k in expected if expected[k] != got[k]]
    assert not wrong, [(k, expected[k]) for k in wrong[:5]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_documents_pass_the_contract(spark, data_root, folder):
    from tickfold.plans.stored_bars import summary_json

    path = os.path.join(data_root, folder)
    docs = summary_json(spark, path).withColumnRenamed("doc", "body")
    checked = validate_documents(docs)
    assert checked.filter("not valid").count() == 0
    assert checked.count() == docs.count() > 0


def test_requests_over_built_bars(spark):
    """Requests answered from bars folded from the window-edge trades."""
    from tests.test_bars import FIXTURE, _trades
    from tickfold.operators.bars import build_bar_sets

    latest = latest_bars(build_bar_sets(_trades(spark, FIXTURE)))
    requests = spark.createDataFrame(
        [(1, "summarize", "aapl", "5m"), (2, "summarize", None, None), (3, "summarize", "MSFT", "1m"),
         (4, "summarize", "ZZZZ", "1m"), (5, "summarize", "AAPL", "2m")],
        "request_id bigint, endpoint string, symbol string, interval string",
    )
    got = {r.request_id: r for r in answer_requests(normalize_requests(requests), latest).collect()}
    assert (got[1].symbol, got[1].flow_color, got[1].block_ratio) == ("AAPL", "mixed", 0.2)
    assert (got[2].symbol, got[2].interval, got[2].flow_color, got[2].confidence) == ("AAPL", "1m", "sell", 0.9)
    assert (got[3].flow_color, got[3].confidence) == ("neutral", 0.5)
    assert (got[4].flow_color, got[4].confidence, got[4].evidence) == ("neutral", 0.3, ["no_recent_data"])
    assert got[5].error == "SchemaValidationError"
    envelope = json.loads(got[5].envelope)
    assert (envelope["error"], envelope["messages"]) == (got[5].error, "interval must be one of 5s, 1m, 5m")
    assert json.loads(envelope["raw"]).items() >= {"symbol": "AAPL", "interval": "2m", "evidence": ["no_recent_data"]}.items()
    assert got[1].messages is None and got[1].envelope is None


def test_failing_summary_becomes_an_envelope(spark):
    """A stored bar with an impossible imbalance gives no number, so its summary breaks the contract."""
    latest = _bars(spark, [("1m", T0, "AAPL", 80, 1, 1, 0, None, 1, None)])
    requests = spark.createDataFrame(
        [(1, "latest", "AAPL", "1m")], "request_id bigint, endpoint string, symbol string, interval string"
    )
    (got,) = answer_requests(normalize_requests(requests), latest).collect()
    envelope = json.loads(got.envelope)
    assert got.error == envelope["error"] == "SchemaValidationError" and got.confidence is None
    assert "metrics.imbalance is required" in envelope["messages"]
    assert json.loads(envelope["raw"])["symbol"] == "AAPL"


def test_failures_are_written(spark, sf001, scratch_dir):
    from tickfold.plans.requests import summarize_requests, validate_summaries

    for job, folder in ((validate_summaries, "documents"), (summarize_requests, "requests")):
        out = os.path.join(scratch_dir, folder)
        wrong = job(spark, sf001, out_dir=out).filter("error is not null").count()
        failures = spark.read.parquet(os.path.join(out, "failures"))
        assert failures.filter("messages <> '' and envelope is not null").count() == wrong > 0
