"""Ingest statistics and request normalisation against plain-Python counts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from tickfold.plans import requests


def _ms(t):
    return int(t.timestamp() * 1000)


def test_normalize_requests_upper_cases_by_unicode_rules(spark, data_root):
    path = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(path, "summary_requests.parquet")).to_pylist()
    got = {r.request_id: r for r in requests.normalize_requests(spark, path).collect()}
    for q in rows:
        r = got[q["request_id"]]
        if q["symbol"] is None:
            assert r.symbol == ("AAPL" if q["endpoint"] == "summarize" else None)
        else:
            assert r.symbol == q["symbol"].upper()
