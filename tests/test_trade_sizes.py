"""Median and maximum trade size per symbol and minute, against exact ranks."""

import math
import os

import pytest

from tickfold.functions.classify import window_start
from tickfold.plans import topic_bars
from tickfold.plans.topic_bars import topic_trades
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_rank_and_maximum(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    groups = (
        topic_trades(spark, path)
        .groupBy(window_start(F.col("ts"), 60).alias("window_start"), "symbol")
        .agg(F.sort_array(F.collect_list("qty")).alias("qtys"))
    )
    exact = {(r.window_start, r.symbol): r.qtys for r in groups.collect()}
    medians = {(r.window_start, r.symbol): r for r in topic_bars.median_trade_size(spark, path).collect()}
    maxima = {(r.window_start, r.symbol): r for r in topic_bars.max_trade_size(spark, path).collect()}
    assert set(medians) == set(exact) == set(maxima)
    for key, qtys in exact.items():
        n = len(qtys)
        m = medians[key]
        assert m.trade_count == n == maxima[key].trade_count
        assert maxima[key].max_qty == qtys[-1]
        # Positions (1-based) holding the reported value must come near ceil(n / 2).
        lo = qtys.index(m.median_qty) + 1
        hi = n - qtys[::-1].index(m.median_qty)
        target, tol = math.ceil(n / 2), max(1.0, 0.01 * n)
        assert lo - tol <= target <= hi + tol, (key, n, m.median_qty)
