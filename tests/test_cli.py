"""The command-line runner finds the jobs and passes parameters through."""

import os

from tickfold.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("bars_all", "flow_summary", "series_vwap", "upsert_bars", "stream_bars_to_tables"):
        assert name in found
    assert "run_exact_aggregator" not in found


def test_runs_a_job_with_parameters(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "symbols")
    main(["symbols", sf001, "--out", out, "interval=5m"])
    written = sorted(r.symbol for r in spark.read.parquet(out).collect())
    expected = sorted(r.symbol for r in spark.read.parquet(os.path.join(sf001, "trades_agg_5m.parquet")).select("symbol").distinct().collect())
    assert written == expected
