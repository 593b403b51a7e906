"""Run one tickfold job from the command line and write or show its result.

    python -m tickfold <job> <data_dir> [--out PATH] [--show N] [key=value ...]

``job`` is a function name from ``tickfold.plans`` (e.g. ``bars_all``,
``flow_summary``, ``stream_bars_to_tables``); ``key=value`` pairs are passed to
it as keyword arguments (e.g. ``interval=5m symbol=QXVR``).  With ``--out`` the
result is written as Parquet, otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickfold.plans import bar_tables, requests, stored_bars, streams, topic_bars, topic_trades, trade_reports

_MODULES = (topic_bars, topic_trades, stored_bars, requests, bar_tables, streams, trade_reports)


def jobs() -> dict:
    """Every public job: functions of (spark, data_dir, ...) in ``tickfold.plans``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tickfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("params", nargs="*", help="key=value keyword arguments")
    args = parser.parse_intermixed_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.params)
    if "n" in kwargs:
        kwargs["n"] = int(kwargs["n"])
    spark = SparkSession.builder.appName(f"tickfold-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
