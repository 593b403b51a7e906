"""A keyed Parquet store of bars of every interval.

Layout: one Parquet table partitioned by ``interval`` and ``epoch_day`` (UTC day
of ``window_start``), files sorted by ``(symbol, window_start)`` so that symbol
and time filters skip row groups.  Key: ``(interval, window_start, symbol)``.

An upsert replaces all seven metrics of stored rows whose key gets a new bar and
adds the rest; rows whose key gets no bar stay as they are.  Only the
(interval, day) partitions that receive bars are rewritten.  Upserting the same
bars again leaves the store unchanged.

Upserts are staged, so one that dies half way is finished by the next (see
``StagedTable``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.config import INTERVAL_SECONDS, check_labels
from tickfold.schemas import BAR_COLUMNS, TAGGED_BAR_COLUMNS, TAGGED_BAR_SCHEMA
from tickfold.sinks.staged_table import StagedTable, epoch_day

KEY = ["interval", "window_start", "symbol"]


def merge_bars(stored: DataFrame, built: DataFrame, key=KEY) -> DataFrame:
    """Stored rows without a new bar, plus every new bar (the upsert result).

    One union and one aggregation on the key, where a new bar outranks a stored
    row: each input is read once (an anti-join would compute the new bars twice)
    and the aggregation is partial, so no key is ever gathered whole.
    """
    keys = list(key)
    values = [c for c in stored.columns if c not in keys]
    ranked = stored.select(*keys, *values, F.lit(0).alias("_rank")).unionByName(
        built.select(*keys, *values, F.lit(1).alias("_rank"))
    )
    # One max_by per column keeps this a hash aggregation; a struct would be sorted.
    best = ranked.groupBy(*keys).agg(*[F.max_by(c, "_rank").alias(c) for c in values])
    return best.select(*stored.columns)


class BarStore(StagedTable):
    """Keyed bar tables of all intervals under one root folder."""

    partitions = ["interval", "epoch_day"]
    order = ["symbol", "window_start"]

    def read_all(self, intervals=tuple(INTERVAL_SECONDS)) -> DataFrame:
        """Every stored bar of the given intervals, tagged with ``interval``."""
        labels = check_labels(intervals)
        df = self.spark.read.schema(self._file_schema()).parquet(self.root)
        return df.filter(F.col("interval").isin(*labels)).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TAGGED_BAR_SCHEMA.fields]
        )

    def read(self, interval: str, symbol=None, start=None, end=None) -> DataFrame:
        """One interval's table, optionally filtered; day partitions are pruned."""
        (label,) = check_labels([interval])
        df = self.spark.read.schema(self._file_schema()).parquet(self.root)
        cond = F.col("interval") == F.lit(label)
        if symbol is not None:
            cond = cond & (F.col("symbol") == F.lit(symbol))
        if start is not None:
            lo = F.lit(start).cast("timestamp")
            cond = cond & (F.col("window_start") >= lo) & (F.col("epoch_day") >= epoch_day(lo))
        if end is not None:
            hi = F.lit(end).cast("timestamp")
            cond = cond & (F.col("window_start") <= hi) & (F.col("epoch_day") <= epoch_day(hi))
        return df.filter(cond).select(*BAR_COLUMNS)

    @staticmethod
    def _file_schema():
        from pyspark.sql import types as T

        return T.StructType(
            TAGGED_BAR_SCHEMA.fields[1:]
            + [
                T.StructField("interval", T.StringType()),
                T.StructField("epoch_day", T.IntegerType()),
            ]
        )

    def _write_to(self, bars: DataFrame, path: str) -> None:
        day = epoch_day(F.col("window_start")).alias("epoch_day")
        super()._write_to(bars.select(*TAGGED_BAR_COLUMNS, day), path)

    def upsert(self, bars: DataFrame, base: DataFrame | None = None) -> None:
        """Merge tagged bars into the store.

        When the store does not exist yet it is created from ``base`` (tagged
        stored bars, e.g. tables kept by an earlier system) merged with ``bars``.
        """
        self.recover()
        run = self.new_run()
        # Built once, read for the days to rewrite and for the merge.
        built = f"{self.root}/_built/run={run}"
        bars.select(*TAGGED_BAR_COLUMNS).write.parquet(built)
        bars = self.spark.read.schema(TAGGED_BAR_SCHEMA).parquet(built)
        if self.exists():
            day = epoch_day(F.col("window_start")).alias("epoch_day")
            touched = bars.select("interval", day).distinct()
            current = self.spark.read.schema(self._file_schema()).parquet(self.root)
            stored = current.join(touched, ["interval", "epoch_day"], "left_semi").select(*TAGGED_BAR_COLUMNS)
        else:
            stored = None if base is None else base.select(*TAGGED_BAR_COLUMNS)
        self.replace(bars if stored is None else merge_bars(stored, bars), run)
