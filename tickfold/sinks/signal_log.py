"""The flow-signal log by UTC day, kept true to the bars that it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.operators.archive import flow_signals
from tickfold.schemas import SIGNAL_SCHEMA
from tickfold.session import written_once
from tickfold.sinks.staged_table import StagedTable, epoch_day


class SignalLog(StagedTable):
    """Signals keyed by (ts, symbol).

    Each stored day also has a row without a signal, which readers do not see.  It lets a
    day be replaced by one that has lost all its signals.
    """

    partitions = ["epoch_day"]
    order = ["symbol", "ts"]

    def _days(self) -> DataFrame:
        schema = T.StructType([*SIGNAL_SCHEMA.fields, T.StructField("epoch_day", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.root)

    def read(self) -> DataFrame:
        """Every signal; none when no bars were logged yet."""
        if not self.exists():
            return self.spark.createDataFrame([], SIGNAL_SCHEMA)
        return self._days().filter("signal is not null").select(*SIGNAL_SCHEMA.names)

    def refresh(self, bars: DataFrame) -> None:
        """Replace the signals of the given bars: new, changed, or gone if a bar is neutral now.

        Signals of other bars stay, and only the days of the given bars are rewritten.
        Refreshing with the same bars again changes nothing.
        """
        self.recover()
        bars = written_once(bars.select("window_start", "symbol", "imbalance", "block_trades", "trade_count"), "signal-bars")
        day = epoch_day(F.col("ts")).alias("epoch_day")
        days = bars.select(epoch_day(F.col("window_start")).alias("epoch_day")).distinct()
        signals = flow_signals(bars).select("*", day)
        if self.exists():
            kept = self._days().filter("signal is not null").join(days, "epoch_day", "left_semi")
            kept = kept.join(bars.select(F.col("window_start").alias("ts"), "symbol"), ["ts", "symbol"], "left_anti")
            signals = signals.unionByName(kept)
        nothing = {name: F.lit(None).cast("string") for name in ("symbol", "signal", "details")}
        start = F.timestamp_seconds(F.col("epoch_day").cast("long") * 86_400)
        self.replace(signals.unionByName(days.withColumns({"ts": start, **nothing})), self.new_run())
