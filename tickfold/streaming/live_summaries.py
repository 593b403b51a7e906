"""Flow summaries that follow the live aggregator.

The summary table has one row for each interval and symbol whose latest bar the stream
has built.  Every micro-batch writes the whole table anew from the one before it and the
bars it changed, so readers always find a finished version, and a replayed micro-batch
leaves the table as it was.  It has as many rows as there are symbols, however many bars
there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.operators.latest import latest_bars
from tickfold.operators.summary import summarize_bars
from tickfold.schemas import SUMMARY_FIELDS, TAGGED_BAR_SCHEMA
from tickfold.sinks.batch_table import BatchTable

_KEY = ["interval", "symbol"]
_SCHEMA = T.StructType(
    [
        TAGGED_BAR_SCHEMA["interval"],
        TAGGED_BAR_SCHEMA["symbol"],
        TAGGED_BAR_SCHEMA["window_start"],
        T.StructField("flow_color", T.StringType()),
        T.StructField("evidence", T.ArrayType(T.StringType())),
        T.StructField("imbalance", T.DoubleType()),
        T.StructField("block_ratio", T.DoubleType()),
        T.StructField("vwap_slippage_bps", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        # False for a symbol whose latest bar was stored before the stream began.
        T.StructField("live", T.BooleanType()),
    ]
)


class LiveSummaries:
    """The summary table under ``root``; ``base`` are the tagged bars stored before the stream."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark, self.base = spark, base
        self.table = BatchTable(spark, root, _SCHEMA)

    def update(self, changed: DataFrame, batch_id: int) -> None:
        """Summarise the changed bars that are the latest of their symbol; older ones change nothing."""
        new = summarize_bars(latest_bars(changed)).withColumn("live", F.lit(True)).select(*_SCHEMA.names)
        if self.table.holds(batch_id - 1):
            before = self.table.batches([batch_id - 1]).select(*_SCHEMA.names)
        elif self.base is not None:
            missing = {name: F.lit(None) for name in SUMMARY_FIELDS}
            before = latest_bars(self.base).select(*_KEY, "window_start").withColumns({**missing, "live": F.lit(False)})
        else:
            before = new.limit(0)
        ranked = before.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        place = F.struct("window_start", "_new")  # a new bar replaces an old one of the same window
        best = ranked.groupBy(*_KEY).agg(*[F.max_by(c, place).alias(c) for c in _SCHEMA.names if c not in _KEY])
        self.table.write(best, batch_id)

    def read(self) -> DataFrame:
        """The summary table after the last micro-batch; without one it is empty."""
        last = self.table.last()
        if last is None:
            return self.spark.createDataFrame([], _SCHEMA).drop("live")
        return self.table.batches([last]).filter("live").drop("live", "batch_id")
