"""Live bars: each micro-batch adds its trades to the sums of the bars that are open.

Lateness follows each topic partition's own stream time, so a trade counts however far its
partition lags behind the others.  A micro-batch starts from the state that the one before
it wrote, judges its records by the batch rule, and writes the next state.  It reads
nothing older, so a trigger costs the same on the first day as after a year.

A bar leaves the open state when every partition has passed its window, or when the
furthest partition is ``OPEN_FOR`` ahead.  A later trade for such a bar is still counted: its
sums are then looked up among the revisions of all batches.

Tables under the root, each by micro-batch: ``rows`` (decoded records), ``added`` (what they
add to their bars, from the second micro-batch on), ``bars`` (sums of
open bars; those that the batch changed are marked, and are the bar's revisions),
``progress`` (by topic partition, written last) and ``update_log`` (text).  A replayed
micro-batch overwrites its own, so nothing counts twice.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.config import INTERVAL_SECONDS, check_labels
from tickfold.operators.bars import BAR_SUMS_SCHEMA, add_sums, finish_bars
from tickfold.operators.lateness import flag_late, on_time_rows, sized_bar_sums
from tickfold.operators.trades import TRADE_COLUMNS, decoded_rows
from tickfold.schemas import TAGGED_BAR_COLUMNS, TRADE_SCHEMA
from tickfold.sinks.bar_store import KEY, BarStore, merge_bars
from tickfold.sinks.batch_table import BatchTable
from tickfold.sinks.text_log import lines_from_sums
from tickfold.streaming.live_summaries import LiveSummaries

OPEN_FOR = 15 * 60 * 1_000_000  # microseconds

_ROWS = T.StructType([*TRADE_SCHEMA.fields, T.StructField("reason", T.StringType())])
_BARS = T.StructType([*BAR_SUMS_SCHEMA.fields, T.StructField("changed", T.BooleanType())])
_PROGRESS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("stream_time", T.TimestampType()),
        # The same for all partitions: the time (epoch microseconds) by which ended bars may
        # have left the open state, and the last batch whose bars are in the store.
        T.StructField("closed", T.LongType()),
        T.StructField("folded", T.LongType()),
    ]
)


def _window_end() -> Column:
    """End of a bar's window in epoch microseconds."""
    sizes = F.create_map(*[F.lit(x) for pair in INTERVAL_SECONDS.items() for x in pair])
    return F.unix_micros("window_start") + sizes[F.col("interval")].cast("long") * 1_000_000


def _latest_revisions(bars: DataFrame) -> DataFrame:
    """The sums of every changed bar after the last batch that changed it."""
    sums = [c for c in BAR_SUMS_SCHEMA.names if c not in KEY]
    return bars.filter("changed").groupBy(*KEY).agg(*[F.max_by(c, "batch_id").alias(c) for c in sums])


class LiveBars:
    """Live bars under ``root``, folded into the tables of a ``store`` if there is one.

    ``base`` are the tagged bars that a new store starts from.  The store is brought up to
    date every ``fold_every`` micro-batches, and by :meth:`fold`.  ``summaries`` follow at
    each micro-batch.
    """

    timed = "reason is null"  # the rows that move stream time

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        time: str = "record",
        intervals: Sequence[str] = ("5s", "1m", "5m"),
        store: BarStore | None = None,
        base: DataFrame | None = None,
        fold_every: int = 60,
        summaries: LiveSummaries | None = None,
        with_log: bool = True,
    ):
        self.spark, self.root, self.time = spark, root, time
        self.intervals = check_labels(intervals)
        self.store, self.base, self.fold_every, self.summaries = store, base, fold_every, summaries
        self.rows = BatchTable(spark, f"{root}/rows", _ROWS)
        self.added = BatchTable(spark, f"{root}/added", BAR_SUMS_SCHEMA)
        self.bars = BatchTable(spark, f"{root}/bars", _BARS)
        self.progress = BatchTable(spark, f"{root}/progress", _PROGRESS)
        self.with_log = with_log
        self._folded = -1
        self._folding = threading.Lock()  # the stream and its caller may both fold

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        """foreachBatch sink for raw topic records.

        Copies of records that earlier batches hold are skipped.  A record that no batch
        holds, but whose offset lies behind its partition's progress, raises ValueError:
        its lateness could no longer be judged.
        """
        rows = self.rows.write(decoded_rows(records, self.time), batch_id).select(*TRADE_COLUMNS, "reason")
        before, closed = None, None
        if self.progress.holds(batch_id - 1):
            before = self.progress.batches([batch_id - 1]).drop("batch_id")
            reached = F.unix_micros("stream_time")
            closed, folded = before.agg(self._passed(reached), F.max("folded")).first()
            self._folded = max(self._folded, -1 if folded is None else folded)
            rows = self._unread(rows, before, closed, batch_id)
            before = before.select("partition", "last_offset", "stream_time")
        sums = self._added(rows, before, closed)
        if before is not None:
            # Read for the bars to reopen and for the new sums, so judged and summed once.
            sums = self.added.write(sums, batch_id).drop("batch_id")
        partials = sums.withColumn("changed", F.lit(True))
        if before is not None:
            partials = partials.unionByName(self._open_bars(sums, closed, batch_id).withColumn("changed", F.lit(False)))
        bars = self.bars.write(add_sums(partials, KEY, F.max("changed").alias("changed")), batch_id, "changed")
        self._publish(bars.filter("changed").drop("changed", "batch_id"), batch_id)

        reached = rows.select("partition", F.col("offset").alias("last_offset"), F.when(F.expr(self.timed), F.col("ts")).alias("stream_time"))
        if before is not None:
            reached = reached.unionByName(before)
        reached = reached.groupBy("partition").agg(F.max("last_offset").alias("last_offset"), F.max("stream_time").alias("stream_time"))
        if self.store is not None and batch_id - self._folded >= self.fold_every:
            self._fold_until(batch_id)
        self.progress.write(reached.withColumns({"closed": F.lit(closed), "folded": F.lit(self._folded)}), batch_id)

    def _passed(self, reached: Column) -> Column:
        """The time by which ended bars leave the open state, over the progress of all partitions."""
        return F.greatest(F.max("closed"), F.min(reached), F.max(reached) - OPEN_FOR)

    def _added(self, rows: DataFrame, before: DataFrame | None, closed: int | None) -> DataFrame:
        """What the rows that are on time add to the sums of their bars."""
        return sized_bar_sums(on_time_rows(flag_late(rows, self.intervals, before=before)))

    def _unread(self, rows: DataFrame, before: DataFrame, closed: int | None, batch_id: int) -> DataFrame:
        """The rows ahead of their partition's progress; any others must be copies."""
        placed = rows.join(before.select("partition", "last_offset"), "partition", "left")
        behind = placed.filter("offset <= last_offset").select("partition", "offset")
        if not behind.isEmpty():
            known = self.rows.all().filter(F.col("batch_id") < batch_id).select("partition", "offset")
            stray = behind.join(known, ["partition", "offset"], "left_anti").first()
            if stray is not None:
                raise ValueError(f"unread record behind the progress of its partition: {stray.asDict()}")
        return placed.filter("last_offset is null or offset > last_offset").drop("last_offset")

    def _open_bars(self, sums: DataFrame, closed: int | None, batch_id: int) -> DataFrame:
        """Sums before this batch of all open bars, and of closed ones that ``sums`` add to."""
        columns = BAR_SUMS_SCHEMA.names
        is_open = F.lit(True) if closed is None else _window_end() > F.lit(closed)
        bars = self.bars.batches([batch_id - 1]).filter(is_open).select(*columns)
        reopened = sums.filter(~is_open).select(*KEY)
        if closed is None or reopened.isEmpty():
            return bars
        earlier = self.bars.all().filter(F.col("batch_id") < batch_id).join(reopened, KEY, "left_semi")
        return bars.unionByName(_latest_revisions(earlier).select(*columns))

    def _publish(self, changed: DataFrame, batch_id: int) -> None:
        """Write one update line for every changed bar, and bring the summaries up to date."""
        if self.with_log:
            lines = lines_from_sums(changed).select("line")
            lines.write.mode("overwrite").text(f"{self.root}/update_log/batch_id={int(batch_id)}")
        if self.summaries is not None:
            self.summaries.update(finish_bars(changed), batch_id)

    def _fold_until(self, batch_id: int) -> None:
        with self._folding:
            if batch_id > self._folded:
                revised = self.bars.batches(range(self._folded + 1, batch_id + 1))
                self.store.upsert(finish_bars(_latest_revisions(revised)), self.base)
                self._folded = batch_id

    def fold(self) -> None:
        """Bring the store's tables up to date with every finished micro-batch.

        A bar is written with its full sums, so folding twice changes nothing.
        """
        last = self.progress.last()
        if last is not None:
            self._fold_until(last)
        elif self.base is not None and not self.store.exists():
            self.store.upsert(self.base)

    def current(self, base: DataFrame | None = None) -> DataFrame:
        """The live bars as of now, over those of ``base``."""
        if self.progress.last() is None:
            if base is None:
                raise ValueError("no base bars and no live bars yet")
            return base.select(*TAGGED_BAR_COLUMNS)
        bars = finish_bars(_latest_revisions(self.bars.all())).select(*TAGGED_BAR_COLUMNS)
        return bars if base is None else merge_bars(base.select(*TAGGED_BAR_COLUMNS), bars)

    def changes(self) -> DataFrame:
        """Every revision of a bar, with the batch that made it."""
        revisions = self.bars.all().filter("changed").drop("changed")
        return finish_bars(revisions).select("batch_id", *TAGGED_BAR_COLUMNS)

    def log_lines(self) -> DataFrame:
        """The update log: one line for every revision of a bar, with the batch that made it."""
        return self.spark.read.schema("value string, batch_id long").text(f"{self.root}/update_log")
