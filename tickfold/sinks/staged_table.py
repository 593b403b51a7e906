"""A partitioned Parquet table whose partitions are replaced without a gap.

Each change is staged before it touches the table:

1. the new partitions are written to ``_staged/run=<id>`` (which also cuts
   the plan's dependency on the files about to be replaced);
2. a one-row entry in ``_log/run=<id>`` records that the staging is complete;
3. the staging replaces its partitions (dynamic partition overwrite);
4. an entry in ``_done/run=<id>`` records that it was applied.

A job that dies between 2 and 4 leaves a logged, unapplied staging, which the
next change (or ``recover()``) applies first, so no partition is left half
written.  The ``_`` folders are hidden from table reads; staged copies stay as
an audit trail for a retention job to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.sources.tables import table_exists

_DAY_MICROS = 86_400 * 1_000_000


def epoch_day(ts: F.Column) -> F.Column:
    """UTC day number of a timestamp (days since 1970-01-01)."""
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int")


class StagedTable:
    """The table under ``root``, in folders by ``partitions`` and files sorted by ``order``."""

    partitions: list[str]
    order: list[str]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        return table_exists(self.spark, self.root)

    def _write_to(self, rows: DataFrame, path: str) -> None:
        # Range partitioning keeps each write task to a contiguous slice of a partition:
        # bounded in size even for a large day, and touching only a few partition
        # folders, so files stay few and large.
        keys = [*self.partitions, *self.order]
        sliced = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        sliced.write.mode("overwrite").partitionBy(*self.partitions).parquet(path)

    def _staged(self, run: str) -> str:
        return f"{self.root}/_staged/run={run}"

    def _runs(self, folder: str) -> DataFrame | None:
        path = f"{self.root}/{folder}"
        return self.spark.read.parquet(path) if table_exists(self.spark, path) else None

    def _mark(self, folder: str, run: str) -> None:
        entry = self.spark.range(1).select(F.current_timestamp().alias("at"))
        entry.write.mode("overwrite").parquet(f"{self.root}/{folder}/run={run}")

    def _apply(self, run: str) -> None:
        staged = self.spark.read.parquet(self._staged(run))
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partitions)
            .parquet(self.root)
        )
        self._mark("_done", run)

    def recover(self) -> list[str]:
        """Apply every logged staging that was not applied; return their run ids."""
        logged = self._runs("_log")
        if logged is None:
            return []
        done = self._runs("_done")
        pending = logged.select("run", "at")
        if done is not None:
            pending = pending.join(done.select("run"), "run", "left_anti")
        # One row per interrupted change: a handful at most.
        runs = [r["run"] for r in pending.orderBy("at").collect()]
        for run in runs:
            self._apply(run)
        return runs

    def new_run(self) -> str:
        return "u" + uuid.uuid4().hex  # a letter first: read back as text, never a number

    def replace(self, rows: DataFrame, run: str) -> None:
        """Replace the partitions that ``rows`` fall into; no rows change nothing."""
        self._write_to(rows, self._staged(run))
        if table_exists(self.spark, self._staged(run)):
            self._mark("_log", run)
            self._apply(run)
