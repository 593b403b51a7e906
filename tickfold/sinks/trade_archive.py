"""The trade archive: complete trades by UTC day, one row per archive key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.operators.archive import merge_archive
from tickfold.schemas import ARCHIVE_SCHEMA
from tickfold.session import written_once
from tickfold.sinks.staged_table import StagedTable, epoch_day


class TradeArchive(StagedTable):
    partitions = ["epoch_day"]
    order = ["symbol", "ts"]

    def _days(self) -> DataFrame:
        schema = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("epoch_day", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.root)

    def read(self) -> DataFrame:
        """Every archived trade; none when nothing was archived yet."""
        if not self.exists():
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        return self._days().select(*ARCHIVE_SCHEMA.names)

    def add(self, rows: DataFrame) -> None:
        """Merge archive rows into their days; other days are not touched."""
        self.recover()
        day = epoch_day(F.col("ts")).alias("epoch_day")
        rows = rows.select(*ARCHIVE_SCHEMA.names)
        if self.exists():
            rows = written_once(rows, "archive-rows")
            stored = self._days().join(rows.select(day).distinct(), "epoch_day", "left_semi")
            rows = merge_archive(stored.select(*ARCHIVE_SCHEMA.names).unionByName(rows))
        self.replace(rows.select("*", day), self.new_run())
