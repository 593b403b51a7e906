"""Tables that a stream writes one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.sources.tables import table_exists


class BatchTable:
    """Rows in a folder ``batch_id=<n>`` for each micro-batch.

    A replayed micro-batch overwrites its own folder.  Batches are read by their number,
    so reading one costs the same however many there are.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root = spark, root
        self.schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])

    def _path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={int(batch_id)}"

    def write(self, rows: DataFrame, batch_id: int, *by: str) -> DataFrame:
        """Store the rows of a batch, in folders by the columns ``by``, and read them back."""
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields[:-1]])
        rows.write.mode("overwrite").partitionBy(*by).parquet(self._path(batch_id))
        return self.batches([batch_id])

    def holds(self, batch_id: int) -> bool:
        """Whether a batch was written, by a write without ``by``."""
        return batch_id >= 0 and table_exists(self.spark, self._path(batch_id))

    def batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Rows of the given batches, which must have been written."""
        paths = [self._path(k) for k in batch_ids]
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)

    def all(self) -> DataFrame:
        """Rows of every batch; finding them takes longer the more there are."""
        return self.spark.read.schema(self.schema).parquet(self.root)

    def last(self) -> int | None:
        """Number of the latest batch with rows, or None."""
        if not table_exists(self.spark, self.root):
            return None
        return self.all().agg(F.max("batch_id")).first()[0]
