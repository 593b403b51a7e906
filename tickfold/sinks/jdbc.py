"""Keeping the bar tables in a relational database over JDBC.

One keyed table per interval (``trades_agg_5s``, ``trades_agg_1m``,
``trades_agg_5m``, key ``(window_start, symbol)``).  The upsert reads the
current table, merges the built bars by key (all seven metrics replaced, new
keys added, other rows kept), checkpoints the result so that the write does not
read the table it replaces, and rewrites the table with ``truncate`` (the table
definition and its key stay).  Any write error fails the job.  VWAP is written
as decimal(18,6): values that do not fit are already null in the bars.

Spark's JDBC writer cannot run a database-side MERGE, so truncate and insert are
separate transactions: a job that fails between them leaves the table partly
written, and a re-run must start from a copy of the table taken before the
failed run (``backup_table`` below takes one).  This path needs a reachable
database and is not exercised by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.config import BAR_TABLES, check_labels
from tickfold.schemas import BAR_COLUMNS, BAR_SCHEMA
from tickfold.session import checkpoint_dir
from tickfold.sinks.bar_store import merge_bars


def read_db_bars(spark: SparkSession, url: str, interval: str, properties: dict) -> DataFrame:
    (label,) = check_labels([interval])
    df = spark.read.jdbc(url, BAR_TABLES[label], properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BAR_SCHEMA.fields])


def backup_table(spark: SparkSession, url: str, interval: str, properties: dict, path: str) -> None:
    """Copy one interval's database table to Parquet before an upsert."""
    read_db_bars(spark, url, interval, properties).write.mode("overwrite").parquet(path)


def upsert_db_bars(
    spark: SparkSession, bars: DataFrame, url: str, properties: dict, intervals=tuple(BAR_TABLES)
) -> None:
    """Merge tagged bars into the database table of each interval."""
    checkpoint_dir(spark)
    for label in check_labels(intervals):
        built = bars.filter(F.col("interval") == F.lit(label)).select(*BAR_COLUMNS)
        current = read_db_bars(spark, url, label, properties)
        merged = merge_bars(current, built, key=["window_start", "symbol"]).checkpoint(eager=True)
        (
            merged.write.mode("overwrite")
            .option("truncate", "true")
            .jdbc(url, BAR_TABLES[label], properties=properties)
        )
