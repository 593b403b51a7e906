"""Reading tables from a folder of Parquet files, one file or folder per table.

Library code never names a data location: callers pass the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickfold.config import BAR_TABLES, bar_table, check_labels
from tickfold.schemas import BAR_COLUMNS, BAR_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table; with ``schema`` the columns are cast to it."""
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_bars(spark: SparkSession, data_dir: str, interval: str) -> DataFrame:
    """The stored bar table of an allow-listed interval label."""
    return read_table(spark, data_dir, bar_table(interval), BAR_SCHEMA)


def read_all_bars(spark: SparkSession, data_dir: str, intervals=tuple(BAR_TABLES)) -> DataFrame:
    """Stored bars of several intervals in one frame, tagged with ``interval``."""
    frames = [
        read_bars(spark, data_dir, label).select(F.lit(label).alias("interval"), *BAR_COLUMNS)
        for label in check_labels(intervals)
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
