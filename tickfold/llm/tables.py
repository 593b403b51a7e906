"""Working tables of multi-pass operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a file read, not a new pass over
    the corpus.  The folders lie under ``spark.checkpoint.dir``, whose retention
    rule removes them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns that are worked out once per row, however often they are used.

    Without this the optimiser copies an expression to each place that uses it, and
    inside a lambda it would run for every element.
    """
    made = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(made)))
