"""The trade topic: landed records in batch, or a live stream.

A landed topic is a Parquet table with Kafka's columns ``partition, offset,
timestamp, key, value``.  Live, the same columns come from Kafka (when the Kafka
connector is on the classpath) or from a folder of landed Parquet files.  The
record schema is fixed; it is never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.schemas import RECORD_SCHEMA
from tickfold.sources.tables import read_table

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def read_records(spark: SparkSession, data_dir: str, name: str = "trade_records") -> DataFrame:
    """Landed topic records, batch."""
    return read_table(spark, data_dir, name, RECORD_SCHEMA)


def read_record_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed topic records as a stream from a folder of Parquet files.

    ``file_glob`` restricts the files read (e.g. one table among several in a
    folder).  A file source starts from the earliest file on its first run and
    records the files it has read in the query's checkpoint, so a restart
    resumes there; with ``max_files_per_trigger`` each trigger takes at most
    that many new files, oldest first.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "trades.raw",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic from Kafka, from the earliest offset on the first run.

    Needs the ``spark-sql-kafka`` connector on the classpath.  Key and value are
    decoded as UTF-8 text; the other columns keep Kafka's names.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
