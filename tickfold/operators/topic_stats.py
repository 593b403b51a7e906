"""Health of a landed topic, per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingest_stats(flagged_records: DataFrame) -> DataFrame:
    """Per partition: records, decoded and rejected counts, copies, offsets, times, lag.

    ``flagged_records`` are landed records with a ``reason`` column (null when the
    record decodes) and the decoded ``ts`` (null when it has no payload time).
    Two aggregations, both pre-aggregated map-side: first per (partition, offset)
    to fold verbatim copies, then per partition.
    """
    per_offset = flagged_records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("reason").isNull()).alias("_decoded"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.max(
            F.when(
                F.col("reason").isNull() & F.col("_payload_ts").isNotNull(),
                F.unix_millis("timestamp") - F.unix_millis("_payload_ts"),
            )
        ).alias("_lag"),
    )
    stats = per_offset.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_decoded")).alias("decoded"),
        F.sum(F.col("_rows") - 1).alias("repeated_rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.max("_lag").alias("max_lag_ms"),
    )
    return stats.select(
        "partition",
        F.col("records").cast("bigint").alias("records"),
        F.col("decoded").cast("bigint").alias("decoded"),
        (F.col("records") - F.col("decoded")).cast("bigint").alias("rejected"),
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        "min_offset",
        "max_offset",
        "first_time",
        "last_time",
        F.col("max_lag_ms").cast("bigint").alias("max_lag_ms"),
    )
