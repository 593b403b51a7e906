"""Decoding landed topic records into trades, and per-trade tags.

A landed topic may contain verbatim copies of a record (a replayed export); such
copies share ``(partition, offset)`` and count once.  A record re-sent by the
producer gets a new offset and counts again, as it did on the live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.config import BLOCK_QTY, TRADE_FIELDS
from tickfold.functions.classify import is_block, is_buy
from tickfold.functions.decode import (
    MAX_EPOCH_MILLIS,
    decode_columns,
    has_unknown_field,
    kind_columns,
    object_keys,
    parse_value,
    typed_columns,
)

TRADE_COLUMNS = ["partition", "offset", "ts", "symbol", "side", "qty", "price", "aggressor"]


def with_decoded(records: DataFrame, time: str = "payload") -> DataFrame:
    """Add the decoded trade fields and a ``reason`` column (null when decoded).

    ``time="payload"`` times a trade by its ``tsEpochMillis`` (falling back to the
    record timestamp when the field is missing); ``time="record"`` always uses the
    record timestamp.  Narrow, no shuffle: the JSON is parsed once into VARIANT
    fields, their JSON types are read once, then converted once.
    """
    if time not in ("payload", "record"):
        raise ValueError(f"time must be 'payload' or 'record', not {time!r}")
    parsed = records.select(
        "*",
        parse_value(F.col("value")).alias("_parsed"),
        has_unknown_field(object_keys(F.col("value"))).alias("_unknown"),
    )
    kinds = kind_columns(F.col("_parsed"))
    typed_in = parsed.select("*", *[kinds[n].alias(f"_k_{n}") for n in TRADE_FIELDS])
    kind_cols = {n: F.col(f"_k_{n}") for n in TRADE_FIELDS}
    typed = typed_columns(F.col("_parsed"), kind_cols)
    converted = typed_in.select("*", *[typed[n].alias(f"_v_{n}") for n in TRADE_FIELDS])
    cols = decode_columns(
        F.col("value"),
        F.col("_parsed"),
        F.col("_unknown"),
        kind_cols,
        {n: F.col(f"_v_{n}") for n in TRADE_FIELDS},
        F.col("timestamp"),
    )
    if time == "record":
        cols["ts"] = F.col("timestamp")
    decoded = ["ts", "payload_ts", "symbol", "side", "qty", "price", "aggressor", "reason"]
    return converted.select(*records.columns, *[cols[c].alias(c) for c in decoded])


def spread_for_parsing(records: DataFrame) -> DataFrame:
    """Spread an under-partitioned batch input over the cluster before decoding.

    Decoding is CPU-bound.  A large landed topic arrives in many files and splits,
    which already keeps every core busy; a few big files (or one row group) would
    leave most cores idle, so such input is dealt round-robin to as many
    partitions as the cluster has cores.  Streams are left as they are.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores)


def distinct_records(records: DataFrame, flag: str, keys: list[str]) -> DataFrame:
    """One row per ``(partition, offset)``, keeping the largest value of ``flag``.

    Rows that share ``(partition, offset)`` are copies of one record, so grouping
    by all of ``keys`` is the same as keeping one row per position.  The flag is
    a fixed-width value, so this plans as a hash aggregation with map-side
    pre-aggregation, and a filter on the flag stays above the aggregation: the
    optimizer cannot push it (and with it a second JSON parse) into the scan.
    """
    return records.groupBy(*keys).agg(F.max(flag).alias(flag))


def decoded_rows(records: DataFrame, time: str = "payload") -> DataFrame:
    """Trade columns plus ``reason`` for every record (rejected ones included)."""
    return with_decoded(spread_for_parsing(records), time).select(*TRADE_COLUMNS, "reason")


def decode_trades(records: DataFrame, time: str = "payload") -> DataFrame:
    """Decoded trades, one per distinct ``(partition, offset)`` that decodes.

    Decoding is narrow; de-duplication shuffles only the narrow decoded columns
    (never the JSON text).
    """
    rows = decoded_rows(records, time).select(
        *TRADE_COLUMNS, F.col("reason").isNull().alias("_decoded")
    )
    rows = distinct_records(rows, "_decoded", TRADE_COLUMNS)
    return rows.filter(F.col("_decoded")).select(*TRADE_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records, live or landed, that do not decode, with a reason; copies are kept.

    The reason leaves a generator, which no filter is pushed through, so the JSON is
    parsed once for each record.
    """
    judged = with_decoded(spread_for_parsing(records)).select(
        "partition", "offset", "timestamp", "key", "value", F.inline(F.array(F.struct(F.col("reason").alias("reason"))))
    )
    return judged.filter(F.col("reason").isNotNull())


def quarantine(records: DataFrame) -> DataFrame:
    """Records that do not decode, once per ``(partition, offset)``, with a reason.

    Only the few rejected records are shuffled with their text.
    """
    return rejected_records(records).dropDuplicates(["partition", "offset"])


def classify_trades(trades: DataFrame) -> DataFrame:
    """Tag each trade as buy or sell and as block or not."""
    return trades.select(
        "partition",
        "offset",
        "ts",
        "symbol",
        is_buy(F.col("side")).alias("is_buy"),
        is_block(F.col("qty")).alias("is_block"),
    )


def block_trades(trades: DataFrame, threshold: int = BLOCK_QTY) -> DataFrame:
    """Every trade of at least ``threshold`` shares, with its buy/sell tag."""
    return trades.filter(F.col("qty") >= F.lit(threshold)).select(
        *TRADE_COLUMNS[:-1], is_buy(F.col("side")).alias("is_buy")
    )


def trades_from_history(history: DataFrame) -> DataFrame:
    """Typed wire trades as trades: rows without symbol or time are skipped.

    A null qty counts as 0 and a null price as 0.0; repeated rows all count.
    """
    # A time outside the timestamp range is no trade time.
    timed = F.col("tsEpochMillis").between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return history.filter(F.col("symbol").isNotNull() & timed).select(
        F.timestamp_millis(F.col("tsEpochMillis")).alias("ts"),
        "symbol",
        "side",
        F.coalesce(F.col("qty"), F.lit(0).cast("bigint")).alias("qty"),
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("aggressor"), F.lit(False)).alias("aggressor"),
    )
