"""Publishing typed trades as topic records (the inverse of decoding)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.config import TRADE_FIELDS


def encode_trades(trades: DataFrame) -> DataFrame:
    """``(key, value)`` records: key = symbol, value = the six fields as JSON.

    Null fields are written as JSON null rather than left out.  JSON has no NaN,
    so a NaN price is written as the string "NaN", which the decoder reads back
    as NaN.
    """
    body = F.to_json(
        F.struct(*[F.col(name).alias(name) for name in TRADE_FIELDS]),
        {"ignoreNullFields": "false"},
    )
    return trades.select(F.col("symbol").alias("key"), body.alias("value"))
