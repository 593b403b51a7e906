"""Checks and reports over stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.config import INTERVAL_SECONDS
from tickfold.functions.classify import imbalance, window_start
from tickfold.operators.summary import classify_bars


def _interval_micros() -> F.Column:
    """Window size of the row's interval label in microseconds."""
    mapping = F.create_map(
        *[x for label, s in INTERVAL_SECONDS.items() for x in (F.lit(label), F.lit(s * 1_000_000))]
    )
    return mapping[F.col("interval")]


def audit_rules(bars: DataFrame) -> DataFrame:
    """One row per (interval, window_start, symbol, rule) for every broken rule."""
    total = F.col("total_qty")
    expected_imb = (F.col("buy_qty") - F.col("sell_qty")).cast("double") / total.cast("double")
    rules = [
        ("sell_mismatch", F.col("sell_qty") != total - F.col("buy_qty")),
        ("blocks_exceed", F.col("block_trades") > F.col("trade_count")),
        ("nonpositive_count", F.col("trade_count") <= 0),
        ("imbalance_range", (F.col("imbalance") < -1.0) | (F.col("imbalance") > 1.0)),
        (
            "imbalance_formula",
            F.when(total > 0, F.abs(F.col("imbalance") - expected_imb) > F.lit(1e-9)).otherwise(
                F.col("imbalance") != F.lit(0.0)
            ),
        ),
        ("vwap_null", F.col("vwap").isNull()),
        ("vwap_nonzero_empty", F.col("vwap").isNotNull() & (F.col("vwap") != 0) & (total <= 0)),
        ("misaligned", F.pmod(F.unix_micros("window_start"), _interval_micros()) != 0),
        ("not_upper", F.col("symbol") != F.upper(F.col("symbol"))),
    ]
    broken = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    )
    return bars.select(
        "interval", "window_start", "symbol", F.explode(broken).alias("rule")
    )


def reconcile(bars: DataFrame, seconds: int = 300) -> DataFrame:
    """Trade and quantity totals of each table per 5-minute window and symbol.

    One aggregation over the union of the tables (no joins): each table's sums
    are conditional sums of the same group.
    """
    bucket = window_start(F.col("window_start"), seconds)
    sums = []
    for label in INTERVAL_SECONDS:
        mine = F.col("interval") == F.lit(label)
        sums.append(F.sum(F.when(mine, F.col("trade_count")).otherwise(0)).alias(f"trades_{label}"))
        sums.append(F.sum(F.when(mine, F.col("total_qty")).otherwise(0)).alias(f"qty_{label}"))
    agg = bars.groupBy(bucket.alias("window_start"), "symbol").agg(*sums)
    labels = list(INTERVAL_SECONDS)
    same_trades = F.lit(True)
    same_qty = F.lit(True)
    for a, b in zip(labels, labels[1:]):
        same_trades = same_trades & (F.col(f"trades_{a}") == F.col(f"trades_{b}"))
        same_qty = same_qty & (F.col(f"qty_{a}") == F.col(f"qty_{b}"))
    return agg.select(
        "window_start",
        "symbol",
        *[F.col(f"trades_{label}").cast("bigint").alias(f"trades_{label}") for label in labels],
        *[F.col(f"qty_{label}").cast("bigint").alias(f"qty_{label}") for label in labels],
        (same_trades & same_qty).alias("consistent"),
    )


def color_distribution(bars: DataFrame) -> DataFrame:
    """Number of bars per (interval, flow call)."""
    return (
        classify_bars(bars)
        .groupBy("interval", "flow_color")
        .agg(F.count(F.lit(1)).alias("bars"))
    )


def symbol_activity(bars: DataFrame) -> DataFrame:
    """Per symbol: bars, summed activity and the imbalance of the sums."""
    agg = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum("trade_count").cast("bigint").alias("trades"),
        F.sum("total_qty").cast("bigint").alias("total_qty"),
        F.sum("buy_qty").cast("bigint").alias("buy_qty"),
        F.sum("sell_qty").cast("bigint").alias("sell_qty"),
        F.sum("block_trades").cast("bigint").alias("block_trades"),
    )
    return agg.select(
        "*", imbalance(F.col("buy_qty"), F.col("sell_qty"), F.col("total_qty")).alias("imbalance")
    )
