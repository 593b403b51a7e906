"""What the trained operators share: bounded samples of labelled rows, and an optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 20


def bounded_sample(rows: DataFrame, limit: int, key: Column) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``; all rows if there are no more.

    The choice depends on the keys alone, so reruns agree.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(_BUCKETS)) < int(_BUCKETS * limit / total))


def balanced_sample(rows: DataFrame, limit: int, key: Column, label: str) -> tuple[DataFrame, dict[int, float]]:
    """About ``limit`` rows at most, half of them with label 0 and half with 1 as far as there are enough.

    Also returns how many of all rows each sampled row of a label stands for.
    """
    totals = {r[label]: r["count"] for r in rows.filter(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    weights = {k: max(1.0, n / (limit / 2)) for k, n in totals.items()}
    place = F.pmod(F.xxhash64(key), F.lit(_BUCKETS))
    chosen = F.lit(False)
    for k, weight in weights.items():
        chosen = chosen | ((F.col(label) == k) & (place < int(_BUCKETS / weight)))
    return rows.filter(chosen), weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps on a dictionary of parameter arrays, in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float = 0.01):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.step)
            square = self.square[k] / (1 - 0.999**self.step)
            self.parameters[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
