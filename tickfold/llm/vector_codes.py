"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into whole numbers first, so sums and distances are exact and do not
depend on how rows are spread over tasks.  Codebooks start from the first vectors and are
refined in rounds: tasks add up their parts by entry, and only those sums are gathered.

The nearest entry is found by equal-average search.  The squared distance of two vectors
of d components is at least the squared difference of their component sums over d.
Entries are sorted by component sum and tried outward from the part's own sum, until that
bound strictly exceeds the best distance, so entries at equal distance are all seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.tables import staged

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

# Parts with similar sums are searched together, against so many entries at a time.
_GROUP_ROWS, _STEP = 256, 32


class EqualAverageSearch:
    """Nearest entries (squared Euclidean distance, ties to the lower number) of a codebook."""

    def __init__(self, entries: np.ndarray):
        sums = entries.sum(axis=1)
        self._order = np.argsort(sums, kind="stable")
        self._sums, self._entries = sums[self._order], entries[self._order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the entry, squared distance) for each row of whole numbers."""
        keys = np.zeros(len(parts), dtype=np.int64)
        if len(parts) == 0:
            return keys, keys
        largest = int(max(np.abs(parts).max(), np.abs(self._entries).max()))
        bound = parts.shape[1] * (2 * largest) ** 2 * len(self._order)
        if bound >= 2**62:
            raise ValueError(f"components of {largest} are too large for exact distances")
        number = np.float64 if bound < 2**52 else np.int64  # both exact within their bound
        parts, entries, order = parts.astype(number), self._entries.astype(number), self._order.astype(number)
        norms, sums = (entries**2).sum(axis=1), parts.sum(axis=1)
        by_sum = np.argsort(sums, kind="stable")
        for rows in np.array_split(by_sum, -(-len(by_sum) // _GROUP_ROWS)):
            keys[rows] = self._group(parts[rows], sums[rows], entries, norms, order)
        return keys % len(order), keys // len(order)

    def _group(self, parts, sums, entries, norms, order) -> np.ndarray:
        """Distance * number of entries + entry number, so that the least value settles ties."""
        count, size = len(order), parts.shape[1]
        own = (parts**2).sum(axis=1)
        left = right = int(np.searchsorted(self._sums, sums[len(sums) // 2]))
        best = None

        def reaches(gap: np.ndarray) -> bool:
            """Whether an entry at this difference of sums may still be the nearest to any part."""
            return best is None or bool((np.maximum(gap, 0) ** 2 <= best // count * size).any())

        while True:
            upward = right < count and reaches(self._sums[right] - sums)
            downward = left > 0 and reaches(sums - self._sums[left - 1])
            if not upward and not downward:
                return best.astype(np.int64)
            low, high = max(left - _STEP, 0) if downward else left, min(right + _STEP, count) if upward else right
            for tried in (slice(low, left), slice(right, high)):
                if tried.start < tried.stop:
                    distance = own[:, None] - 2 * (parts @ entries[tried].T) + norms[tried]
                    found = (distance * count + order[tried]).min(axis=1)
                    best = found if best is None else np.minimum(best, found)
            left, right = low, high


@dataclass
class Codebooks:
    """Entries of every part position: whole numbers in the order part, entry, component."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers (one column for each part) and the squared distances."""
        parts = np.split(vectors, len(self.entries), axis=1)
        found = [EqualAverageSearch(entries).nearest(part) for entries, part in zip(self.entries, parts)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def whole_vectors(vectors: DataFrame, vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vectors`` with floor(scale * x) for each component x, as array<long>, in a working table.

    Rows go whose vector is null or empty or holds a null, a NaN or an infinity.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return staged(vectors.filter(finite & (F.size(vector_col) > 0)).withColumn(vector_col, whole), "vectors")


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(batch.schema.get_field_index(column))
    return values.flatten().to_numpy().reshape(len(values), -1)


def _sums(books: Codebooks, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, size = books.entries.shape
        totals, counts = np.zeros(books.entries.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch, column)
            for k, entry in enumerate(books.assign(vectors)[0].T):
                np.add.at(totals[k], entry, vectors[:, k * size : (k + 1) * size])
                counts[k] += np.bincount(entry, minlength=entries)
        used = np.flatnonzero(counts)  # part * entries + entry
        places = (used[:, None] * size + np.arange(size)).ravel()
        columns = [places, totals.ravel()[places], np.repeat(counts.ravel()[used], size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "total", "n"])

    return add_up


def fit_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> Codebooks:
    """Learn codebooks from all of ``whole_vectors``.

    They start as the vectors with the least ids, fewer than ``entries`` if there are no
    more.  An entry becomes the mean of its parts in each round, rounded down; one without
    parts stays.  Raises ValueError unless all vectors have one length that ``parts``
    divides.  An empty table gives codebooks without entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte, so there can be 1 to 256 entries")
    lengths = vectors.agg(F.min(F.size(vector_col)), F.max(F.size(vector_col))).first()
    if lengths[0] is None:
        return Codebooks(np.zeros((parts, 0, 1), dtype=np.int64), scale)
    if lengths[0] != lengths[1] or lengths[0] % parts:
        raise ValueError(f"vectors of {lengths[0]} to {lengths[1]} components cannot be cut into {parts} equal parts")
    first = vectors.select(id_col, vector_col).orderBy(id_col, vector_col).limit(entries).collect()
    start = np.array([r[vector_col] for r in first], dtype=np.int64)
    books = Codebooks(np.stack(np.split(start, parts, axis=1)), scale)
    for _ in range(rounds):
        sums = vectors.select(vector_col).mapInArrow(_sums(books, vector_col), "place long, total long, n long")
        # As many rows as the codebooks have numbers.
        means = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        place, total, n = (means[c].to_numpy() for c in ("place", "total", "n"))
        refined = books.entries.copy()
        refined.ravel()[place] = total // n
        books = Codebooks(refined, scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """``whole_vectors`` with ``code`` (one byte for each part) and ``error`` in place of the vector.

    ``error`` is the squared distance to what the code stands for, in units of 1 / scale.
    """
    kept = [f for f in vectors.schema.fields if f.name not in (vector_col, "code", "error")]
    schema = T.StructType([*kept, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    names = [f.name for f in kept]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry, distance = books.assign(_matrix(batch, vector_col))
            codes = pa.array([row.tobytes() for row in entry.astype(np.uint8)], pa.binary())
            columns = [batch.column(batch.schema.get_field_index(name)) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, codes, pa.array(distance.sum(axis=1))], names=schema.names)

    return vectors.select(*names, vector_col).mapInArrow(encode, schema)


def decode_vectors(code: Column, books: Codebooks) -> Column:
    """The vector that a code stands for, array<double>: the middle of its entries' whole-number steps."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def decode(codes: pa.Array) -> pa.Array:
        values = []
        for code in codes:
            entry = None if code.as_py() is None else np.frombuffer(code.as_py(), dtype=np.uint8)
            values.append(None if entry is None else ((books.entries[np.arange(len(entry)), entry].ravel() + 0.5) / books.scale).tolist())
        return pa.array(values, pa.list_(pa.float64()))

    return decode(code)
