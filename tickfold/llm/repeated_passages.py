"""Remove passages that occur more than once anywhere in a corpus.

Every text is the string of its UTF-8 bytes, and every byte starts a suffix.
Suffixes are ordered only as far as ``min_bytes``, the length from which a
repeat counts, by radix passes from the coarsest digit to the full depth:

* The digit of a pass is the least (by hash) substring of a given length inside
  the suffix's first ``min_bytes`` bytes.  Equal suffixes have equal digits, and
  neighbouring suffixes mostly share one, so a run of about a hundred suffixes
  moves as one row.
* A digit that occurs once ends its suffixes: they repeat nowhere.  If all runs
  of a digit are the same string, they are repeated as a whole.  Only digits with
  different runs go to the next, longer digit, with one run of each kind.
* The last digit is the full depth, so its equal groups are exactly the repeated
  windows.

Codes are 128 bits in all (digit and run), from two independent hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.tables import staged
from tickfold.llm.text_codes import PrefixCodes, text_slices

MIN_BYTES = 400

_POSITION_BITS = np.uint64(28)
_LAST = np.uint64(2**64 - 1)
_RUN_SEED = 5


def suffix_runs(data: np.ndarray, offsets: np.ndarray, digit: int, depth: int):
    """Runs of neighbouring suffixes that share their digit of ``digit`` bytes.

    Returns (start, end, digit code, run code): suffixes start..end-1 of the
    buffer, all with ``depth`` bytes left in their text.  The run code covers all
    bytes of the run's windows.
    """
    span = depth - digit + 1
    digits = PrefixCodes(data).windows(digit)
    windows = len(digits) - span + 1
    lengths = np.diff(offsets) - depth + 1
    first, lengths = offsets[:-1][lengths > 0], lengths[lengths > 0]
    if windows <= 0 or len(first) == 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    # Sliding minimum of (hash, position) over ``span`` digits: prefix and suffix
    # minima of blocks of that length.
    keys = np.full(-(-len(digits) // span) * span, _LAST)
    position = np.arange(len(digits), dtype=np.uint64)
    keys[: len(digits)] = (digits >> _POSITION_BITS << _POSITION_BITS) | position
    blocks = keys.reshape(-1, span)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[:windows], forward[span - 1 : span - 1 + windows])

    change = np.zeros(windows + 1, dtype=bool)
    change[1:-1] = least[1:] != least[:-1]
    change[first] = True
    change[first + lengths] = True
    inside = np.zeros(windows + 1, dtype=np.int32)
    np.add.at(inside, first, 1)
    np.add.at(inside, first + lengths, -1)
    bounds = np.flatnonzero(change)
    kept = np.cumsum(inside)[bounds] > 0
    start, end = bounds[kept], np.append(bounds[1:], windows)[kept]
    at = (least[start] & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    return start, end, digits[at], PrefixCodes(data, _RUN_SEED).spans(start, end - 1 + depth)


def _runs(texts: DataFrame, digit: int, depth: int) -> DataFrame:
    """All suffix runs of texts (id, code, base, bytes), positions counted in the whole text."""
    schema = T.StructType(
        [texts.schema["id"], texts.schema["code"], texts.schema["base"]]
        + [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
        + [T.StructField("digit", T.LongType()), T.StructField("run", T.LongType())]
    )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = batch.column("base").to_numpy(zero_copy_only=False)
            for row, _, data, offsets in text_slices(batch.column("bytes")):
                start, end, digits, codes = suffix_runs(data, offsets, digit, depth)
                if len(start) == 0:
                    continue
                text = np.searchsorted(offsets, start, "right") - 1
                shift = base[row + text] - offsets[text]
                rows = pa.array(row + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(rows) for c in ("id", "code", "base")]
                    + [pa.array((start + shift).astype(np.int32)), pa.array((end + shift).astype(np.int32))]
                    + [pa.array(digits.view(np.int64)), pa.array(codes.view(np.int64))],
                    names=schema.names,
                )

    return texts.select("id", "code", "base", "bytes").mapInArrow(runs, schema)


def _pass(texts: DataFrame, digit: int, depth: int) -> tuple[DataFrame, DataFrame]:
    """One radix pass: (repeated runs, runs that the next digit must tell apart)."""
    runs = _runs(texts, digit, depth)
    shared = (
        runs.groupBy("digit")
        .agg(F.count("*").alias("n"), F.min("run").alias("low"), F.max("run").alias("high"))
        .filter("n > 1")
        .select(F.col("digit").alias("shared"), (F.col("low") == F.col("high")).alias("alike"))
    )
    runs = staged(runs.join(shared, F.col("digit") == F.col("shared")).drop("shared"), f"suffixes-{digit}")
    mixed = runs.filter("not alike")
    # Any one run of a kind stands for all of them.
    kinds = mixed.groupBy("digit", "run").agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("id", "code", "base", "start", "end")]
    )
    twice = kinds.filter("n > 1").select(F.col("digit").alias("d"), F.col("run").alias("r"))
    again = mixed.join(twice, (F.col("digit") == F.col("d")) & (F.col("run") == F.col("r")))
    columns = ["id", "code", "start", "end"]
    return runs.filter("alike").select(columns).union(again.select(columns)), kinds


def _cut(texts: DataFrame, runs: DataFrame, depth: int) -> DataFrame:
    """The bytes of the windows of ``runs``, cut out of ``texts``."""
    t, r = texts.alias("t"), runs.alias("r")
    same = (
        F.col("t.id").eqNullSafe(F.col("r.id"))
        & (F.col("t.code") == F.col("r.code"))
        & (F.col("t.base") == F.col("r.base"))
    )
    length = F.col("r.end") - F.col("r.start") + depth - 1
    return t.join(r, same).select(
        "t.id",
        "t.code",
        F.col("r.start").alias("base"),
        F.substring("t.bytes", F.col("r.start") - F.col("t.base") + 1, length).alias("bytes"),
    )


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("code"), F.lit(0).alias("base"), text.cast("binary").alias("bytes")
    )


def repeated_windows(
    docs: DataFrame, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Starts of all windows of ``min_bytes`` bytes that also start elsewhere.

    Returns runs (id, code, start, end) of window starts, ``end`` exclusive;
    ``code`` is the xxhash64 of the text.  Runs may overlap.
    """
    texts = _texts(docs, id_col, text_col).filter(F.octet_length("bytes") >= min_bytes)
    found = None
    digits = sorted({max(1, min_bytes // 3), max(1, min_bytes * 7 // 8), min_bytes})
    for digit in digits:
        repeated, mixed = _pass(texts, digit, min_bytes)
        found = repeated if found is None else found.union(repeated)
        if digit < min_bytes:
            texts = staged(_cut(texts, mixed, min_bytes), f"passages-{digit}")
    return found


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop every byte covered by a ``min_bytes``-byte string that also starts elsewhere.

    Returns ``docs`` with the columns ``kept`` (binary, the remaining bytes
    joined), ``clean_text`` (the same as text, without characters that a cut split), ``kept_sha256``, ``n_bytes``, ``n_removed`` and ``removed`` (array of
    maximal [start, end) byte spans); they replace input columns of those names.

    Every occurrence goes, the first included, and occurrences may overlap or lie
    in one text.  A null text counts as empty.  Texts shorter than ``min_bytes``
    stay whole.  Rows that repeat with the same id count as texts of their own.
    An empty table gives an empty result.
    """
    windows = repeated_windows(docs, min_bytes, id_col, text_col)
    # A text has at most as many runs as bytes, so a group is bounded by its text.
    spans = windows.groupBy(F.col("id").alias("_id"), F.col("code").alias("_code")).agg(
        F.collect_set(F.struct("start", "end")).alias("_windows")
    )
    made = ["clean_text", "kept", "kept_sha256", "n_bytes", "n_removed", "removed"]
    docs = docs.drop(*made)
    code = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    joined = docs.join(spans, F.col(id_col).eqNullSafe(F.col("_id")) & (code == F.col("_code")), "left").drop("_id", "_code")
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType(
        docs.schema.fields
        + [T.StructField("clean_text", T.StringType()), T.StructField("kept", T.BinaryType()), T.StructField("kept_sha256", T.StringType())]
        + [T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("removed", span)]
    )
    n_columns = len(docs.columns)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary()).fill_null(b"")
            kept, clean, spans, removed = [], [], [], []
            for text, windows in zip(texts, batch.column("_windows")):
                rest, gone = _without(text.as_py(), windows, min_bytes)
                kept.append(b"".join(rest))
                clean.append("".join(piece.decode(errors="ignore") for piece in rest))
                spans.append(gone)
                removed.append(sum(b["end"] - b["start"] for b in gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in range(n_columns)]
                + [pa.array(clean, pa.string()), pa.array(kept, pa.binary()), pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())]
                + [pa.array([len(x) + n for x, n in zip(kept, removed)], pa.int64()), pa.array(removed, pa.int64())]
                + [pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=schema.names,
            )

    return joined.mapInArrow(remove, schema)


def _without(text: bytes, windows: pa.ListScalar, depth: int) -> tuple[list[bytes], list[dict]]:
    """The pieces of ``text`` outside the windows that start in the given runs, and the removed spans."""
    if not windows.is_valid:
        return [text], []
    runs = windows.values
    order = np.argsort(runs.field("start").to_numpy(), kind="stable")
    start = runs.field("start").to_numpy()[order]
    end = np.maximum.accumulate(runs.field("end").to_numpy()[order] + depth - 1)
    new = np.concatenate(([True], start[1:] > end[:-1]))
    first, last = start[new], np.append(end[:-1][new[1:]], end[-1])
    edges = np.concatenate(([0], np.column_stack((first, last)).ravel(), [len(text)]))
    rest = [text[a:b] for a, b in zip(edges[::2], edges[1::2])]
    return rest, [{"start": int(a), "end": int(b)} for a, b in zip(first, last)]
