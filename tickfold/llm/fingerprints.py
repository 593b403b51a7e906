"""Short fingerprints of documents whose agreement estimates how alike two texts are.

A text is its set of five-word shingles.  One-permutation MinHash hashes every shingle
once: some bits choose a bin, and each bin keeps its least value.  An empty bin takes the
value of a filled one, found by probing bins in an order that depends on the empty bin
alone (optimal densification), so two texts fill it alike as often as they are alike.
Only the low bits of each bin are stored.  Unlike texts agree in them by chance, which
:func:`likeness` corrects.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.near_duplicates import shingle_counts
from tickfold.llm.text_codes import mix, text_slices

# 512 bins of 4 bits: 256 bytes for a text, and a standard error of 0.023 at most.
BINS = 512
BITS = 4

_EMPTY = np.uint64(2**64 - 1)
_ROWS = 500


def _densify(bins: np.ndarray) -> None:
    """Fill the empty bins (columns) of each text from its filled ones, in place."""
    filled = bins != _EMPTY
    single = np.flatnonzero(filled.sum(axis=1) == 1)  # every probe ends at the same bin
    bins[single] = bins[single].min(axis=1, keepdims=True)
    text, empty = np.nonzero((bins == _EMPTY) & filled.any(axis=1, keepdims=True))
    source = bins.copy()
    tried, width = 0, 1
    while len(text):
        probe = mix((empty[:, None] << 32 | tried + np.arange(width)).astype(np.uint64), 23) % np.uint64(BINS)
        hit = filled[text[:, None], probe]
        found, first = hit.any(axis=1), hit.argmax(axis=1)
        rows = np.flatnonzero(found)
        bins[text[rows], empty[rows]] = source[text[rows], probe[rows, first[rows]]]
        text, empty = text[~found], empty[~found]
        tried, width = tried + width, min(2 * width, 64)


def _packed(texts: pa.Array) -> list[bytes]:
    out = []
    for start in range(0, len(texts), _ROWS):
        for row, end, data, offsets in text_slices(texts.slice(start, _ROWS)):
            text, codes, _ = shingle_counts(data, offsets)
            codes = mix(codes, 11)
            bins = np.full((end - row, BINS), _EMPTY)
            np.minimum.at(bins, (text, codes % np.uint64(BINS)), codes // np.uint64(BINS))
            _densify(bins)
            some = bins[:, 0] != _EMPTY
            # Hashed with the bin's number: bins that share a value agree by chance one by one.
            low = (mix(bins + np.arange(BINS, dtype=np.uint64), 31) & np.uint64(2**BITS - 1)).astype(np.uint8)
            packed = low[:, ::2] << BITS | low[:, 1::2]
            out.extend(row.tobytes() if any_ else b"" for row, any_ in zip(packed, some))
    return out


@F.arrow_udf(T.BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column: the low bits of all bins, packed.

    Equal texts have equal fingerprints.  A text of fewer than five words is one shingle.
    A null text, or one without words, has an empty fingerprint.
    """
    return pa.array(_packed(texts), pa.binary())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two columns of fingerprints.

    Two texts without words are alike (1), and one without words is unlike any other (0).
    It is null if a fingerprint is.
    """
    chance = 2.0**-BITS
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if x is None or y is None:
            out.append(None)
        elif not x or not y:
            out.append(float(x == y))
        else:
            differs = np.frombuffer(x, np.uint8) ^ np.frombuffer(y, np.uint8)
            equal = np.count_nonzero(differs >> BITS == 0) + np.count_nonzero(differs & (2**BITS - 1) == 0)
            out.append(max(0.0, (equal / BINS - chance) / (1 - chance)))
    return pa.array(out, pa.float64())
