"""Fill-in-the-middle examples: a text is cut into prefix, middle and suffix, and the middle goes last.

Cuts fall between tokens: a run of ASCII letters, or any other character.  Every byte of
a text has one of four classes, and a wavelet matrix over the classes counts how often a
class occurs before any place.  The counts of the classes that open a token add up to the
token number of a place, so a cut is found by bisection on them; the count of inner bytes
turns a place into a number of characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.tables import held
from tickfold.llm.text_codes import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Per cent of texts that stay as they are, and of the rest those with the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

# Classes of bytes: after the first byte of a character, in and at the start of a run of
# letters, and any other character.
INNER, IN_RUN, OPENS_RUN, OTHER = range(4)


class _BitRanks:
    """Number of ones before any place of a bit sequence, in constant time."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)))
        self.zeros = len(bits) - int(self._before[-1])

    def ones(self, place):
        word, bit = place >> 6, np.asarray(place & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)


class WaveletMatrix:
    """Ranks of the codes in a sequence: one bit plane for each bit, highest first.

    Each plane is in the order that the planes before it sort the sequence into.
    """

    def __init__(self, codes: np.ndarray, bits: int):
        self._planes = []
        for bit in reversed(range(bits)):
            one = (codes >> bit & 1).astype(bool)
            self._planes.append((bit, _BitRanks(one)))
            codes = np.concatenate((codes[~one], codes[one]))

    def rank(self, code: int, place: np.ndarray) -> np.ndarray:
        """How often ``code`` occurs before each place."""
        first = 0
        for bit, plane in self._planes:
            if code >> bit & 1:
                first, place = plane.zeros + plane.ones(first), plane.zeros + plane.ones(place)
            else:
                first, place = first - plane.ones(first), place - plane.ones(place)
        return place - first


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts that start at the given places."""
    lower = data | 32
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    runs_on = np.concatenate(([False], letter[:-1]))[: len(data)]
    runs_on[starts[starts < len(data)]] = False
    return np.where(letter, np.where(runs_on, IN_RUN, OPENS_RUN), np.where(data & 0xC0 == 0x80, INNER, OTHER)).astype(np.uint8)


def _cuts(texts: pa.Array, draws: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and for each draw the characters before the cut it chooses."""
    tokens = np.zeros(len(texts), dtype=np.int64)
    chars = np.zeros((len(draws), len(texts)), dtype=np.int64)
    for row, end, data, offsets in text_slices(texts):
        ranks = WaveletMatrix(byte_classes(data, offsets[:-1]), 2)
        token = lambda place: ranks.rank(OPENS_RUN, place) + ranks.rank(OTHER, place)
        first, last = offsets[:-1], offsets[1:]
        before = token(first)
        tokens[row:end] = token(last) - before
        for k, draw in enumerate(draws):
            wanted = draw[row:end] % (tokens[row:end] + 1)
            low, high = first.copy(), last.copy()
            while (low < high).any():  # the last place with no more than the wanted tokens before it
                mid = (low + high + 1) // 2
                fits = token(mid) - before <= wanted
                low, high = np.where(fits, mid, low), np.where(fits, high, mid - 1)
            inner = ranks.rank(INNER, low) - ranks.rank(INNER, first)
            chars[k, row:end] = low - first - inner
    return tokens, np.sort(chars, axis=0)


_CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n_tokens", "first", "second")])


@F.arrow_udf(_CUTS)
def _cut_texts(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    tokens, chars = _cuts(texts, [a.to_numpy(), b.to_numpy()])
    return pa.StructArray.from_arrays([pa.array(x) for x in (tokens, *chars)], _CUTS.names)


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` with the example made of each text, ``fim_text``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``,
    ``n_tokens`` counts the tokens of the text, and ``prefix_chars`` and ``middle_chars``
    tell where the cuts are (null if plain).  Columns of these names are replaced.

    All choices come from ``seed`` and the document's id, so reruns agree, and rows that
    share an id draw alike.  A null text or id counts as empty.  An empty text stays plain,
    and so does one that holds a control string itself.
    """
    made = ["n_tokens", "form", "prefix_chars", "middle_chars", "fim_text"]
    docs = docs.drop(*made)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long")
    drawn = held(docs, _text=text, _digest=digest)
    cut = held(drawn, _cut=_cut_texts("_text", draw(0), draw(1)))
    controlled = F.contains("_text", F.lit(PREFIX)) | F.contains("_text", F.lit(SUFFIX)) | F.contains("_text", F.lit(MIDDLE))
    form = (
        F.when((F.col("_text") == "") | controlled | (draw(2) % 100 >= 100 - plain_percent), "plain")
        .when(draw(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    first, second, rest = F.col("_cut.first"), F.col("_cut.second"), F.lit(2**31 - 1)
    piece = lambda start, chars: F.substring("_text", (start + 1).cast("int"), chars.cast("int"))
    prefix, middle, suffix = piece(F.lit(0), first), piece(first, second - first), piece(second, rest)
    cut = held(cut, form=form)
    return cut.select(
        *docs.columns,
        F.col("_cut.n_tokens").alias("n_tokens"),
        "form",
        F.when(F.col("form") != "plain", first).alias("prefix_chars"),
        F.when(F.col("form") != "plain", second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("_text"))
        .alias("fim_text"),
    )


def restore_text(fim_text: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(fim_text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
        .otherwise(fim_text)
    )
