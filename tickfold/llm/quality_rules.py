"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Each line is judged on its own: navigation (words between separators),
boilerplate phrases, words drowned in symbols, shouting, and scraps without
sentence punctuation.  Lines that the whole corpus uses as boilerplate can be given too.
Failed lines are removed.  Boilerplate phrases count only where
they make up much of a line, and a long line loses just the sentences that they fill.  A document is rejected when the
removed lines held more than ``MAX_LOST_SHARE`` of its words, when it is very
short, or when it repeats itself.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.text_codes import PrefixCodes, shingles, text_slices, word_spans

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
MAX_LOST_SHARE = 0.3

# Symbols that prose hardly uses.
SYMBOLS = b"#*$%&|<>"
# A line fails above this many symbols a word, or this share of words ending in "!!" or "??".
MAX_SYMBOLS_PER_WORD = 0.5
MAX_SHOUTED_SHARE = 0.3
# A line of fewer words needs sentence punctuation at its end.
SCRAP_WORDS = 4
SENTENCE_ENDS = b".!?:;,\"')"

# Three or more items between separators.
NAVIGATION = r"(?:[|»›•·>]\s+[^|»›•·>\n]{1,40}\s+){2,}[|»›•·>]"
# Notices that pages repeat around their text.
BOILERPLATE = (
    r"(?i)(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies"
    r"|javascript (?:is|must be) |sign up for our newsletter|subscribe to our|click here to|lorem ipsum"
    r"|share on (?:facebook|twitter)|skip to (?:main )?content)"
)
# The phrases fail a line, or a sentence of a longer line, if they hold this share of its words.
MIN_BOILERPLATE_SHARE = 0.25
LONG_LINE_WORDS = 20
_PHRASE = re.compile(BOILERPLATE.encode())
_SENTENCE = re.compile(rb"(?s).+?(?:[.!?][\"')]*[\x20\x09-\x0D]+|$)")

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")


def _per_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``bounds``."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _boilerplate(line: bytes) -> list[tuple[int, int]]:
    """Where a line is boilerplate: all of it, or some sentences of a long one."""
    parts = [(0, len(line))]
    if len(line.split()) > LONG_LINE_WORDS:
        parts = [m.span() for m in _SENTENCE.finditer(line.rstrip(b"\r\n"))]
    words = lambda i, j: len(line[i:j].split())
    phrases = lambda i, j: sum(len(m.group().split()) for m in _PHRASE.finditer(line[i:j]))
    return [(i, j) for i, j in parts if phrases(i, j) and phrases(i, j) >= MIN_BOILERPLATE_SHARE * words(i, j)]


def _line_codes(lines: Sequence[str]) -> np.ndarray:
    """Codes of whole lines, from their first word to their last."""
    raw = [line.encode().strip() for line in lines]
    ends = np.cumsum([len(x) for x in raw], dtype=np.int64)
    return PrefixCodes(np.frombuffer(b"".join(raw), dtype=np.uint8)).spans(np.append(0, ends)[:-1], ends)


def judge_lines(data: np.ndarray, offsets: np.ndarray, common: np.ndarray):
    """(counts per text, piece bounds, text of each piece, failed pieces) of a batch of texts.

    A piece is a line, or a part of a line that holds boilerplate.  ``common`` are the
    codes of further lines that fail.
    """
    n_texts = len(offsets) - 1
    # Lines start at each text and after each newline; the newline belongs to its line.
    starts = np.union1d(offsets[:-1][offsets[:-1] < offsets[1:]], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    lines = np.append(starts, len(data))
    line_text = np.searchsorted(offsets, starts, "right") - 1

    line, start, end = word_spans(data, lines)
    text = line_text[line]
    codes = PrefixCodes(data)
    words = codes.spans(start, end)
    line_words = np.bincount(line, minlength=len(starts))
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))

    stop = np.where(data[lines[1:] - 1] == 10, lines[1:] - 1, lines[1:]) if len(starts) else lines[1:]
    filled = np.flatnonzero(line_words > 0)
    content = np.stack((line_text[filled].astype(np.uint64), codes.spans(starts[filled], stop[filled])))
    distinct = np.unique(content, axis=1)[0].astype(np.int64) if len(filled) else np.zeros(0, np.int64)

    first, runs = shingles(words, text, REPEAT_WORDS)
    order = np.lexsort((runs, text[first]))
    same = np.zeros(len(order) + 1, dtype=bool)
    a, b = order[:-1], order[1:]
    same[1:-1] = (runs[a] == runs[b]) & (text[first[a]] == text[first[b]])
    twice = first[order[same[:-1] | same[1:]]]
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WORDS, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    strings = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(lines.astype(np.int64)), pa.py_buffer(data))
    failed = pc.match_substring_regex(strings, NAVIGATION).to_numpy(zero_copy_only=False)
    phrased = pc.match_substring_regex(strings, BOILERPLATE).to_numpy(zero_copy_only=False)
    failed = failed | (_per_group(symbol, lines) > MAX_SYMBOLS_PER_WORD * np.maximum(line_words, 1))
    last = data[end - 1]
    loud = (end - start > 2) & (last == data[np.maximum(end - 2, 0)]) & ((last == 33) | (last == 63))
    failed |= np.bincount(line[loud], minlength=len(starts)) > MAX_SHOUTED_SHARE * line_words
    final = np.zeros(len(starts), dtype=np.uint8)
    final[line] = last  # the last word of a line is written last
    closed = np.isin(final, np.frombuffer(SENTENCE_ENDS, np.uint8)) | (final >= 0x80)
    failed |= (line_words < SCRAP_WORDS) & ~closed
    from_word, to_word = start[np.searchsorted(line, filled)], end[np.searchsorted(line, filled, "right") - 1]
    failed[filled] |= np.isin(codes.spans(from_word, to_word), common)
    failed &= line_words > 0

    spans = [(lines[k] + i, lines[k] + j) for k in np.flatnonzero(phrased & ~failed) for i, j in _boilerplate(data[lines[k] : lines[k + 1]].tobytes())]
    spans = np.array(spans, dtype=np.int64).reshape(-1, 2)
    pieces = np.union1d(lines, spans)
    piece_line = np.searchsorted(lines, pieces[:-1], "right") - 1
    failed = failed[piece_line] | np.isin(pieces[:-1], spans[:, 0])
    word_piece = np.searchsorted(pieces, start, "right") - 1

    counts = {
        "n_words": np.bincount(text, minlength=n_texts),
        "word_chars": np.bincount(text, letters[end] - letters[start], minlength=n_texts).astype(np.int64),
        "n_symbols": _per_group(symbol, offsets),
        "n_dup_lines": np.bincount(line_text[filled], minlength=n_texts) - np.bincount(distinct, minlength=n_texts),
        "n_repeat_words": np.bincount(text[repeated], minlength=n_texts),
        "n_lost_words": np.bincount(text[failed[word_piece]], minlength=n_texts),
    }
    return counts, pieces, line_text[piece_line], failed


def apply_quality_rules(
    docs: DataFrame, max_lost_share: float = MAX_LOST_SHARE, text_col: str = "text", common_lines: Sequence[str] = ()
) -> DataFrame:
    """``docs`` with the verdict of the line rules and the text that is left.

    Adds ``clean_text`` (the text without its failed lines and sentences), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in five-word windows that occur twice), ``n_lost_words``,
    ``base_failed`` (fewer than 10 words, or over 20% of them repeated) and ``kept``.
    They replace input columns of those names; all rows return, repeated ones too.

    Lines equal to one of ``common_lines`` fail, white space around them aside;
    ``find_common_lines`` finds such lines in a corpus.

    A null or empty text has no words and is not kept; its clean text is empty.
    """
    made = ["clean_text", *_COUNTS, "base_failed", "kept"]
    docs = docs.drop(*made)
    schema = T.StructType(
        docs.schema.fields
        + [T.StructField("clean_text", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in _COUNTS]
    )

    common = _line_codes(common_lines)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            for row, end, data, offsets in text_slices(texts):
                counts, pieces, piece_text, failed = judge_lines(data, offsets, common)
                clean = texts.slice(row, end - row).cast(pa.string()).fill_null("").to_pylist()
                changed = np.unique(piece_text[failed])
                raw = data.tobytes() if len(changed) else b""
                for t in changed:
                    i, j = np.searchsorted(piece_text, (t, t + 1))
                    clean[t] = b"".join(raw[pieces[k] : pieces[k + 1]] for k in range(i, j) if not failed[k]).decode()
                yield pa.RecordBatch.from_arrays(
                    [c.slice(row, end - row) for c in batch.columns]
                    + [pa.array(clean, pa.string())]
                    + [pa.array(counts[c], pa.int64()) for c in _COUNTS],
                    names=schema.names,
                )

    bad = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("n_lost_words") <= max_lost_share * F.col("n_words"))
    return docs.mapInArrow(judge, schema).withColumn("base_failed", bad).withColumn("kept", kept)
