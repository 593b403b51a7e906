"""Tell the language of a text, word first.

A known word adds its log frequency in each language.  A word that the model has
not seen backs off to its character n-grams, from the longest length of which any
is known.  Word counts come from Spark; the model keeps the words that are most
frequent within their language, so its size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.text_codes import PrefixCodes, text_slices, word_spans
from tickfold.llm.training import bounded_sample

UNKNOWN = "und"
# Bounds of the model: documents it learns from, and words it keeps.
MAX_DOCUMENTS = 5_000
MAX_WORDS = 60_000
LONGEST_GRAM = 5

# Bytes between words: everything in ASCII but letters.  Texts are in lower case.
_BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


class _Table:
    """Log frequencies by language of strings that are known by their codes."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        """``counts``: one row for each of ``codes``, one column for each language; codes may repeat."""
        self.codes, inverse = np.unique(codes, return_inverse=True)
        table = np.zeros((len(self.codes), counts.shape[1]))
        np.add.at(table, inverse, counts)
        table = np.log((table + 0.05) / (table + 0.05).sum(axis=0))
        self.logs = (table - table.mean(axis=1, keepdims=True)).astype(np.float32)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Row of each code, -1 where it is unknown."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, -1)


def _grams(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of the word, code) of all n-grams of ``length`` characters; a space stands before and after a word."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    spaces = np.flatnonzero(data[characters] == 32)
    first = np.arange(len(characters) - 1)
    word = np.searchsorted(spaces, first, "right") - 1
    first, word = (x[first + length <= spaces[word + 1] + 1] for x in (first, word))
    bounds = np.append(characters, len(data))
    return word, PrefixCodes(data).spans(bounds[first], bounds[first + length])


class LanguageModel:
    """Log frequencies of words and character n-grams by language."""

    def __init__(self, languages: list[str], word_counts: list[tuple[str, int, int]]):
        """``word_counts``: (word, index of the language, count)."""
        self.languages = languages
        words = [word.encode() for word, _, _ in word_counts]
        counts = np.zeros((len(words), len(languages)))
        counts[np.arange(len(words)), [language for _, language, _ in word_counts]] = [n for _, _, n in word_counts]
        ends = np.cumsum([len(w) for w in words])
        codes = PrefixCodes(np.frombuffer(b"".join(words), dtype=np.uint8)).spans(np.append(0, ends[:-1]), ends)
        self.words = _Table(codes, counts)
        self.grams = {}
        for length in range(LONGEST_GRAM, 0, -1):
            word, codes = _grams(words, length)
            if len(codes):
                # Kinds of words, not their counts: an unseen word is one of many rare ones.
                self.grams[length] = _Table(codes, np.sign(counts)[word])

    def evidence(self, words: list[bytes], codes: np.ndarray) -> np.ndarray:
        """Log frequency of each word by language, up to a constant for each word."""
        found = self.words.find(codes)
        logs = np.where(found[:, None] >= 0, self.words.logs[found], 0)
        open_words = np.flatnonzero(found < 0)
        for length, table in self.grams.items():
            if len(open_words) == 0:
                break
            word, grams = _grams([words[i] for i in open_words], length)
            at = table.find(grams)
            word, at = word[at >= 0], at[at >= 0]
            known = np.bincount(word, minlength=len(open_words))
            for k in range(len(self.languages)):
                total = np.bincount(word, table.logs[at, k], minlength=len(open_words))
                logs[open_words, k] = total / np.maximum(known, 1)
            open_words = open_words[known == 0]
        return logs

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of the likeliest language, its probability); -1 and 0 for texts without letters."""
        texts = texts.cast(pa.large_string()).fill_null("")
        evidence = np.zeros((len(texts), len(self.languages)))
        for row, end, data, offsets in text_slices(pc.utf8_lower(texts)):
            text, start, stop = word_spans(data, offsets, _BETWEEN[data])
            if len(text) == 0:
                continue
            codes, at, inverse = np.unique(PrefixCodes(data).spans(start, stop), return_index=True, return_inverse=True)
            raw = data.tobytes()
            logs = self.evidence([raw[i:j] for i, j in zip(start[at], stop[at])], codes)
            for k in range(len(self.languages)):
                evidence[row:end, k] = np.bincount(text, logs[inverse, k], minlength=end - row)
        evidence -= evidence.max(axis=1, keepdims=True)
        odds = np.exp(evidence)
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        best = np.where(letters, odds.argmax(axis=1), -1)
        return best, np.where(letters, 1 / odds.sum(axis=1), 0.0)


def fit_language_model(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_words: int = MAX_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn from the rows that have a language, ``max_documents`` of them at most.

    Raises ValueError when no row has both a language and a word.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = bounded_sample(known.filter("lang is not null and text is not null"), max_documents, F.col("id"))
    words = known.select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word"))
    counts = words.filter("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # The most frequent words within their language; the limit bounds what reaches the driver.
    top = counts.join(totals, "lang").orderBy((F.col("n") / F.col("total")).desc(), "lang", "word").limit(max_words).collect()
    if not top:
        raise ValueError("no text with a known language to learn from")
    languages = sorted({r.lang for r in top})
    index = {lang: i for i, lang in enumerate(languages)}
    return LanguageModel(languages, [(r.word, index[r.lang], r.n) for r in top])


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), which replace columns of those names.

    A text that is null or has no letter gets ``und`` and 0.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType(docs.schema.fields + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.languages, UNKNOWN])
        for batch in batches:
            best, score = shared.value.predict(batch.column(batch.schema.get_field_index(text_col)))
            labels = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
            yield pa.RecordBatch.from_arrays([*batch.columns, labels, pa.array(score)], names=schema.names)

    return docs.mapInArrow(predict, schema)
