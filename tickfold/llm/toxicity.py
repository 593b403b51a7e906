"""A convolutional classifier of toxic texts.

A word's embedding is the sum of two hashed vectors, of the word and of its first
letters.  Filters over one, two and three words, and the maximum of each over the
text, feed a logistic output.  Everything is trained in numpy on a bounded sample
of labelled texts: the first embedding dimension starts as the smoothed log odds of
a word in one half of the sample, and all weights are trained on the other half.

Scores are calibrated by language, told from the text itself: 0.5 stands for the
threshold that suits the language best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.language_id import LanguageModel
from tickfold.llm.tables import staged
from tickfold.llm.text_codes import PrefixCodes, text_slices, word_spans
from tickfold.llm.training import Adam, balanced_sample, sigmoid

MAX_DOCUMENTS = 8_000
MAX_WORDS = 4_000_000
BUCKETS = 1 << 16
PREFIX_BYTES = 6
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 4
# A language with fewer toxic texts in the sample shares the common threshold.
MIN_TOXIC = 15
_SHARES = 1 << 20

_BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, text of each word, its two embedding rows) slice by slice."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    for row, end, data, offsets in text_slices(texts):
        text, start, stop = word_spans(data, offsets, _BETWEEN[data])
        codes = PrefixCodes(data)
        words = codes.spans(start, stop) % np.uint64(BUCKETS)
        heads = codes.spans(start, np.minimum(stop, start + PREFIX_BYTES)) % np.uint64(BUCKETS) + np.uint64(BUCKETS)
        yield row, end, text, np.stack((words, heads), axis=1).astype(np.int32)


@dataclass
class ToxicityModel:
    parameters: dict[str, np.ndarray]
    languages: LanguageModel
    thresholds: np.ndarray  # one for each language, and a last one for texts without letters

    def __post_init__(self):
        # What each bucket adds to each filter at each place: convolution by lookup.
        vectors = self.parameters["vectors"]
        self.lookup = {w: [vectors @ f for f in self.parameters[f"filters{w}"]] for w in WIDTHS}

    def slice_scores(self, text: np.ndarray, buckets: np.ndarray, n_texts: int) -> np.ndarray:
        """Uncalibrated scores of texts given as the text and the buckets of each word."""
        peaks, p = [], self.parameters
        for width in WIDTHS:
            n = max(len(text) - width + 1, 0)
            inside = np.flatnonzero(text[:n] == text[width - 1 :]) if n else np.zeros(0, dtype=np.int64)
            value = np.zeros((len(inside), FILTERS), dtype=np.float32)
            for k, table in enumerate(self.lookup[width]):
                value += table[buckets[inside + k, 0]] + table[buckets[inside + k, 1]]
            peak = np.zeros((n_texts, FILTERS))
            if len(inside):
                first = np.flatnonzero(np.diff(text[inside], prepend=-1))
                peak[text[inside[first]]] = np.maximum.reduceat(value, first, axis=0) + p[f"bias{width}"]
            peaks.append(np.maximum(peak, 0))
        return sigmoid(np.concatenate(peaks, axis=1) @ p["output"] + p["offset"][0])

    def raw_scores(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for row, end, text, buckets in word_buckets(texts):
            scores[row:end] = self.slice_scores(text, buckets, end - row)
        return scores

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated scores, 0 to 1; at least 0.5 means toxic."""
        raw = self.raw_scores(texts)
        limit = self.thresholds[self.languages.predict(texts)[0]]
        return np.where(raw < limit, 0.5 * raw / limit, 0.5 + 0.5 * (raw - limit) / (1 - limit))


def _log_odds(text: np.ndarray, buckets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Smoothed log odds of a toxic text given each bucket, less those of any text."""
    share = np.clip(toxic.mean(), 0.01, 0.99)
    odds = np.zeros(2 * BUCKETS)
    for column in range(2):
        pairs = np.unique(text.astype(np.int64) * 2 * BUCKETS + buckets[:, column])
        bucket, bad = pairs % (2 * BUCKETS), toxic[pairs // (2 * BUCKETS)] > 0
        yes = np.bincount(bucket[bad], minlength=2 * BUCKETS)
        no = np.bincount(bucket[~bad], minlength=2 * BUCKETS)
        odds += np.where(yes + no > 0, np.log((yes + 4 * share) / (no + 4 * (1 - share)) * (1 - share) / share), 0)
    return odds


def _train(text: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, odds: np.ndarray) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.05, (2 * BUCKETS, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = odds
    small: dict[str, np.ndarray] = {"output": np.full(FILTERS * len(WIDTHS), 0.3), "offset": np.array([-2.0])}
    for width in WIDTHS:
        filters = rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS))
        filters[:, 0, :] = np.abs(filters[:, 0, :]) + 0.6 / width
        small[f"filters{width}"], small[f"bias{width}"] = filters.astype(np.float32), np.full(FILTERS, -1.0)
    optimiser = Adam(small, 0.02)
    bounds = np.searchsorted(text, np.arange(len(toxic) + 1))
    weight = np.where(toxic > 0, 0.5 / max(toxic.mean(), 0.01), 0.5 / max(1 - toxic.mean(), 0.01))
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(toxic)), -(-len(toxic) // 64)):
            words = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch])
            owner = np.repeat(np.arange(len(batch)), bounds[batch + 1] - bounds[batch])
            rows = buckets[words]
            x = vectors[rows[:, 0]] + vectors[rows[:, 1]]
            peaks, places = [], []
            for width in WIDTHS:
                n = max(len(owner) - width + 1, 0)
                inside = np.flatnonzero(owner[:n] == owner[width - 1 :]) if n else np.zeros(0, dtype=np.int64)
                value = sum(x[inside + k] @ small[f"filters{width}"][k] for k in range(width)) + small[f"bias{width}"]
                peak, place = np.zeros((len(batch), FILTERS)), np.zeros((len(batch), FILTERS), dtype=np.int64)
                if len(inside):
                    first = np.flatnonzero(np.diff(owner[inside], prepend=-1))
                    peak[owner[inside[first]]] = np.maximum.reduceat(value, first, axis=0)
                    for f in range(FILTERS):
                        at = np.flatnonzero(value[:, f] == peak[owner[inside], f])[::-1]
                        place[owner[inside[at]], f] = inside[at]  # the first place of the maximum is written last
                peaks.append(peak)
                places.append(place)
            features = np.maximum(np.concatenate(peaks, axis=1), 0)
            error = (sigmoid(features @ small["output"] + small["offset"][0]) - toxic[batch]) * weight[batch] / len(batch)
            gradients = {"output": features.T @ error + 1e-4 * small["output"], "offset": np.array([error.sum()])}
            back = error[:, None] * small["output"] * (features > 0)
            for j, width in enumerate(WIDTHS):
                part, filters = back[:, j * FILTERS : (j + 1) * FILTERS], small[f"filters{width}"]
                slope = np.zeros_like(filters)
                for k in range(width):
                    for f in range(FILTERS):
                        live = np.flatnonzero(part[:, f])
                        at, pull = places[j][live, f] + k, part[live, f]
                        slope[k, :, f] = pull @ x[at]
                        step = (-0.5 * pull[:, None] * filters[k, :, f]).astype(np.float32)
                        for column in range(2):
                            np.add.at(vectors, rows[at, column], step)
                gradients[f"filters{width}"], gradients[f"bias{width}"] = slope, part.sum(axis=0)
            optimiser.update(gradients)
    return {**small, "vectors": vectors}


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The cut between scores with the best F1 on the given texts, each counted by its weight."""
    order = np.argsort(-scores)
    hits = np.cumsum((toxic * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + max(hits[-1], 1e-9))
    cut = int(np.argmax(f1))
    below = scores[order[cut + 1]] if cut + 1 < len(order) else 0.0
    return float(np.clip((scores[order[cut]] + below) / 2, 0.02, 0.98))


def _hashed(rows: DataFrame, languages: LanguageModel) -> DataFrame:
    """(id, label, lang, words) of (id, label, text): the language's number and the word buckets, without the text."""
    schema = T.StructType([rows.schema["id"], rows.schema["label"], T.StructField("lang", T.LongType()), T.StructField("words", T.BinaryType())])
    shared = rows.sparkSession.sparkContext.broadcast(languages)

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words = batch.column(2), []
            for row, end, text, buckets in word_buckets(texts):
                bounds = np.searchsorted(text, np.arange(end - row + 1))
                words.extend(buckets[a:b].tobytes() for a, b in zip(bounds, bounds[1:]))
            columns = [batch.column(0), batch.column(1), pa.array(shared.value.predict(texts)[0], pa.int64()), pa.array(words, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.select("id", "label", "text").mapInArrow(hash_words, schema)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, languages: LanguageModel, max_documents: int = MAX_DOCUMENTS, max_words: int = MAX_WORDS,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """Learn from the texts of ``docs`` with a label of 0 or 1 in ``labels``.

    About ``max_documents`` texts and ``max_words`` words are taken at most.  The sample is
    drawn from the labels, so texts are joined with a small table and never shuffled, and
    only hashed words reach the driver, 8 bytes each.  Raises ValueError unless both
    labels occur.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    chosen, stands_for = balanced_sample(chosen, max_documents, F.col("id"), "label")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    hashed = staged(_hashed(texts.join(staged(chosen, "labels"), "id"), languages), "hashed-words")
    n_words = (hashed.agg(F.sum(F.length("words"))).first()[0] or 0) / 8
    if n_words > max_words:
        # Every document has the same chance to stay, so what it stands for keeps its proportions.
        share = F.pmod(F.xxhash64(F.lit("words"), "id"), F.lit(_SHARES)) / _SHARES
        hashed = hashed.filter(share < max_words / n_words)
    rows = hashed.orderBy("id", "label", "words").toArrow()
    toxic, lang = rows["label"].to_numpy().astype(float), rows["lang"].to_numpy()
    if len(set(toxic)) < 2:
        raise ValueError("toxic and other texts are both needed to learn from")
    sizes = np.array([len(w.as_buffer()) // 8 for w in rows["words"]])
    text = np.repeat(np.arange(len(toxic), dtype=np.int32), sizes)
    buckets = np.concatenate([np.frombuffer(w.as_buffer(), dtype=np.int32) for w in rows["words"]]).reshape(-1, 2)
    del rows
    # Alternate rows, so that each half has a share of both labels.
    half = np.zeros(len(toxic), dtype=bool)
    for label in (0, 1):
        half[np.flatnonzero(toxic == label)[::2]] = True

    def part(side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number = (np.cumsum(side) - 1).astype(np.int32)
        own = side[text]
        return number[text[own]], buckets[own], toxic[side]

    odds = _log_odds(*part(half))
    other = ~half if len(set(toxic[~half])) == 2 else np.ones(len(toxic), dtype=bool)
    text, buckets, toxic = part(other)
    lang = lang[other]
    model = ToxicityModel(_train(text, buckets, toxic, odds), languages, np.full(len(languages.languages) + 1, 0.5))
    scores, bounds = np.zeros(len(toxic)), np.searchsorted(text, np.arange(len(toxic) + 1))
    for row in range(0, len(toxic), 100):
        end = min(row + 100, len(toxic))
        own = slice(bounds[row], bounds[end])
        scores[row:end] = model.slice_scores(text[own] - row, buckets[own], end - row)
    weights = np.where(toxic > 0, stands_for[1], stands_for[0])
    model.thresholds[:] = _best_threshold(scores, toxic, weights)
    for k in range(len(languages.languages)):
        if toxic[lang == k].sum() >= MIN_TOXIC:
            model.thresholds[k] = _best_threshold(scores[lang == k], toxic[lang == k], weights[lang == k])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), replacing columns of those names.

    A null or empty text scores as one without toxic words.
    """
    docs = docs.drop("score", "predicted")
    schema = T.StructType(docs.schema.fields + [T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(batch.schema.get_field_index(text_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
