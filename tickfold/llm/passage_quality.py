"""Score the quality of texts from their passages.

Attention-based multiple-instance learning: a text is a bag of passages, and only
the text has a label.  Each passage is encoded, gated attention weighs the
passages, and the weighted sum is scored, so one bad stretch can decide a text.
The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.llm.text_codes import PrefixCodes, shingles, text_slices, word_spans
from tickfold.llm.training import Adam, balanced_sample, sigmoid

MAX_DOCUMENTS = 6_000
PASSAGE_WORDS = 80
BIGRAM_BUCKETS = 48
HIDDEN = 16
GATES = 8
STEPS = 250


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text of each passage, its features): passages of 80 words; a text without words is one empty passage."""
    n_texts = len(offsets) - 1
    text, start, end = word_spans(data, offsets)
    n_words = np.bincount(text, minlength=n_texts)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    first = np.cumsum(n_passages) - n_passages
    owner = np.repeat(np.arange(n_texts), n_passages)
    place = np.arange(len(text)) - (np.cumsum(n_words) - n_words)[text]
    passage = first[text] + place // PASSAGE_WORDS
    total = len(owner)
    size = np.maximum(np.bincount(passage, minlength=total), 1)

    codes = PrefixCodes(data).spans(start, end)
    share = lambda mask: np.bincount(passage[mask], minlength=total) / size
    head, last, before = data[start], data[end - 1], data[np.maximum(end - 2, start)]
    second = data[np.minimum(start + 1, end - 1)]
    upper = lambda b: (b >= 65) & (b <= 90)
    letter = lambda b: upper(b) | ((b >= 97) & (b <= 122)) | (b >= 128)
    same_as_last = np.zeros(len(text), dtype=bool)
    same_as_last[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    distinct = np.unique(np.stack((passage.astype(np.uint64), codes)), axis=1)[0].astype(np.int64)
    at, runs = shingles(codes, text, 5)
    order = np.lexsort((runs, text[at]))
    twice = np.zeros(len(text), dtype=bool)
    equal = (runs[order][1:] == runs[order][:-1]) & (text[at][order][1:] == text[at][order][:-1])
    twice[at[order[1:][equal]]] = twice[at[order[:-1][equal]]] = True
    dense = [
        np.log1p(size) / 5,
        np.bincount(passage, end - start, minlength=total) / size / 10,
        share(upper(head) & upper(second)),
        share(~letter(last)),
        share(~letter(last) & (last == before) & (end - start > 1)),
        share(~letter(head)),
        share((head >= 48) & (head <= 57)),
        share(same_as_last),
        np.bincount(distinct, minlength=total) / size,
        share(twice),
    ]
    bounds = np.append(start[np.flatnonzero(np.diff(passage, prepend=-1))], len(data)) if len(text) else np.zeros(1, int)
    grams = np.zeros((total, BIGRAM_BUCKETS))
    if len(text):
        # From the first word of a passage to that of the next one.
        of_byte = np.repeat(passage[np.flatnonzero(np.diff(passage, prepend=-1))], np.diff(bounds))
        pair = data[bounds[0] :].astype(np.int64)
        pair = (pair * 31 + np.append(pair[1:], 0) * 17) % BIGRAM_BUCKETS
        counts = np.bincount(of_byte * BIGRAM_BUCKETS + pair, minlength=total * BIGRAM_BUCKETS)
        grams = np.sqrt(counts.reshape(total, -1) / np.maximum(counts.reshape(total, -1).sum(axis=1, keepdims=True), 1))
    return owner, np.column_stack([*dense, grams])


def _group_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, bounds[:-1], axis=0)


@dataclass
class QualityModel:
    parameters: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray

    def forward(self, owner: np.ndarray, features: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages of consecutive texts 0, 1, ..."""
        p = self.parameters
        bounds = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(owner))
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        encoded = np.tanh(x @ p["encode"] + p["encode_bias"])
        view, gate = np.tanh(encoded @ p["view"]), sigmoid(encoded @ p["gate"])
        pull = (view * gate) @ p["attend"]
        pull = np.exp(pull - np.maximum.reduceat(pull, bounds[:-1])[owner])
        attention = pull / _group_sum(pull, bounds)[owner]
        bag = _group_sum(attention[:, None] * encoded, bounds)
        score = sigmoid(bag @ p["output"] + p["offset"][0])
        return {"x": x, "encoded": encoded, "view": view, "gate": gate, "attention": attention, "bag": bag, "score": score, "bounds": bounds}

    def gradients(self, owner: np.ndarray, layers: dict[str, np.ndarray], error: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the loss, given its slope ``error`` at each text's logit."""
        p, a, h = self.parameters, layers["attention"], layers["encoded"]
        to_bag = error[owner][:, None] * p["output"]
        to_attention = (to_bag * h).sum(axis=1)
        to_pull = a * (to_attention - _group_sum(a * to_attention, layers["bounds"])[owner])
        gated = to_pull[:, None] * p["attend"]
        to_view = gated * layers["gate"] * (1 - layers["view"] ** 2)
        to_gate = gated * layers["view"] * layers["gate"] * (1 - layers["gate"])
        to_encoded = (a[:, None] * to_bag + to_view @ p["view"].T + to_gate @ p["gate"].T) * (1 - h**2)
        return {
            "encode": layers["x"].T @ to_encoded + 1e-4 * p["encode"],
            "encode_bias": to_encoded.sum(axis=0),
            "view": h.T @ to_view,
            "gate": h.T @ to_gate,
            "attend": (layers["view"] * layers["gate"]).T @ to_pull,
            "output": layers["bag"].T @ error + 1e-4 * p["output"],
            "offset": np.array([error.sum()]),
        }

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for row, end, data, offsets in text_slices(texts):
            out[row:end] = self.forward(*passage_features(data, offsets))["score"]
        return out


def fit_quality_model(
    labelled: DataFrame, max_documents: int = MAX_DOCUMENTS,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel:
    """Learn from rows with a label of 0 or 1, about ``max_documents`` of them at most.

    Raises ValueError unless both labels occur.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows, stands_for = balanced_sample(rows, max_documents, F.col("id"), "label")
    rows = rows.orderBy("id", "text", "label").toArrow()
    label = rows["label"].to_numpy().astype(float)
    if len(set(label)) < 2:
        raise ValueError("texts of both labels are needed to learn from")
    parts = []
    for row, _, data, offsets in text_slices(rows["text"].combine_chunks()):
        owner, features = passage_features(data, offsets)
        parts.append((owner + row, features))
    owner, features = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    rng = np.random.default_rng(11)
    shape = lambda *s: rng.normal(0, 1 / np.sqrt(s[0]), s)
    parameters = {
        "encode": shape(features.shape[1], HIDDEN), "encode_bias": np.zeros(HIDDEN),
        "view": shape(HIDDEN, GATES), "gate": shape(HIDDEN, GATES), "attend": shape(GATES),
        "output": shape(HIDDEN), "offset": np.zeros(1),
    }
    model = QualityModel(parameters, features.mean(axis=0), features.std(axis=0) + 0.02)
    optimiser = Adam(parameters, 0.02)
    weight = np.where(label > 0, stands_for[1], stands_for[0])
    weight /= weight.sum()
    for _ in range(STEPS):
        layers = model.forward(owner, features)
        optimiser.update(model.gradients(owner, layers, (layers["score"] - label) * weight))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    They replace columns of those names.  A null or empty text is scored as one
    empty passage.
    """
    docs = docs.drop("score", "predicted")
    schema = T.StructType(docs.schema.fields + [T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(batch.schema.get_field_index(text_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
