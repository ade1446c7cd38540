"""Language identification with a sparse multinomial logistic regression.

Features are character n-grams weighted by TF-IDF. The inverse document frequencies cover all
learning texts; the weights are learned from about ``per_language`` texts of each language,
with follow-the-regularised-leader and elastic-net penalties. A part of these texts is held
back to fit a temperature, so that the reported probabilities match how often they are right.

A text that is null or has no letter gets ``und`` with score 0. Texts without a known language
are not learned from. Without any text to learn from, every prediction is ``und``. Equal texts
get equal predictions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstats.llm.arrays import add_columns
from coverstats.llm.linear import FollowTheLeader, bounded_sample, document_frequencies, examples, grams, inverse_frequencies, smallest

ORDERS, BITS = (1, 2, 3), 16
UNKNOWN = "und"
#: Texts of each language that the weights are learned from.
PER_LANGUAGE = 800
_SCALE = 100.0


class LanguageModel(NamedTuple):
    languages: list[str]
    #: A row for each n-gram bucket, a column for each language; inverse frequencies included.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        found, offsets = grams(column, ORDERS, BITS)
        size = np.maximum(np.diff(offsets), 1)[:, None]
        scores = np.zeros((len(column), len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            total = sum(self.weights[g] for g in found)
            scores[full] = np.add.reduceat(total, offsets[full], axis=0, dtype=np.float64)
        return _softmax((scores / size + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, language: str = "lang", text: str = "text", per_language: int = PER_LANGUAGE, epochs: int = 4) -> LanguageModel:
    """Learn from the texts of ``docs`` whose language is known."""
    known = docs.select(F.col(text).alias("text"), F.col(language).alias("label")).where("text is not null and label is not null")
    sample, counts = bounded_sample(known, "label", per_language)
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0)
    inverse = inverse_frequencies(*document_frequencies(known, ORDERS, BITS))
    data = examples(sample, "label", ORDERS, BITS, relative=True)
    data = data._replace(value=data.value * inverse[data.index] * _SCALE, label=np.searchsorted(languages, data.label))
    order = np.random.RandomState(0).permutation(len(data.label))
    held, learned = np.split(order, [len(order) // 5])
    leader = FollowTheLeader((1 << BITS, len(languages)), rate=0.3, l1=0.02, l2=0.01)
    bias = FollowTheLeader((1, len(languages)), rate=0.1, l1=0.0, l2=0.0)

    def scores(row: np.ndarray, index: np.ndarray, value: np.ndarray, size: int) -> np.ndarray:
        parts = leader.weights(index) * value[:, None]
        return np.stack([np.bincount(row, p, size) for p in parts.T], axis=1) + bias.weights()

    for epoch in range(epochs):
        for row, index, value, label in data.batches(np.random.RandomState(epoch).permutation(learned), 32):
            error = _softmax(scores(row, index, value, len(label)))
            error[np.arange(len(label)), label] -= 1
            used, place = np.unique(index, return_inverse=True)
            parts = error[row] * value[:, None] / len(label)
            leader.step(used, np.stack([np.bincount(place, p, len(used)) for p in parts.T], axis=1))
            bias.step(np.zeros(1, int), error.mean(axis=0, keepdims=True))
    judged = [(scores(row, index, value, len(label)), label) for row, index, value, label in data.batches(held, 64)]
    temperature = 1.0
    if judged:
        raw, label = (np.concatenate(x) for x in zip(*judged, strict=True))
        temperature = float(np.exp(smallest(lambda t: -np.log(_softmax(raw / np.exp(t))[np.arange(len(label)), label] + 1e-12).mean(), -3.0, 3.0)))
    weights = leader.weights() * inverse[:, None] * _SCALE
    return LanguageModel(languages, weights.astype(np.float32), bias.weights()[0], temperature)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(column: pa.Array) -> dict[str, pa.Array]:
        model = shared.value
        if not model.languages:
            return {"lang_pred": pa.array([UNKNOWN] * len(column)), "score": pa.array(np.zeros(len(column)))}
        found = model.probabilities(column)
        best = found.argmax(axis=1)
        return {"lang_pred": pa.array(np.array(model.languages, object)[best]), "score": pa.array(found.max(axis=1))}

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return add_columns(docs, kernel, "lang_pred string, score double", text).withColumns(
        {"lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(has_letter, F.col("score")).otherwise(0.0)}
    )
