"""Toxicity severity by cumulative-link ordinal regression.

Grades are whole numbers from 0 (harmless) upwards. The model gives each text one number, a
weighted sum of its distinct character n-grams, and compares it with one threshold between each two
neighbouring grades: all thresholds share the weights. The result is the expected grade and
the most probable one. Weights come from about ``per_grade`` labelled texts of each grade,
weighted by how many texts the grade really has.

Null and empty texts get the lowest grade. Texts without a grade are not
learned from; texts labelled twice count twice. With fewer than two grades to learn from, all
severities equal that grade, or 0 without any.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstats.llm.arrays import add_columns, owners
from coverstats.llm.linear import FollowTheLeader, bounded_sample, examples, grams

ORDERS, BITS = (5,), 20
#: Labelled texts of each grade that the weights are learned from.
PER_GRADE = 2000


class SeverityModel(NamedTuple):
    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, column: pa.Array) -> np.ndarray:
        (found,), offsets = grams(column, ORDERS, BITS)
        once = np.unique(owners(offsets) << BITS | found)
        score = np.bincount(once >> BITS, self.weights[once & ((1 << BITS) - 1)], len(column))
        found = _probabilities(score, self.thresholds)
        found[np.diff(offsets) == 0] = np.arange(len(self.grades)) == 0
        return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _probabilities(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade: differences of the chances to stay below its thresholds."""
    below = _sigmoid(thresholds[None, :] - score[:, None])
    return np.diff(np.pad(below, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1))), axis=1)


def fit(
    docs: DataFrame, grades: DataFrame, grade: str = "grade", id_column: str = "doc_id", text: str = "text", per_grade: int = PER_GRADE, epochs: int = 4
) -> SeverityModel:
    """Learn from the texts of ``docs`` that ``grades`` has a grade for.

    The sample is drawn from the grades, so it is small enough to be sent to every task, and the
    texts stay where they are.
    """
    known = grades.select(F.col(id_column).alias("id"), F.col(grade).cast("int").alias("label")).where("id is not null and label is not null")
    picked, counts = bounded_sample(known, "label", per_grade, "id")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(picked), "id")
    levels = np.array(sorted(counts), np.float64)
    if len(levels) < 2:
        return SeverityModel(levels if len(levels) else np.zeros(1), np.zeros(1 << BITS, np.float32), np.zeros(0))
    data = examples(sample, "label", ORDERS, BITS, relative=False)
    share = np.array([counts[int(g)] / min(counts[int(g)], per_grade) for g in levels])
    data = data._replace(value=np.minimum(data.value, 1), label=np.searchsorted(levels, data.label))
    share /= share[data.label].mean() if len(data.label) else 1  # step sizes and penalties act alike at every table size
    leader = FollowTheLeader((1 << BITS,), rate=0.1, l1=1.0, l2=0.1)
    total = np.cumsum([counts[int(g)] for g in levels]) / sum(counts.values())
    thresholds = np.log(total[:-1] / (1 - total[:-1]))
    for epoch in range(epochs):
        for row, index, value, label in data.batches(np.random.RandomState(epoch).permutation(len(data.label)), 32):
            score = np.bincount(row, leader.weights(index) * value, len(label))
            below = np.pad(_sigmoid(thresholds[None, :] - score[:, None]), ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
            slope = below * (1 - below)
            at = np.arange(len(label))
            weight = share[label] / np.maximum(below[at, label + 1] - below[at, label], 1e-9)
            upper, lower = slope[at, label + 1] * weight, slope[at, label] * weight
            used, place = np.unique(index, return_inverse=True)
            leader.step(used, np.bincount(place, (upper - lower)[row] * value, len(used)))
            move = np.bincount(label, upper, len(levels))[:-1] - np.bincount(label, lower, len(levels))[1:]
            thresholds = np.maximum.accumulate(thresholds + 0.02 * move / len(label))
    return SeverityModel(levels, leader.weights().astype(np.float32), thresholds)


def severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity``, the expected grade, and ``grade``, the most probable one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(column: pa.Array) -> dict[str, pa.Array]:
        model = shared.value
        found = model.grade_probabilities(column)
        return {"severity": pa.array(found @ model.grades), "grade": pa.array(model.grades[found.argmax(axis=1)].astype(np.int32))}

    return add_columns(docs, kernel, "severity double, grade int", text)
