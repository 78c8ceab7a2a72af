"""Grade documents by an ordinal regression on rated examples.

One set of weights over hashed words gives every text a score; ordered
thresholds turn the score into the probability of each grade or better.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.llm.boosting import logistic
from pricefold.llm.shingles import WordHashes, letters_and_digits

SLOTS = 2**18
# Rated documents that the driver fits the weights on.
SAMPLE = 8_000
# Least slope that moves a weight away from zero, times the root of the number of
# examples: what a word without any bearing on the grade shows by chance.
PRUNED = 0.2


def marks(word: bytes) -> bytes:
    """What a word has besides letters and digits."""
    return "".join(c for c in word.decode("utf-8", "replace") if not c.isalnum()).encode()


class Traits:
    """Hashed features of a text: its words, their marks, and how often words repeat."""

    def __init__(self):
        self.words, self.marks = WordHashes(letters_and_digits), WordHashes(marks)

    def of(self, text: bytes | None) -> np.ndarray:
        words = np.sort(self.words.of(text or b""))
        distinct = words[np.diff(words, prepend=np.uint64(0)) != 0]
        variety = 8 * len(distinct) // (len(words) + 1) if len(words) > 8 else 8
        both = np.concatenate([distinct, np.unique(self.marks.of(text or b"")) + np.uint64(1)])
        return np.append((both >> np.uint64(40)) % np.uint64(SLOTS - 16), np.uint64(SLOTS - 16 + variety)).astype(np.int32)


class OrdinalRegression:
    """P(grade >= k) = logistic(score - threshold k), with thresholds in ascending order."""

    def __init__(self, grades: int):
        self.weights = np.zeros(SLOTS)
        self.thresholds = np.linspace(-1, 1, grades - 1)

    def fit(self, traits: list[np.ndarray], grades: np.ndarray, steps: int = 300, rate: float = 0.5) -> OrdinalRegression:
        """Full-batch descent with a step of its own for each weight (Adagrad).

        In the first half of the steps, weights whose slope stays under ``PRUNED``
        are held at zero, so words that only a few rated documents have are not
        learnt by heart; the second half fits the weights that are left.
        """
        if not traits:
            return self
        slots, sizes = np.concatenate(traits), np.array([len(t) for t in traits])
        row = np.repeat(np.arange(len(traits)), sizes)
        share = np.bincount(grades, minlength=len(self.thresholds) + 1) / len(grades)
        balance = 1 / np.maximum(share, 0.02)[grades]
        balance /= balance.sum()
        passed = grades[:, None] > np.arange(len(self.thresholds))
        squares, moved = np.full(SLOTS, 1e-12), np.full(len(self.thresholds), 1e-12)
        for number in range(steps):
            held = self.weights == 0 if number >= steps // 2 else np.zeros(SLOTS, bool)
            pruned = PRUNED / len(traits) ** 0.5 if number < steps // 2 else 0
            score = np.bincount(row, self.weights[slots], len(traits))
            error = (logistic(score[:, None] - self.thresholds) - passed) * balance[:, None]
            slope = np.bincount(slots, error.sum(axis=1)[row], SLOTS)
            squares += slope**2
            step = rate / np.sqrt(squares)
            moved_to = self.weights - step * slope
            self.weights = np.sign(moved_to) * np.maximum(np.abs(moved_to) - step * pruned, 0)
            self.weights[held] = 0
            turn = -error.sum(axis=0)
            moved += turn**2
            self.thresholds = np.sort(self.thresholds - rate * turn / np.sqrt(moved))
        # Rare grades weighed as much as common ones so far; now the chances get their true level.
        score = np.bincount(row, self.weights[slots], len(traits))
        for _ in range(steps):
            error = logistic(score[:, None] - self.thresholds) - passed
            self.thresholds = np.sort(self.thresholds + error.mean(axis=0))
        return self

    def tails(self, traits: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on, or better."""
        return logistic(self.weights[traits].sum() - self.thresholds)


def traits_column(text: Column) -> Column:
    state: list[Traits] = []

    def find(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(Traits())
        return pa.array([state[0].of(t) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.int32()))

    return F.arrow_udf(find, "array<int>")(text)


def train(docs: DataFrame, ratings: DataFrame, grades: int, doc_id: str = "doc_id", text: str = "text",
          sample: int = SAMPLE) -> OrdinalRegression:
    """Fit on at most ``sample`` rated documents, drawn by a hash of the id.

    ``ratings`` holds ``doc_id, grade`` with grades from 0 to ``grades - 1``; rows
    without an id or grade are left out.
    """
    rated = ratings.where(F.col(doc_id).isNotNull() & F.col("grade").isNotNull()).select(doc_id, "grade")
    chosen = rated.orderBy(F.xxhash64(doc_id), "grade").limit(sample)
    rows = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(doc_id, "grade", traits_column(F.col(text)).alias("traits"))
    found = sorted(rows.collect(), key=lambda row: (row[doc_id], row["grade"]))
    return OrdinalRegression(grades).fit(
        [np.array(row["traits"]) for row in found], np.array([row["grade"] for row in found], int)
    )


def scorer(model: Broadcast) -> Callable[[pa.Array], pa.Array]:
    state: list[Traits] = []

    def score(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(Traits())
        rows = [model.value.tails(state[0].of(t)) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(rows, pa.list_(pa.float64()))

    return score


def tail_chances(text: Column, model: OrdinalRegression, docs: DataFrame) -> Column:
    """Array of the probabilities of grade 1 or better, grade 2 or better, and so on.

    Their sum is the expected grade.  A null text is graded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return F.arrow_udf(scorer(shared), "array<double>").asNondeterministic()(text)
