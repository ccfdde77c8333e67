"""Ordinal text quality: cumulative-link regression on graded ratings.

One weight vector over hashed text features is shared by all grades; ordered
thresholds cut the resulting line into grades.  A document gets its expected grade
and the probability of reaching a chosen grade.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnlab.llm.samples import labelled_sample
from churnlab.llm.texts import add_text_columns

SLOTS = 1 << 18
SAMPLE_ROWS = 10_000
_SHAPES = [(re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0")]


def _slots_of(word: bytes) -> tuple[int, int]:
    """Hash slots of the lower-cased word and of its shape, such as ``Aa,`` or ``a***``."""
    shape = word
    for pattern, mark in _SHAPES:
        shape = pattern.sub(mark, shape)
    return zlib.crc32(word.lower()) % SLOTS, zlib.crc32(b"shape " + shape) % SLOTS


def hashed_features(text: bytes | None, known: dict[bytes, tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: square roots of frequencies.  ``known`` remembers slots between calls."""
    counts = Counter((text or b"").split())
    if len(known) > 500_000:
        known.clear()
    slots = np.empty((len(counts), 2), np.int64)
    for i, word in enumerate(counts):
        found = known.get(word)
        if found is None:
            found = known[word] = _slots_of(word)
        slots[i] = found
    n = np.fromiter(counts.values(), float, len(counts))
    slot, place = np.unique(slots, return_inverse=True)
    total = np.bincount(place.ravel(), np.repeat(n, 2))
    return slot, np.sqrt(total / max(1.0, n.sum()))


@dataclass
class OrdinalModel:
    """P(grade > grades[k]) = logistic(weights . x - thresholds[k]) with rising thresholds."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, slot: np.ndarray, value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(self.thresholds - float(self.weights[slot] @ value)))

    def expected(self, above: np.ndarray) -> float:
        return float(self.grades[0] + np.diff(self.grades) @ above)


def fit_ordinal(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 150,
                rate: float = 0.3, ridge: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood of the cumulative logistic link, by Adam steps over the whole sample.

    Thresholds are a first one plus positive gaps, so they cannot cross.
    """
    levels, grade = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        raise ValueError("ratings need at least two grades")
    ends = np.cumsum([len(s) for s, _ in features])
    slot, value = (np.concatenate([f[i] for f in features]) for i in (0, 1))
    row = np.repeat(np.arange(len(features)), np.diff(ends, prepend=0))
    share = np.array([(grade > k).mean() for k in range(len(levels) - 1)])
    first = np.log((1 - share) / share)
    state = np.concatenate([np.zeros(SLOTS), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        gaps = np.exp(state[SLOTS + 1:])
        cuts = np.concatenate([[-np.inf], state[SLOTS] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        line = np.bincount(row, value * state[slot], len(features))
        low, high = (1 / (1 + np.exp(np.clip(cuts[grade + i] - line, -50, 50))) for i in (0, 1))
        chance = np.maximum(low - high, 1e-12)
        pull_low, pull_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_row = -(pull_low - pull_high) / len(features)
        slope = np.bincount(slot, value * by_row[row], SLOTS) + ridge * state[:SLOTS]
        by_cut = np.array([(pull_low[grade == k + 1].sum() - pull_high[grade == k].sum()) / len(features)
                           for k in range(len(levels) - 1)])
        after = np.cumsum(by_cut[::-1])[::-1]
        grad = np.concatenate([slope, after[:1], after[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        state -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    cuts = state[SLOTS] + np.concatenate([[0.0], np.cumsum(np.exp(state[SLOTS + 1:]))])
    return OrdinalModel(levels.astype(float), state[:SLOTS].astype(np.float32), cuts)


def learn_grades(rated: DataFrame, text_col: str = "text", grade_col: str = "grade",
                 sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on about ``sample_rows`` rated texts at most; rows without a rating are passed over."""
    sample = labelled_sample(rated, text_col, grade_col, sample_rows)

    def start():
        known: dict = {}

        def row(text: bytes) -> tuple:
            slot, value = hashed_features(text, known)
            return slot.astype("<i4").tobytes(), value.astype("<f4").tobytes()
        return row

    fields = T.StructType([T.StructField("slots", T.BinaryType()), T.StructField("values", T.BinaryType())])
    rows = add_text_columns(sample, "text", fields, start, keep=["label"]).collect()  # bounded by sample_rows
    rows.sort(key=lambda r: (r.label, bytes(r.slots)))
    return fit_ordinal([(np.frombuffer(r.slots, "<i4"), np.frombuffer(r["values"], "<f4")) for r in rows],
                       np.array([r.label for r in rows]))


def grade_texts(docs: DataFrame, model: OrdinalModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``expected_grade`` and ``tail_probability``, the chance of the highest grade.

    A null text is graded as an empty one, by the thresholds alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SLOTS numbers

    def start():
        known: dict = {}
        model = shared.value

        def row(text: bytes | None) -> tuple:
            above = model.above(*hashed_features(text, known))
            return model.expected(above), float(above[-1])
        return row

    fields = T.StructType([T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("tail_probability", T.DoubleType())])
    return add_text_columns(docs, text_col, fields, start, keep)
