"""Language identification of mixed texts.

Every word gets a likelihood under each language from hashed byte trigrams.
Expectation-maximisation estimates the document's language proportions, and
languages are added while the penalised likelihood improves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.llm.samples import labelled_sample
from churnlab.llm.texts import add_text_columns

SLOTS = 1 << 16
SAMPLE_ROWS = 20_000
UNDETERMINED = "und"
# letters stay, other ASCII characters part words
_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def word_trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of the byte trigrams of a lower-cased text, and where each word's first one stands."""
    data = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    return (grams * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64), np.flatnonzero(data[:-2] == 32)


@dataclass
class LanguageModel:
    """Natural logarithms of trigram probabilities, one column per language."""

    languages: list[str]
    table: np.ndarray

    def mixture(self, text: bytes, rounds: int = 12) -> dict[str, float]:
        """Proportions of the languages of a text, most frequent first; empty if it has no words."""
        slots, starts = word_trigrams(text)
        if not len(starts):
            return {}
        score = np.add.reduceat(self.table[slots], starts, axis=0)
        top = score.max(axis=1)
        fit = np.exp(score - top[:, None])
        share = self._proportions(fit, np.full(len(self.languages), 1 / len(self.languages)), 3)
        order = np.argsort(-share, kind="stable")
        best = None
        for k in range(1, len(order) + 1):
            part = fit[:, order[:k]]
            start = np.maximum(share[order[:k]], 1e-6)
            shares = self._proportions(part, start / start.sum(), rounds) if k > 1 else np.ones(1)
            value = np.log(np.maximum(part @ shares, 1e-300)).sum() - k * np.log(len(starts) + 1)
            if best is not None and value <= best[0]:
                break
            best = value, order[:k], shares
        _, chosen, shares = best
        return {self.languages[i]: float(p) for p, i in sorted(zip(shares.tolist(), chosen.tolist()), reverse=True)}

    @staticmethod
    def _proportions(fit: np.ndarray, share: np.ndarray, rounds: int) -> np.ndarray:
        """Expectation-maximisation of the proportions with fixed word likelihoods."""
        for _ in range(rounds):
            part = fit * share
            new = (part / np.maximum(part.sum(axis=1, keepdims=True), 1e-300)).mean(axis=0)
            done = np.abs(new - share).max() < 1e-4
            share = new
            if done:
                break
        return share


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS,
                    smoothing: float = 0.1) -> LanguageModel:
    """Trigram probabilities from about ``sample_rows`` labelled texts at most; rows without a language are passed over."""
    sample = labelled_sample(labelled, text_col, lang_col, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                slots, _ = word_trigrams(text.as_py())
                counts.setdefault(lang, np.zeros(SLOTS, np.int64))
                np.add.at(counts[lang], slots, 1)
        for lang, count in counts.items():
            slot = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot), pa.array(count[slot])],
                                             names=["lang", "slot", "n"])

    counted = sample.select(F.lower("text").cast("binary"), F.col("label").cast("string")).mapInArrow(
        run, "lang string, slot long, n long")
    rows = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()  # SLOTS rows a language at most
    languages = sorted(rows.lang.unique())
    if not languages:
        raise ValueError("no text with a language to learn from")
    table = np.full((SLOTS, len(languages)), smoothing)
    np.add.at(table, (rows.slot.to_numpy(), np.searchsorted(languages, rows.lang)), rows.n.to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred``, ``score`` (its proportion) and ``mixture`` (all proportions).

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # the letter test and lower-casing cover all scripts, so they run in Spark on the whole text
    text = F.col(f"`{text_col}`")
    source = docs.withColumn("__lettered", F.when(text.rlike(r"\p{L}"), F.lower(text)))

    def start():
        model = shared.value

        def row(text: bytes | None) -> tuple:
            mixture = model.mixture(text) if text else {}
            if not mixture:
                return UNDETERMINED, 0.0, {}
            lang, share = next(iter(mixture.items()))
            return lang, min(1.0, share), mixture
        return row

    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("mixture", T.MapType(T.StringType(), T.DoubleType()))])
    return add_text_columns(source, "__lettered", fields, start, docs.columns if keep is None else keep)
