"""Toxicity scores from a learned lexicon, misspellings included.

Terms that mark toxic texts are learned from labels and kept in a trie.  A
Levenshtein automaton of each unseen word walks the trie, so a term with one slip
is found without comparing the word with every term.  The words around a hit tell
quotation from abuse: a quoted hit counts for less.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.llm.samples import labelled_sample
from churnlab.llm.texts import add_text_columns

SAMPLE_ROWS = 20_000
WORD = re.compile(r"[^\W\d_]+")
SPELLED = re.compile(r"[^\W\d_]+(?:(?:[\d_]|[^\w\s])[^\W\d_]+)*")  # also words with a digit or symbol for a letter
STEM_LETTERS = range(4, 8)
SHORTEST_MISSPELT = 5
WINDOW = 6
QUOTED_SHARE = 0.25
_OPEN, _CLOSE = set("\"'“‘«„"), set("\"'”’»“")
_END = ""


class Lexicon:
    """A trie of terms; a term that ends in ``*`` is a stem and matches every word that begins with it."""

    def __init__(self, terms: list[str]):
        self.terms = sorted(terms)
        self.trie: dict = {}
        for term in self.terms:
            node = self.trie
            for letter in term.rstrip("*"):
                node = node.setdefault(letter, {})
            node.setdefault(_END, set()).add("*" if term.endswith("*") else "")
        whole = [t for t in self.terms if not t.endswith("*") and len(t) >= SHORTEST_MISSPELT]
        # one slip leaves the first or the second half of a term as it was, or swaps the letters where they meet
        self.heads = {h for t in whole for n in [len(t) // 2] for h in (t[:n], t[:n - 1] + t[n])}
        self.tails = {t[len(t) // 2:] for t in whole}
        self.head_sizes, self.tail_sizes = ({len(h) for h in s} for s in (self.heads, self.tails))

    def exact(self, word: str) -> bool:
        node = self.trie
        for letter in word:
            if "*" in node.get(_END, ()):
                return True
            node = node.get(letter)
            if node is None:
                return False
        return bool(node.get(_END))

    def misspelt(self, word: str, slips: int = 1) -> bool:
        """Whether the word is within ``slips`` edits of a whole term, by walking automaton and trie together.

        Two neighbouring letters that changed places are one edit.  A state is the place in the word, the
        slips so far, and whether the letter at that place is still to come after the one behind it.
        """
        if len(word) < SHORTEST_MISSPELT - 1 or not (
                any(word[:n] in self.heads for n in self.head_sizes) or any(word[-n:] in self.tails for n in self.tail_sizes)):
            return False
        waiting = [(self.trie, 0, self._closure({(0, 0, False)}, len(word), slips))]
        while waiting:
            node, depth, states = waiting.pop()
            if depth >= SHORTEST_MISSPELT and "" in node.get(_END, ()) and any(at == len(word) for at, _, _ in states):
                return True
            for letter, child in node.items():
                if letter == _END:
                    continue
                moved = {(at + 1 + late, used, False) for at, used, late in states if at < len(word) and word[at] == letter}
                for at, used, late in states:
                    if used < slips and not late:
                        moved.add((at, used + 1, False))
                        if at < len(word):
                            moved.add((at + 1, used + 1, False))
                        if word[at + 1:at + 2] == letter:
                            moved.add((at, used + 1, True))
                if moved:
                    waiting.append((child, depth + 1, self._closure(moved, len(word), slips)))
        return False

    @staticmethod
    def _closure(states: set, length: int, slips: int) -> set:
        """Also the states reached by passing over letters of the word."""
        return states | {(at + n, used + n, False) for at, used, late in states if not late
                         for n in range(1, slips - used + 1) if at + n <= length}


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    innocent: set[str] = field(default_factory=set)
    bias: float = -3.0
    slope: float = 4.0

    def start(self):
        """A function from text to weighted hits and counts; it remembers judged words between calls."""
        judged: dict[str, int] = {}

        def judge(word: str) -> int:
            parts = WORD.findall(word)
            if len(parts) > 1 and any(map(kind_of, parts)):
                return 0  # the parts count by themselves
            if len(parts) == 1 and self.lexicon.exact(word):
                return 2
            return int(word not in self.innocent and self.lexicon.misspelt(word))

        def kind_of(word: str) -> int:
            kind = judged.get(word)
            if kind is None:
                kind = judged[word] = judge(word)
            return kind

        def strength(text: str) -> tuple[float, int, int, int]:
            low = text.lower()
            if len(judged) > 500_000:
                judged.clear()
            spelled = set(SPELLED.findall(low))
            found = {w for w in spelled if kind_of(w)}
            found |= {p for w in spelled if w not in found and not w.isalpha() for p in WORD.findall(w) if kind_of(p)}
            if not found:
                return 0.0, 0, 0, 0
            tokens = list(WORD.finditer(low))
            place = {token.start(): i for i, token in enumerate(tokens)}
            hits = [(i, i) for i, token in enumerate(tokens) if token[0] in found]
            hits += [(i, i + len(parts) - 1) for m in SPELLED.finditer(low) if m[0] in found and not m[0].isalpha()
                     for i, parts in [(place[m.start()], WORD.findall(m[0]))] if len(parts) > 1]
            total, exact, misspelt, quoted = 0.0, 0, 0, 0
            for first, last in hits:
                start, end = tokens[first].start(), tokens[last].end()
                word = low[start:end]
                before = low[tokens[max(0, first - WINDOW)].start():start]
                after = low[end:tokens[min(len(tokens) - 1, last + WINDOW)].end()]
                in_quotes = is_quoted(before, after)
                exact += judged[word] == 2
                misspelt += judged[word] == 1
                quoted += in_quotes
                total += QUOTED_SHARE if in_quotes else 1.0
            return total, exact, misspelt, quoted
        return strength

    def score(self, strength: float) -> float:
        return 1 / (1 + math.exp(-(self.bias + self.slope * math.log1p(strength))))


def is_quoted(before: str, after: str) -> bool:
    """Whether the nearest quotation marks on both sides open before the place and close after it."""
    opened = next((i for i in range(len(before) - 1, -1, -1)
                   if before[i] in _OPEN | _CLOSE and not (0 < i < len(before) - 1 and before[i - 1].isalpha() and before[i + 1].isalpha())), -1)
    closed = next((i for i, c in enumerate(after)
                   if c in _OPEN | _CLOSE and not (0 < i < len(after) - 1 and after[i - 1].isalpha() and after[i + 1].isalpha())), -1)
    return (opened >= 0 and before[opened] in _OPEN and (opened == 0 or not before[opened - 1].isalnum())
            and closed >= 0 and after[closed] in _CLOSE and (closed == len(after) - 1 or not after[closed + 1].isalnum()))


def _terms_of(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return {w for w in words if len(w) > 2} | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}


def _candidates(sample: DataFrame, least_texts: int, least_share: float) -> list[str]:
    """Terms in at least ``least_texts`` toxic texts that hardly occur elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, all_ = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                terms = _terms_of(text.as_py())
                all_.update(terms)
                if label:
                    toxic.update(terms)
            yield pa.RecordBatch.from_arrays([pa.array(all_, pa.string()), pa.array([toxic[t] for t in all_], pa.int64()),
                                              pa.array(all_.values(), pa.int64())], names=["term", "toxic", "texts"])

    counted = sample.mapInArrow(run, "term string, toxic long, texts long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    return [r.term for r in counted.filter((F.col("toxic") >= least_texts) & (F.col("toxic") >= least_share * F.col("texts"))
                                           ).select("term").collect()]


def _choose(texts: list[list[str]], least_gain: float) -> list[str]:
    """Pick terms that cover the toxic texts, each text counting half as much for every term it already has.

    Rare words of a text that was copied often are passed over, as its toxic terms cover it first.
    """
    having, weight, chosen = defaultdict(list), np.ones(len(texts)), []
    for i, terms in enumerate(texts):
        for term in terms:
            having[term].append(i)
    places = {t: np.array(i) for t, i in having.items()}
    while places:
        gains = {t: weight[i].sum() for t, i in places.items()}
        # of equals, whole words before stems and short stems before long ones
        best = max(gains, key=lambda t: (round(gains[t], 9), not t.endswith("*"), -len(t), t))
        if gains[best] < least_gain:
            break
        chosen.append(best)
        weight[places.pop(best)] /= 2
        places = {t: i for t, i in places.items() if gains[t] >= least_gain}
    return chosen


def _forms(texts: list[str], terms: list[str]) -> set[str]:
    """The whole words that stand for the stems among the terms, so that their misspellings are found too."""
    stems = {t[:-1] for t in terms if t.endswith("*")}
    return {w for t in texts for w in WORD.findall(t.lower()) if any(w[:n] in stems for n in STEM_LETTERS)} if stems else set()


def _fit(strength: np.ndarray, label: np.ndarray, rounds: int = 500, ridge: float = 1e-3) -> tuple[float, float]:
    """Logistic regression of the label on log(1 + strength), pulled slightly towards zero."""
    x, state = np.log1p(strength), np.array([0.0, 1.0])
    design = np.stack([np.ones_like(x), x], axis=1)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(design @ state, -30, 30)))
        slope = design.T @ (chance - label) / len(x) + ridge * state
        curve = (design * (chance * (1 - chance))[:, None]).T @ design / len(x) + ridge * np.eye(2)
        move = np.linalg.solve(curve, slope)
        state -= np.clip(move, -1, 1)
        if np.abs(move).max() < 1e-9:
            break
    return float(state[0]), float(state[1])


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS,
                   least_texts: int = 3, least_share: float = 0.9) -> ToxicityModel:
    """Learn terms and score scale from about ``sample_rows`` labelled texts at most (1: toxic); null labels are passed over."""
    sample = labelled_sample(labelled, text_col, label_col, sample_rows)
    terms = set(_candidates(sample, least_texts, least_share))
    rows = [r.text for r in sample.filter("label = 1").select("text").collect()] if terms else []
    chosen = _choose([sorted(_terms_of(t) & terms) for t in sorted(rows)], least_texts)
    lexicon = Lexicon([*chosen, *(_forms(rows, chosen) - set(chosen))])
    bare = ToxicityModel(lexicon)

    def look_alikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {w for text in batch.column(0) for w in SPELLED.findall(text.as_py().lower())}
            yield pa.RecordBatch.from_arrays([pa.array([w for w in words if lexicon.misspelt(w)], pa.string())], names=["word"])

    clean = sample.filter("label = 0").select("text").mapInArrow(look_alikes, "word string").distinct()
    bare.innocent = {r.word for r in clean.collect() if not lexicon.exact(r.word)}  # words of the bounded sample
    scored = score_strength(sample, bare, "text", ["label"]).select("strength", "label").toPandas()
    if scored.label.nunique() > 1:
        bare.bias, bare.slope = _fit(scored.strength.to_numpy(float), scored.label.to_numpy(float))
    return bare


def score_strength(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``toxicity``, the weighted ``strength`` behind it and the numbers of ``exact``, ``misspelt`` and ``quoted`` hits.

    A null or empty text has no hits and so the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # terms from a bounded sample

    def start():
        strength, score = shared.value.start(), shared.value.score

        def row(text: bytes | None) -> tuple:
            found = strength((text or b"").decode("utf-8", "replace"))
            return score(found[0]), *found
        return row

    fields = T.StructType([T.StructField("toxicity", T.DoubleType()), T.StructField("strength", T.DoubleType()),
                           *[T.StructField(c, T.LongType()) for c in ("exact", "misspelt", "quoted")]])
    return add_text_columns(docs, text_col, fields, start, keep)
