"""Spelling variants: words one edit apart, and the frequent form behind each rare one.

Words are dealt into shards by either half, as one edit leaves the other half as it was.  In a shard
they stand in a trie of letter counts: letters fall into ``GROUPS`` groups, and each level of the trie branches by how often a
word uses one group.  One inserted letter raises one count, a deleted one lowers one and a replaced one does both, so a search goes down
the trie with a surplus and a deficit of one each to spend.  The words it ends at are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.texts import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
GROUPS = 8
BLOCK = 200_000  # partial matches followed at a time
HELD_LETTERS = 4_000_000


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and its count ``n``: runs of Latin letters, with A-Z lower-cased."""
    runs = texts.select(F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(LETTERS), F.lit(0))).alias("run"))
    return (runs.groupBy("run").agg(F.count("*").alias("n"))  # the letter case is changed once for each distinct run
            .groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n")))


class CountTrie:
    """Words by their letter-group counts, one level a group; a shard is one branch of the root."""

    def __init__(self, shard: np.ndarray, counts: np.ndarray):
        self.shard, self.counts, self.span = shard, counts, int(counts.max(initial=0)) + 3
        self.levels, node = [], shard
        for g in range(counts.shape[1]):
            keys, node = np.unique(node * self.span + counts[:, g] + 1, return_inverse=True)
            self.levels.append(keys)
        self.inorder = np.argsort(node, kind="stable")
        self.ends = np.cumsum(np.bincount(node))

    def search(self, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (asked word, word) whose counts differ by one surplus and one deficit at most, depth first."""
        none = np.zeros(len(asked), bool)
        waiting = [(0, asked, self.shard[asked], none, none)]
        while waiting:
            level, word, node, more, less = waiting.pop()
            if len(word) > BLOCK:
                half = len(word) // 2
                waiting += [(level, *(x[part] for x in (word, node, more, less))) for part in (slice(half), slice(half, None))]
            elif level == len(self.levels):
                first = np.r_[0, self.ends[:-1]][node]
                n = self.ends[node] - first
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield np.repeat(word, n), self.inorder[np.repeat(first, n) + nth]
            else:
                keys, wanted, found = self.levels[level], node * self.span + self.counts[word, level] + 1, []
                for step, free in ((0, slice(None)), (1, np.flatnonzero(~more)), (-1, np.flatnonzero(~less))):
                    code = wanted[free] + step
                    at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
                    hit = keys[at] == code
                    found.append((word[free][hit], at[hit], more[free][hit] | (step > 0), less[free][hit] | (step < 0)))
                waiting.append((level + 1, *map(np.concatenate, zip(*found))))


def one_edit_pairs(words: list[str], m: int, shard: np.ndarray, by_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words, in one shard each, that are one edit apart; the words' lengths are ``m`` and ``m + 1``.

    Shards hold words with the same start (``by_start``) or the same end.  A pair that shares both counts in the former only.
    """
    left = np.array(words, f"U{m + 1}").view(np.uint32).reshape(len(words), m + 1)
    short = left[:, m] == 0
    right = left.copy()  # the same letters, moved to end in the last column
    right[short, 1:], right[short, 0] = left[short, :-1], 0
    row, column = np.nonzero(left)
    counts = np.bincount(row * GROUPS + left[row, column] % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    found = [np.empty((2, 0), np.int64)]
    for a, b in CountTrie(shard, counts).search(np.flatnonzero(short)):
        once = ~short[b] | (a < b)
        a, b = a[once], b[once]
        start, end = left[a, :m] != left[b, :m], right[a, 1:][:, ::-1] != right[b, 1:][:, ::-1]
        same_start = np.where(start.any(axis=1), start.argmax(axis=1), m)
        same_end = np.where(end.any(axis=1), end.argmax(axis=1), m)
        near = np.where(short[b], same_start + same_end == m - 1, same_start + same_end >= m)
        near &= by_start[a] | (same_start < m // 2)
        found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def near_words(words: DataFrame) -> DataFrame:
    """From distinct ``word`` and ``n`` to every ``word`` with each ``near`` word, one edit apart, and that one's count ``near_n``."""
    # a pair is sought by the halves of its shorter word
    m = F.explode(F.array(F.char_length("word") - 1, F.char_length("word"))).alias("m")
    halved = words.select("word", "n", m).withColumn("half", F.expr("m div 2"))
    sides = F.explode(F.array(F.struct(F.lit(True).alias("by_start"), F.expr("left(word, half)").alias("part")),
                              F.struct(F.lit(False).alias("by_start"), F.expr("right(word, m - half)").alias("part")))).alias("s")
    dealt = halved.select("m", sides, "word", "n").select("m", "s.by_start", F.xxhash64("m", "s.by_start", "s.part").alias("shard"), "word", "n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def pairs(rows: pa.Table) -> pa.RecordBatch:
            text, n = rows["word"].to_pylist(), rows["n"].to_numpy()
            shard = np.unique(rows["shard"].to_numpy(), return_inverse=True)[1]
            a, b = one_edit_pairs(text, rows["m"][0].as_py(), shard, rows["by_start"].to_numpy())
            spelled = rows["word"].combine_chunks()
            both = [pa.concat_arrays([spelled.take(pa.array(x)), spelled.take(pa.array(y))]) for x, y in ((a, b), (b, a))]
            return pa.RecordBatch.from_arrays([*both, pa.array(np.r_[n[b], n[a]])], names=["word", "near", "near_n"])

        def whole(rows: pa.Table, ended: bool) -> Iterator[pa.RecordBatch]:
            """Pairs of the shards that are complete, one length at a time; the last shard may go on in the next batch."""
            nonlocal held
            shard, m = rows["shard"].to_numpy(), rows["m"].to_numpy()
            last = len(rows) if ended else int(np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])[-1])
            cuts = np.r_[0, np.flatnonzero(m[1:last] != m[:last - 1]) + 1, last] if last else [0]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end - start > 1:
                    yield pairs(rows.slice(start, end - start))
            held = rows.slice(last)

        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if len(held) and len(held) * held["m"][-1].as_py() > HELD_LETTERS:
                yield from whole(held, ended=False)
        if held is not None and len(held):
            yield from whole(held, ended=True)

    return (dealt.repartition("shard").sortWithinPartitions("m", "shard")
            .mapInArrow(run, "word string, near string, near_n long"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """From ``word`` and ``form`` to ``word`` and ``root``, the last form reached; every round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if further.filter("next is not null").isEmpty():
            return reached
        reached = further.drop("next")


def spelling_variants(texts: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Group spelling variants of the words of all texts; one row per word.

    Words have at least ``shortest`` letters and ``least`` occurrences.  A word's ``form`` is the most frequent word one edit away
    (ties: first in code-point order) if it occurs at least ``times`` as often, and ``root`` is the form that is reached in
    the end, or the word itself.  Also returns ``n``, ``n_near`` (words one edit away) and ``form_n``.  Null
    texts have no words, repeated rows count again, and a table without words gives an empty result.
    """
    words = stored(word_counts(texts, text_col).filter((F.char_length("word") >= shortest) & (F.col("n") >= least)))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = F.col("near_n") >= times * F.col("n")
    known = stored(words.join(best.select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near"), "word", "left")
                   .select("word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(formed, F.col("near_n")).alias("form_n")))
    roots = follow_forms(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
