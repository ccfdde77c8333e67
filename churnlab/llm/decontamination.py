"""Benchmark decontamination by winnowed fingerprints.

Of every run of neighbouring k-grams the one with the smallest hash is kept, on
both sides, so any shared span of ``window`` words shares a kept k-gram.  Kept
document k-grams are joined with the benchmark's, and every match is extended to
the whole benchmark windows around it, which are compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.llm.texts import add_text_columns, stored

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLOCK_BYTES = 32_000_000
_BASE, _LAST = np.uint64(0x100000001B3), np.uint64(2**64 - 1)


def words_of(text: bytes | None) -> list[bytes]:
    return WORD.findall((text or b"").lower())


def _gram_hashes(ids: np.ndarray, k: int) -> np.ndarray:
    """A hash of every k consecutive word numbers; the largest value where one of them is unknown (0)."""
    n = len(ids) - k + 1
    out, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for j in range(k):
        part = ids[j:j + n]
        out = (out ^ part) * _BASE
        known &= part > 0
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return np.where(known, out >> np.uint64(1), _LAST)


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of at least one run of ``width`` neighbours (ties all count)."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, width).min(axis=1)
    edge = np.zeros(width - 1, np.uint64)
    most = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, least, edge]), width).max(axis=1)
    return np.flatnonzero((hashes == most) & (hashes < _LAST))


class BenchmarkIndex:
    """Word windows of benchmark items with their winnowed k-grams, by window length.

    An item shorter than ``window`` is one window of its own length.
    """

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int):
        self.number: dict[bytes, int] = {}
        owners: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            n = min(window, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                owners[n][tuple(ids[i:i + n])].add(item)
        self.windows = dict(owners)
        self.grams: dict[int, np.ndarray] = {}
        for n, windows in self.windows.items():
            k = (n + 1) // 2
            kept = [h[winnow(h, n - k + 1)] for h in (_gram_hashes(np.array(w, np.uint64), k) for w in windows)]
            self.grams[n] = np.unique(np.concatenate(kept))

    def matches(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside a benchmark window, and the items whose windows occur."""
        ids = np.fromiter((self.number.get(w, 0) for w in words), np.uint64, len(words))
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        for n, windows in self.windows.items():
            k = (n + 1) // 2
            if len(ids) < n:
                continue
            hashes = _gram_hashes(ids, k)
            kept = winnow(hashes, n - k + 1)
            at = np.minimum(np.searchsorted(self.grams[n], hashes[kept]), len(self.grams[n]) - 1)
            found = kept[self.grams[n][at] == hashes[kept]]
            starts = np.unique(found[:, None] - np.arange(n - k + 1))
            for start in starts[(starts >= 0) & (starts <= len(ids) - n)].tolist():
                owner = windows.get(tuple(ids[start:start + n].tolist()))
                if owner:
                    items |= owner
                    hit[start] += 1
                    hit[start + n] -= 1
        return np.cumsum(hit)[:-1] > 0, items


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 13, block_bytes: int = BLOCK_BYTES,
                      keep: list[str] | None = None) -> DataFrame:
    """Append ``n_words``, ``hit_spans`` ([start, end) word ranges inside benchmark windows) and ``items`` (sorted ids).

    The benchmark is sent to the tasks in blocks of about ``block_bytes`` of text, so
    one pass serves an ordinary benchmark and a larger one takes more passes, each stored before
    the next.  A null text has no words; an item without words matches nothing; items that share
    an id count as one, and a null id is passed over as an item but its words still count as hit.
    """
    fields = T.StructType([
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType()))])
    wanted = (docs.columns if keep is None else keep)
    rows = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"),
                            F.col(f"`{item_text_col}`").cast("binary").alias("text")).filter("text is not null")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    out, found = docs, []
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()  # within block_bytes or so
        shared = docs.sparkSession.sparkContext.broadcast([(r.item, bytes(r.text)) for r in part])

        def start(shared=shared):
            index = BenchmarkIndex(shared.value, window)

            def row(text: bytes | None) -> tuple:
                words = words_of(text)
                hit, items = index.matches(words)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
                return len(words), edges.reshape(-1, 2).tolist(), sorted(i for i in items if i is not None)
            return row

        last = block == blocks - 1
        columns = [*dict.fromkeys([*(wanted if last else [*wanted, text_col]), *found])]
        out = add_text_columns(out, text_col, fields, start, keep=columns)
        if not last:
            names = [f"__spans_{block}", f"__items_{block}"]
            out = stored(out.withColumnsRenamed({"hit_spans": names[0], "items": names[1]}))
            found += names
    if found:
        out = (out.withColumn("hit_spans", F.concat("hit_spans", *[c for c in found if "spans" in c]))
               .withColumn("items", F.array_sort(F.array_distinct(F.concat("items", *[c for c in found if "items" in c])))))
        out = out.withColumn("hit_spans", _merged("hit_spans")).drop(*found)
    return out


def _merged(spans: str):
    """Unite overlapping or touching [start, end) pairs."""
    empty = F.lit(None).cast("array<array<bigint>>")
    return F.aggregate(F.array_sort(spans), F.coalesce(empty, F.array().cast("array<array<bigint>>")), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(F.element_at(done, -1), 2) >= s[0]),
        F.concat(F.slice(done, 1, F.size(done) - 1),
                 F.array(F.array(F.element_at(done, -1)[0], F.greatest(F.element_at(F.element_at(done, -1), 2), s[1])))),
    ).otherwise(F.concat(done, F.array(s))))


def words_hit():
    """Number of words inside ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def is_contaminated(one_in: int = 20):
    """At least one word in ``one_in`` lies inside a benchmark window."""
    return (words_hit() > 0) & (one_in * words_hit() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 13) -> DataFrame:
    """The documents that do not repeat the benchmark; columns as they were."""
    source = docs.withColumns({f"__own_{i}": F.col(f"`{c}`") for i, c in enumerate(docs.columns)})
    source = source.select(*[f"__own_{i}" for i in range(len(docs.columns))])
    text = f"__own_{docs.columns.index(text_col)}"
    marked = benchmark_overlap(source, benchmark, text, window=window).filter(~is_contaminated())
    return marked.select(*[F.col(f"__own_{i}").alias(c) for i, c in enumerate(docs.columns)])
