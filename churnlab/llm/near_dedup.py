"""Near-duplicates by SimHash fingerprints and BK-trees.

Fingerprints within ``radius`` bits agree fully on all but ``radius`` of eight byte-wide
blocks.  So they are dealt out by every choice of agreeing blocks, and each shard
gets a BK-tree of its own that is searched for its own members.  A shard's members differ in
``radius`` bytes only, which bounds a tree to 65,536 fingerprints at radius 2 whatever the corpus
holds.  The trees are not broadcast: together they hold all documents' fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.llm.components import connected_components
from churnlab.llm.texts import add_text_columns, same, stored, unclashing, with_text_hash


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """64 bits, each set when over half of the text's word shingles set it in their XXH64 (seed 42)."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """Distinct fingerprints; each child is filed under its Hamming distance to its parent."""

    def __init__(self, values: np.ndarray):
        self.value: list[np.uint64] = []
        self.children: list[dict[int, int]] = []
        waiting = [(None, 0, values)]
        while waiting:
            parent, edge, rest = waiting.pop()
            node = len(self.value)
            self.value.append(rest[0])
            self.children.append({})
            if parent is not None:
                self.children[parent][edge] = node
            if len(rest) > 1:
                apart = np.bitwise_count(rest[1:] ^ rest[0])
                waiting += [(node, int(d), rest[1:][apart == d]) for d in np.unique(apart)]

    def links(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
        """Each tree value with the queries within the radius of it, following only edges that can lead to one."""
        waiting = [(0, queries)]
        while waiting:
            node, asked = waiting.pop()
            apart = np.bitwise_count(asked ^ self.value[node]).astype(np.int16)
            yield self.value[node], asked[apart <= radius]
            for edge, child in self.children[node].items():
                near = asked[np.abs(apart - edge) <= radius]
                if len(near):
                    waiting.append((child, near))


def local_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (value, smallest value it reaches) that join up one shard's fingerprints within the radius."""
    parent = {v: v for v in values.tolist()}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for value, near in BKTree(values).links(values, radius):
        for other in near.tolist():
            a, b = root(int(value)), root(other)
            parent[max(a, b)] = min(a, b)
    return [(v, root(v)) for v in parent if root(v) != v]


def _shards(radius: int) -> list[int]:
    """One mask for every choice of eight minus ``radius`` whole bytes, as signed 64-bit numbers."""
    masks = (sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - radius))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links that connect all fingerprints (column ``fp``) within ``radius`` bits of each other."""
    dealt = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("shard"), F.col("fp").bitwiseAND(F.lit(m)).alias("part"))
        for i, m in enumerate(_shards(radius))])).alias("s")).select("s.shard", "s.part", "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        ended = False
        while not ended:
            batch = next(batches, None)
            ended = batch is None
            if not ended:
                held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            shard, part, fp = held
            starts = np.flatnonzero(np.r_[len(fp) > 0, (np.diff(shard) != 0) | (np.diff(part) != 0)][:len(fp)])
            ends = np.r_[starts[1:], len(fp)][:len(starts)]
            if not ended:  # the last group may go on in the next batch
                held = [h[starts[-1]:] if len(starts) else h for h in held]
                starts, ends = starts[:-1], ends[:-1]
            found = []
            for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                found += local_links(fp[a:b].view(np.uint64), radius)
            links = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return (dealt.repartition("shard", "part").sortWithinPartitions("shard", "part")
            .mapInArrow(run, "a long, b long").distinct())


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others; one row per input row.

    Returns the id, ``text_hash``, ``fp`` (the fingerprint as a signed number), ``root``
    (one fingerprint that names the group) and ``component_id``, the smallest id in it.  Texts without words, null ones
    too, have fingerprint zero and link like any other.  Null ids are passed over for
    ``component_id``.  Repeated rows share their group; an empty table gives an empty result.
    """
    def start():
        def row(text: bytes | None) -> tuple:
            value = fingerprint(text, width)
            return (value - (1 << 64) if value >> 63 else value,)
        return row

    source = with_text_hash(docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), text_col)
    prints = stored(add_text_columns(source, text_col, T.StructType([T.StructField("fp", T.LongType())]), start,
                                     keep=[id_col, "text_hash"]))
    distinct = prints.groupBy("fp").agg(F.min(id_col).alias("least_id"))
    roots = connected_components(fingerprint_links(distinct, radius))
    linked = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root"))
    named = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (prints.join(linked.select("fp", "root"), "fp").join(named, "root")
            .select(id_col, "text_hash", "fp", "root", "component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                     radius: int = 2) -> DataFrame:
    """The documents with one left of each group: the one with the smallest id, and of rows sharing that id the
    one with the smallest text hash.  Columns as they were."""
    names, docs = docs.columns, unclashing(docs, id_col, text_col)
    groups = near_groups(docs, id_col, text_col, width, radius)
    ranked = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("text_hash").alias("hash"))
    keep = groups.groupBy("root").agg(F.min(ranked).alias("k")).select(
        F.col("k.id").alias(id_col), F.col("k.hash").alias("text_hash"))
    source = with_text_hash(docs, text_col)
    return source.join(keep, same(source, keep, [id_col, "text_hash"]), "left_semi").select(
        *[F.col(f"`{c}`") for c in docs.columns]).toDF(*names)
