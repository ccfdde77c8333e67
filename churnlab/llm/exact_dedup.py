"""Exact de-duplication by recipes of content-defined chunks.

A text is cut where its own bytes say so, so equal passages give equal chunks.
Each chunk is known by a digest, and the digests are verified: every distinct
chunk is moved once to prove that no two different chunks share one.  Texts are
then compared by their ordered digest lists, so long texts are not moved again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.llm.texts import TEXT, add_text_columns, same, stored, unclashing, with_text_hash

SHORTEST, LONGEST, MEAN_BITS = 512, 65_536, 12
_MIX = np.uint64(0x9E3779B97F4A7C15)


def chunks(data: bytes) -> list[bytes]:
    """Cut after every 8-byte window whose mixed value has ``MEAN_BITS`` leading zero bits, within the length limits."""
    if len(data) <= SHORTEST:
        return [data]
    windows = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    marks = np.flatnonzero((windows * _MIX) >> np.uint64(64 - MEAN_BITS) == 0) + 8
    cuts = [0]
    for mark in [*marks.tolist(), len(data)]:
        while mark - cuts[-1] > LONGEST:
            cuts.append(cuts[-1] + LONGEST)
        if mark - cuts[-1] >= SHORTEST or mark == len(data) > cuts[-1]:
            cuts.append(mark)
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def _digest(chunk: bytes, salt: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16, salt=salt.to_bytes(16, "little")).digest()


def _digests_verified(docs: DataFrame, text_col: str, salt: int) -> bool:
    """Whether every digest stands for one chunk; each distinct chunk is shuffled once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {}
            for x in batch.column(0):
                for chunk in chunks((x.as_py() or b"").lower()):
                    seen.setdefault(chunk, _digest(chunk, salt))
            yield pa.RecordBatch.from_arrays([pa.array(seen.values(), pa.binary()), pa.array(seen, pa.binary())],
                                             names=["digest", "chunk"])

    moved = docs.select(F.col(f"`{text_col}`").cast("binary").alias(TEXT)).mapInArrow(run, "digest binary, chunk binary")
    return moved.distinct().groupBy("digest").count().filter("count > 1").isEmpty()


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are identical after lower-casing A-Z; one row per input row.

    Returns the id, ``text_hash``, ``recipe`` (the digests in order), ``text_sha256``
    (of the normalised text), ``keep_id`` (largest id of the group), ``group_size``
    and ``kept``.  A null text counts as empty, and a null id is the smallest.  Rows
    that repeat both id and text are one document: they share ``kept`` and count
    towards ``group_size``.  An empty table gives an empty result.
    """
    salt = 0
    while not _digests_verified(docs, text_col, salt):
        salt += 1

    def start():
        def row(text: bytes | None) -> tuple:
            text = (text or b"").lower()
            return b"".join(_digest(c, salt) for c in chunks(text)), hashlib.sha256(text).hexdigest()
        return row

    fields = T.StructType([T.StructField("recipe", T.BinaryType()), T.StructField("text_sha256", T.StringType())])
    source = with_text_hash(docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), text_col)
    recipes = stored(add_text_columns(source, text_col, fields, start, keep=[id_col, "text_hash"]))
    groups = (recipes.groupBy("recipe").agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1"))
    joined = recipes.join(groups, "recipe", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return joined.select(id_col, "text_hash", "recipe", "text_sha256", keep_id.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         keep_id.eqNullSafe(F.col(id_col)).alias("kept"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts; columns as they were."""
    names, docs = docs.columns, unclashing(docs, id_col, text_col)
    groups = stored(exact_groups(docs, id_col, text_col).filter("kept").select(id_col, "text_hash"))
    keys = [id_col, "text_hash"]
    source = with_text_hash(docs, text_col)
    out = source.join(groups.distinct(), same(source, groups, keys), "left_semi")
    repeated = groups.groupBy(*keys).count().filter("count > 1")
    if not repeated.isEmpty():
        twice = out.join(repeated, same(out, repeated, keys), "left_semi").dropDuplicates(keys)
        out = out.join(repeated, same(out, repeated, keys), "left_anti").unionByName(twice)
    return out.select(*[F.col(f"`{c}`") for c in docs.columns]).toDF(*names)
