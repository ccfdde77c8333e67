"""Near-duplicates by the Jaccard similarity of word shingles, found with HyperMinHash registers.

A text's shingle hashes fall into 160 buckets.  The smallest hash of each is kept in two bytes: its number of
leading zeros and the ``MANTISSA`` bits after them.  Texts that agree on all five registers of a band
are candidates; at a similarity of 0.8 all 32 bands miss a pair three times in a million.

Large groups are never compared pair by pair.  Every candidate group is compared with one centre, the text with the
smallest share of shingles of its own, and what links up is one group from then on.  The texts left over are compared by their
rarest shingles: similar sets share one of those, and its place in both bounds what else they can share.
Registers estimate a pair's similarity first, and the full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.llm.components import connected_components
from churnlab.llm.texts import add_text_columns, join_spread, same, stored, with_text_hash

REGISTERS, BAND, MANTISSA = 160, 5, 10
VALUE_BITS = 32  # of a hash; the others name its register
SENT_NAMES = 500_000  # candidate texts' names, about 30 bytes each, sent to all tasks at most
EMPTY = 0xFFFF
_LENDERS = np.argsort(np.random.default_rng(1).random((REGISTERS, REGISTERS)), axis=1)  # of each register: the rank of every other
_LENDERS[np.diag_indices(REGISTERS)] = -1
_MIX = np.random.default_rng(2).integers(1 << 63, size=REGISTERS // BAND * BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted XXH64 of the text's distinct word shingles; fewer words make one shingle, and no words none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    shingles = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(b" ".join(s)) for s in shingles), np.uint64))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of every bucket as leading zeros and the bits after them."""
    least = np.full(REGISTERS, 1 << VALUE_BITS, np.uint64)
    value_bits = np.uint64(VALUE_BITS)
    np.minimum.at(least, (hashes >> value_bits) * np.uint64(REGISTERS) >> value_bits, hashes & np.uint64((1 << VALUE_BITS) - 1))
    fraction, exponent = np.frexp(least.astype(float))
    bits = np.maximum(0, (2 * fraction - 1) * (1 << MANTISSA)).astype(int)
    return np.where(least >> value_bits, EMPTY, (VALUE_BITS - exponent) << MANTISSA | bits).astype(np.uint16)


def chance_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Registers expected to agree although the two sets share nothing.

    The smallest of ``a`` evenly spread values has density a * exp(-a x); two of them meet where both fall into one cell,
    and cells are 2^-``MANTISSA`` as wide as their power of two.
    """
    a, b = size_a[:, None] / REGISTERS, size_b[:, None] / REGISTERS
    low = 0.5 ** np.arange(1, VALUE_BITS + 1)
    within = (np.exp(-(a + b) * low) - np.exp(-(a + b) * 2 * low)) * a * b / (a + b)
    return REGISTERS * (within * low / (1 << MANTISSA)).sum(axis=1)


def estimate(regs_a: np.ndarray, regs_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of sets from their registers, corrected for chance collisions, and the registers it rests on."""
    used = ((regs_a != EMPTY) | (regs_b != EMPTY)).sum(axis=1)
    equal = ((regs_a == regs_b) & (regs_a != EMPTY)).sum(axis=1)
    return np.maximum(0, equal - chance_collisions(size_a, size_b)) / used, used


def _likely(percent: int) -> Column:
    """Whether the estimate of a pair lies within five standard errors of ``percent`` or above it."""
    share = percent / 100

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        regs = [np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b)]
        found, used = estimate(*regs, size_a.to_numpy(), size_b.to_numpy())
        return pd.Series(found >= share - 5 * np.sqrt(share * (1 - share) / used))

    return likely("registers_a", "registers_b", "size_a", "size_b")


def _can_link(percent: int) -> Column:
    """Whether two texts can be similar enough, given how many shingles each has to itself."""
    shared = F.least(F.col("size_a") - F.col("own_a"), F.col("size_b") - F.col("own_b"))
    return 100 * shared >= percent * (F.col("size_a") + F.col("size_b") - shared)


def _side(table: DataFrame, side: str, *columns: str) -> DataFrame:
    return table.select(*[F.col(c).alias(f"{c}_{side}") for c in columns])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``node_a``, ``node_b``) whose full sets are similar enough; many pairs may share ``node_a``."""

    def beside(pairs: DataFrame, *columns: str) -> DataFrame:
        both = pairs.join(_side(sets, "b", "node", *columns), "node_b")
        return join_spread(both, _side(sets, "a", "node", *columns), ["node_a"], "node_b")

    likely = beside(pairs, "size", "registers").filter(_likely(percent)).select("node_a", "node_b", "size_a", "size_b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    compared = beside(likely, "shingles").select("node_a", "node_b", "size_a", "size_b", shared.alias("shared"))
    return compared.filter(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select(
        "node_a", "node_b")


def band_keys(regs: np.ndarray) -> np.ndarray:
    """A number for each band of each row of registers.

    An empty register borrows the value of another, tried in an order of its own, so that the bands of short texts say as much.
    """
    filled = np.empty(regs.shape, np.uint64)
    for row, own in zip(filled, regs):
        used = np.flatnonzero(own != EMPTY)
        row[:] = own[used[_LENDERS[:, used].argmin(axis=1)]]
    bands = filled[:, :len(_MIX)] * _MIX
    return bands.reshape(len(regs), -1, BAND).sum(axis=2).view(np.int64)


def _candidates(sets: DataFrame) -> DataFrame:
    """Every set's ``node`` under the ``key`` of each band that it shares with another set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS))
            node = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(keys.ravel())], names=["node", "key"])

    # a text has 32 keys, so even if a third of all texts are near copies, one key holds a hundredth of the rows at most
    bands, same_key = sets.select("node", "registers").mapInArrow(run, "node long, key long"), Window.partitionBy("key")
    shared = F.min("node").over(same_key) < F.max("node").over(same_key)
    return bands.withColumn("shared", shared).filter("shared").drop("shared")


def _with_shingles(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles`` of the wanted texts, which are named by ``id`` and ``text_hash``."""
    wanted = stored(wanted)
    wanted = F.broadcast(wanted) if wanted.count() <= SENT_NAMES else wanted  # beyond that, texts are shuffled
    texts = texts.join(wanted, same(texts, wanted, ["id", "text_hash"])).select("node", "text")

    def start():
        return lambda text: (shingle_hashes(text, width).view(np.int64),)

    fields = T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))])
    return add_text_columns(texts, "text", fields, start, keep=["node"]).dropDuplicates(["node"])


def _left_over(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets from different groups that can be similar enough, one of each pair being ``outside``.

    All shingles stand in one order, rare ones first.  Of two similar sets, the first shingle that they share comes so early in both that
    enough others can follow it.
    """
    shingles = sets.select("node", "size", "root", "outside", F.explode("shingles").alias("shingle"))
    uses = shingles.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    shared = join_spread(shingles, uses, ["shingle"], "node")
    from_end = Window.partitionBy("node").orderBy(F.desc("uses"), F.desc("shingle"))  # counts this shingle and all after it
    placed = stored(shared.withColumn("after", F.row_number().over(from_end)).filter(100 * F.col("after") >= percent * F.col("size"))
                    .select("shingle", "node", "size", "root", "outside", "after", F.pmod("node", F.lit(64)).alias("deal")))
    columns = ("node", "size", "root", "after")
    asked = placed.filter("outside").select("shingle", *[F.col(c).alias(f"{c}_a") for c in columns])
    asked = asked.join(placed.select("shingle", "deal").distinct(), "shingle")  # a common shingle's sets are spread over tasks
    others = placed.select("shingle", "deal", *[F.col(c).alias(f"{c}_b") for c in columns])
    most = F.least("after_a", "after_b")
    pairs = asked.join(others, ["shingle", "deal"]).filter("root_a <> root_b").filter(
        100 * most >= percent * (F.col("size_a") + F.col("size_b") - most))
    return pairs.select(F.least("node_a", "node_b").alias("node_a"), F.greatest("node_a", "node_b").alias("node_b")).distinct()


def _links(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (two nodes) that connect all sets whose similarity is at least ``percent``."""
    members = stored(_candidates(sets))
    found = sets.join(members.select("node").distinct(), "node", "left_semi")
    found = stored(found.select("node", "size", "registers").join(_with_shingles(texts, found.select("id", "text_hash", "node"), width), "node"))
    alone = (found.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.min("node").alias("node"), F.count("*").alias("n")).filter("n = 1").groupBy("node").agg(F.count("*").alias("own")))
    sized = found.select("node", "size").join(alone, "node", "left").na.fill(0, ["own"])
    members = stored(members.join(sized, "node"))

    centre = F.min(F.struct((F.col("own") / F.col("size")).alias("share"), "node", "size", "own")).alias("centre")
    centres = stored(members.groupBy("key").agg(centre).select("key", *[F.col(f"centre.{c}").alias(f"{c}_a") for c in ("node", "size", "own")]))
    stars = join_spread(_side(members, "b", "key", "node", "size", "own").withColumnRenamed("key_b", "key"), centres, ["key"], "node_b")
    stars = stars.filter("node_a <> node_b").filter(_can_link(percent)).select("node_a", "node_b").distinct()
    links = stored(_confirmed(stars, found, percent))

    roots = connected_components(links)
    grouped = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    homes = centres.select("key", F.col("node_a").alias("node")).join(roots, "node", "left").select(
        "key", F.coalesce("root", "node").alias("home"))
    can_share = F.expr(f"100 * (size - own) >= {percent} * size")
    grouped = stored(join_spread(grouped.filter(can_share), homes, ["key"], "node"))
    unsettled = grouped.filter("root <> home").select("key").distinct()
    left = join_spread(grouped, unsettled, ["key"], "node").groupBy("node").agg(
        F.first("root").alias("root"), F.max(F.expr("root <> home")).alias("outside"))
    rest = _left_over(stored(left.join(found.select("node", "size", "shingles"), "node")), percent)
    return links.union(_confirmed(rest, found, percent))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``percent`` percent, directly or through others.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept``.  Texts
    of fewer than ``width`` words have one shingle.  Null texts and those without words have none and link with nothing, so each
    is its own group.  Null ids are passed over for ``component_id``.  Repeated rows share their group and
    ``kept``.  An empty table gives an empty result.
    """

    def start():
        def row(text: bytes | None) -> tuple:
            hashes = shingle_hashes(text, width)
            return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), len(hashes), registers(hashes).tobytes()
        return row

    fields = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("size", T.LongType()),
                           T.StructField("registers", T.BinaryType())])
    texts = with_text_hash(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")))
    rows = stored(add_text_columns(texts, "text", fields, start, keep=["id", "text_hash"]))
    sets = stored(rows.filter("size > 0").dropDuplicates(["digest"]).withColumn("node", F.monotonically_increasing_id()))
    roots = connected_components(_links(texts, sets, width, percent))
    least = rows.filter("size > 0").groupBy("digest").agg(F.min("id").alias("least"))
    rooted = (sets.select("digest", "node").join(roots, "node", "left").join(least, "digest")
              .select("digest", F.coalesce("root", "node").alias("root"), "least"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = join_spread(rooted.select("digest", "root"), named, ["root"], "digest").select("digest", "component_id")
    linked = join_spread(rows.filter("size > 0").select("id", "digest", "size"), groups, ["digest"], "id")
    out = linked.select("id", "size", "component_id").union(rows.filter("size = 0").select("id", "size", "id"))
    return out.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id",
                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
