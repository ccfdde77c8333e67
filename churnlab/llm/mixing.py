"""Mix sources to target weights by balanced sampling with the cube method.

Every document is first given its source's repetition rate.  The whole part is
taken as it is; the fractional part is an inclusion probability.  The cube method
moves these probabilities along directions that leave both the expected number of
documents and the expected number of words unchanged, until each is 0 or 1 but for
a few per block; those are settled over the whole source in the same way.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.texts import same, stored, unclashing, with_text_hash

WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 10_000
LANDING = 12
_SETTLED = 1e-9


def share_out(sizes: list[int], weights: Iterable[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight with no part above ``most`` times its size; what is cut off is shared again by weight."""
    weights, targets, open_ = list(weights), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        total -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _step(active: list[list], chance: random.Random) -> None:
    """Move three units [probability, size] to the edge of the unit cube, unbiased.

    The direction is orthogonal to the sizes and to the vector of ones.
    """
    a, b, c = (u[1] for u in active)
    way = (c - b, a - c, b - a) if max(a, b, c) > min(a, b, c) else (1, -1, 0)
    ahead = min(((1 - u[0]) if w > 0 else u[0]) / abs(w) for u, w in zip(active, way) if w)
    back = min((u[0] if w > 0 else (1 - u[0])) / abs(w) for u, w in zip(active, way) if w)
    move = ahead if chance.random() * (ahead + back) < back else -back
    for u, w in zip(active, way):
        u[0] += move * w
        if min(u[0], 1 - u[0]) < _SETTLED:
            u[0] = float(round(u[0]))


def _land(units: list[list], chance: random.Random) -> None:
    """Settle a few units together: of all choices that meet their expected words best, one by its likelihood."""
    p, size = np.array(units, float).T
    taken = (np.arange(1 << len(units))[:, None] >> np.arange(len(units))) & 1
    gap = np.abs(taken @ size - p @ size)
    near = np.flatnonzero(gap <= gap.min() + 0.001 * (p @ size))
    odds = np.exp(taken[near] @ np.log(p / (1 - p)) - np.abs(np.log(p / (1 - p))).sum())
    chosen = near[min(np.searchsorted(np.cumsum(odds), chance.random() * odds.sum()), len(near) - 1)]
    for unit, t in zip(units, taken[chosen]):
        unit[0] = float(t)


def cube_sample(units: list[list], chance: random.Random, land: bool) -> None:
    """Settle units [probability, size] in place.

    The largest ones are left for the landing, where rounding them can be made good among
    themselves.  Without ``land`` they and at most two others stay open.
    """
    units = sorted((u for u in units if 0 < u[0] < 1), key=lambda u: -u[1])
    active: list[list] = []
    for unit in units[LANDING:]:
        active.append(unit)
        while len(active) == 3:
            _step(active, chance)
            active = [u for u in active if 0 < u[0] < 1]
    if land and units:
        _land(units[:LANDING] + active, chance)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """How many copies of each document a weighted mix takes; one row per input row.

    Sources in code-point order, null last, take the weights in turn and share
    ``total_share`` of all words; none gets more than ``most`` times its own.  Returns
    the id, ``text_hash``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words).  A text without words has size 0.  The same rows
    give the same mix in any order and partitioning, except that equal rows may swap places.
    """
    size = F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(with_text_hash(docs, text_col).select(
        F.col(f"`{id_col}`").alias("id"), "text_hash", F.col(f"`{source_col}`").alias("source"), size.alias("size")))
    # one row per source, not per document
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).orderBy(
        F.col("source").asc_nulls_last()).collect()
    targets = share_out([t.source_size for t in totals], (weights[i % len(weights)] for i in range(len(totals))),
                        total_share * sum(t.source_size for t in totals), most)
    plan = docs.sparkSession.createDataFrame(
        [(t.source, t.source_size, float(target), target / t.source_size if t.source_size else 0.0,
          -(-t.n // BLOCK_ROWS)) for t, target in zip(totals, targets)],
        "name string, source_size long, target double, rate double, blocks long")
    units = sizes.join(F.broadcast(plan), sizes.source.eqNullSafe(plan.name)).select(
        "id", "text_hash", "source", "size", "source_size", "target", F.floor("rate").alias("copies"),
        (F.col("rate") - F.floor("rate")).alias("open"),
        F.pmod(F.xxhash64("id", "text_hash"), F.col("blocks")).alias("block"))

    def settle(land: bool):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["id", "text_hash"], ignore_index=True)
            chance = random.Random(f"{seed} {rows.source[0]} {rows.block[0]} {land}")
            cells = [[p, s] for p, s in zip(rows.open.tolist(), rows["size"].tolist())]
            cube_sample(cells, chance, land)
            return rows.assign(open=[c[0] for c in cells])
        return run

    flown = stored(units.groupBy("source", "block").applyInPandas(settle(False), units.schema))
    still = (F.col("open") > 0) & (F.col("open") < 1)
    landed = flown.filter(still).withColumn("block", F.lit(0).cast("long")).groupBy("source").applyInPandas(
        settle(True), units.schema)
    done = flown.filter(~still).unionByName(landed)
    copies = (F.col("copies") + F.round("open")).cast("long")
    return done.select(F.col("id").alias(id_col), "text_hash", F.col("source").alias(source_col), "size", "source_size",
                       "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **settings) -> DataFrame:
    """The documents that the mix takes, each once, with the number of ``copies`` to train on, which replaces a column of that name."""
    names = [c for c in docs.columns if c != "copies"]
    docs = unclashing(docs.select(*[F.col(f"`{c}`") for c in names]), id_col, text_col, source_col)
    mix = stored(mix_sources(docs, id_col, text_col, source_col, **settings)).filter("copies > 0").groupBy(
        id_col, "text_hash").agg(F.max("copies").alias("copies"))
    source = with_text_hash(docs, text_col)
    return source.join(mix, same(source, mix, [id_col, "text_hash"])).select(
        *[source[c] for c in docs.columns], mix["copies"]).toDF(*names, "copies")
