"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a learned codebook.

Codebooks are learned by k-means over metric trees (the anchors hierarchy).  A tree is grown from its middle: about
sqrt(n) anchors take the vectors nearest to them, the balls around them are merged upwards two at a time and
divided downwards the same way.  Each ball knows the sum and the number of its vectors.  A search hands a list of candidate entries down
the tree and drops those that can't be nearest to anything in the ball; with one left, the whole ball is counted for it
unopened.  All arithmetic on vectors is in whole numbers, so results don't depend on how rows are laid out.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.texts import join_spread, stored
from churnlab.session import fresh_path

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
TREE_ROWS = 8_192
LEAF = 48
LARGEST = 4_096 * SCALE  # keeps sums of squares exact
SLACK = 1e-6  # ball sizes are rounded, so entries this close to the limit stay


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``; exact for whole numbers while they stay below 2^53."""
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


class Balls:
    """The anchors hierarchy over the rows of ``points``: every node is a ball with its centre, radius, sum and rows."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.nodes: list[tuple[np.ndarray, float, np.ndarray, np.ndarray, tuple[int, ...]]] = []
        self.root = self._grow(np.arange(len(points)))

    def _ball(self, rows: np.ndarray, children: tuple[int, ...] = ()) -> int:
        points = self.points[rows]
        total = points.sum(axis=0)
        centre = total / len(rows)
        radius = float(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))
        self.nodes.append((centre, radius, total, rows, children))
        return len(self.nodes) - 1

    def _anchors(self, rows: np.ndarray) -> list[np.ndarray]:
        """Deal the rows to about sqrt(n) anchors; each new one is the row farthest from its anchor, and takes what is nearer to it."""
        points = self.points[rows]
        anchors, owner = [0], np.zeros(len(rows), int)
        apart = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
        while len(anchors) ** 2 < len(rows) and apart.max() > 0:
            new = int(apart.argmax())
            between = np.sqrt(((points[anchors] - points[new]) ** 2).sum(axis=1))
            open_ = np.flatnonzero(2 * apart > between[owner])  # rows nearer to their anchor than this can't change sides
            to_new = np.sqrt(((points[open_] - points[new]) ** 2).sum(axis=1))
            won = to_new < apart[open_]
            owner[open_[won]], apart[open_[won]] = len(anchors), to_new[won]
            anchors.append(new)
        groups = (rows[owner == i] for i in range(len(anchors)))
        return [g for g in groups if len(g)]

    def _grow(self, rows: np.ndarray) -> int:
        groups = self._anchors(rows) if len(rows) > LEAF else [rows]
        if len(groups) == 1:
            return self._ball(rows)
        nodes = [self._grow(g) for g in groups]
        centre = np.array([self.nodes[n][0] for n in nodes])
        radius = np.array([self.nodes[n][1] for n in nodes])
        size = np.sqrt(np.maximum(0, squared(centre, centre))) + radius[:, None] + radius
        np.fill_diagonal(size, np.inf)
        merged = np.zeros(len(nodes), bool)
        for _ in nodes[1:]:  # the two balls that fit into the smallest one become one
            a, b = divmod(int(size.argmin()), len(nodes))
            nodes[a] = self._ball(np.r_[self.nodes[nodes[a]][3], self.nodes[nodes[b]][3]], (nodes[a], nodes[b]))
            centre[a], radius[a] = self.nodes[nodes[a]][:2]
            merged[b] = True
            size[b] = size[:, b] = np.inf
            size[a] = size[:, a] = np.where(merged, np.inf, np.sqrt(((centre - centre[a]) ** 2).sum(axis=1)) + radius + radius[a])
            size[a, a] = np.inf
        return nodes[a]

    def owners(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | int]]:
        """The nearest entry of all rows, ball by ball: rows, their sum, and the one entry that owns them.

        Balls that stay shared are leaves; they come without a sum and with an entry for every row.
        """
        waiting = [(self.root, np.arange(len(entries)))]
        while waiting:
            node, left = waiting.pop()
            centre, radius, total, rows, children = self.nodes[node]
            apart = np.sqrt(((entries[left] - centre) ** 2).sum(axis=1))
            left = left[apart <= (apart.min() + 2 * radius) * (1 + SLACK)]
            if len(left) == 1:
                yield rows, total, int(left[0])
            elif children:
                waiting += [(child, left) for child in children]
            else:
                yield rows, None, left[squared(self.points[rows], entries[left]).argmin(axis=1)]


def _whole_numbers(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and the vector ``v`` in whole numbers, without vectors that are null or hold null, NaN or infinity."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.filter(vector.isNotNull() & finite).select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"),
        F.transform(vector, lambda x: F.floor(x * SCALE)).alias("v")))


def _trees(rows: DataFrame, width: int) -> DataFrame:
    """One row for about ``TREE_ROWS`` vectors: their ids and labels, and a tree over each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def grown() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            points = table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), width).astype(float)
            if np.abs(points).max() > LARGEST:
                raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
            trees = [pickle.dumps(Balls(part)) for part in np.split(points, PARTS, axis=1)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table[c].combine_chunks()) for c in ("id", "label")]
            return pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.list_(pa.binary()))], names=["ids", "labels", "trees"])

        for batch in batches:
            held += [batch] if len(batch) else []
            if sum(map(len, held)) >= TREE_ROWS:
                yield grown()
        if held:
            yield grown()

    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "label")]
    path = fresh_path(rows.sparkSession, "vector_trees")
    rows.mapInArrow(run, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, trees array<binary>").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _moved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round of k-means: every entry becomes the mean of what is nearest to it, rounded down."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(books.shape), np.zeros((parts, entries))
        for batch in batches:
            for trees in batch.column(0).to_pylist():
                for part, tree in enumerate(map(pickle.loads, trees)):
                    for rows, summed, owner in tree.owners(books[part]):
                        if summed is None:
                            np.add.at(total[part], owner, tree.points[rows])
                            np.add.at(n[part], owner, 1)
                        else:
                            total[part, owner] += summed
                            n[part, owner] += len(rows)
        part, entry = np.nonzero(n)
        sums = pa.FixedSizeListArray.from_arrays(pa.array(total[part, entry].astype(np.int64).ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(n[part, entry].astype(np.int64)), sums],
                                         names=["part", "entry", "n", "sums"])

    summed = trees.select("trees").mapInArrow(run, "part long, entry long, n long, sums array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    books = books.copy()
    for part, entry, n, *sums in summed.collect():  # at most one row an entry
        books[part, entry] = [s // n for s in sums]
    return books


def vector_codes(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Code every vector by the nearest entry of each of four codebooks; one row per vector.

    Components are taken as whole 1024ths, rounded down.  Codebooks start as the vectors with the 256 smallest ids and move for
    four rounds.  Returns the id, ``code`` (two hex digits a part), ``error`` (squared distance from the coded vector), ``label_error`` (its
    sum over the vectors of the same label, nulls together) and ``codebooks_sha256``, a digest of all entries.

    Null vectors and those with null or non-finite components are left out.  All others have the length of the one with the smallest id,
    a multiple of four, or the job fails.  Ties go to the lower entry, repeated rows are coded alike, and a table without vectors gives an empty result.
    """
    rows = _whole_numbers(table, id_col, vector_col, label_col)
    first = [r.v for r in rows.select("id", "v").orderBy("id", "v").limit(ENTRIES).collect()]
    width = len(first[0]) if first else PARTS
    if width % PARTS or not width:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    books = np.array(first, float).reshape(len(first), PARTS, width // PARTS).swapaxes(0, 1)
    trees = _trees(rows, width)
    for _ in range(ROUNDS if first else 0):
        books = _moved(trees, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column(2).to_pylist()):
                ids, labels = (batch.column(c).slice(i, 1).flatten() for c in (0, 1))
                code, error = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids))
                for part, tree in enumerate(map(pickle.loads, trees)):
                    for rows, _, owner in tree.owners(books[part]):
                        code[rows, part] = owner
                        error[rows] += ((tree.points[rows] - books[part][owner]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(error.astype(np.int64))],
                                                 names=["id", "label", "code", "error"])

    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "label")]
    coded = stored(trees.mapInArrow(run, f"id {kinds[0]}, label {kinds[1]}, code string, error long")
                   .select("id", F.struct("label").alias("label"), "code", "error"))  # in a struct, null equals null
    summed = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    return join_spread(coded, summed, ["label"], "id").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
