"""Random forests for a 0/1 label, grown from binned rows to any depth.

Nodes with many rows are split level by level, one pass over the rows for all trees.  The rows of a node with few enough
for one task are brought together there, and everything below the node is grown at once.  Splits are found from whole
numbers and random choices hang on the seed, the tree and the node, so the same rows give the same forest.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.boosting import BinnedRows, Columns, Packing
from churnlab.operators.stages import StateModel

# executors need only numpy, pandas and pyarrow: this module's functions travel with the task
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_ROWS = 50_000  # rows of a node, repeats counted, from which one task grows all that is below
BATCH_ROWS = 20_000_000  # rows times trees that are grown, and shuffled, at a time
NODE = {"feature": np.int16, "bin": np.uint8, "child": np.int32, "value": np.float32, "cover": np.int32}


class Tree:
    """A growing tree: node arrays, where ``child`` is a split's left child and the right one comes next."""

    def __init__(self, counts: np.ndarray, seed: Sequence[int], inputs: int, least: int):
        self.rng, self.inputs, self.least = np.random.default_rng(seed), inputs, least
        self.counts, self.levels, self.gain = np.empty((0, 2), np.int64), np.empty(0, np.int64), {}
        self.nodes = {c: np.empty(0, t) for c, t in NODE.items()}
        self._append(counts.reshape(1, 2), np.zeros(1, np.int64))

    def _append(self, counts: np.ndarray, levels: np.ndarray) -> None:
        n = counts.sum(axis=1)
        new = {"feature": np.full(len(n), -1), "bin": np.zeros(len(n)), "child": np.full(len(n), -1),
               "value": counts[:, 1] / np.maximum(n, 1), "cover": n}
        self.nodes = {c: np.concatenate([old, new[c].astype(NODE[c])]) for c, old in self.nodes.items()}
        self.counts, self.levels = np.concatenate([self.counts, counts]), np.concatenate([self.levels, levels])

    def divisible(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        """Those of the nodes that hold both labels and may be split further."""
        counts = self.counts[nodes]
        return nodes[(counts.min(axis=1) > 0) & (counts.sum(axis=1) >= 2 * self.least) & (self.levels[nodes] < depth)]

    def choose(self, nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The inputs that each node's split chooses among."""
        return self.rng.random((len(nodes), len(sizes))).argsort(axis=1)[:, :self.inputs]

    def split(self, nodes: np.ndarray, chosen: np.ndarray, sizes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Split the nodes where the Gini impurity falls most; gives the new children."""
        widths = sizes[chosen]
        ends = np.cumsum(widths.ravel())
        owner = np.repeat(np.arange(len(ends)), widths.ravel())
        upto = np.concatenate([np.zeros((1, 2)), np.cumsum(sums.reshape(-1, 2), axis=0)])
        left = upto[1:] - upto[ends - widths.ravel()][owner]
        total = self.counts[nodes].astype(float)[owner // chosen.shape[1]]
        right = total - left
        n_left, n_right = left.sum(axis=1), right.sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            # the fall in impurity times the node's rows
            gain = 2 * (total.prod(axis=1) / total.sum(axis=1) - left.prod(axis=1) / n_left - right.prod(axis=1) / n_right)
        least = max(self.least, 1)
        gain = np.where((n_left >= least) & (n_right >= least) & (gain > 1e-9), gain, -1.0)
        starts = np.concatenate([[0], np.cumsum(widths.sum(axis=1))[:-1]])
        best = np.maximum.reduceat(gain, starts)
        hits = np.flatnonzero(gain == best[owner // chosen.shape[1]])
        at = hits[np.unique(owner[hits] // chosen.shape[1], return_index=True)[1]]
        done = best > 0
        at, parents = at[done], nodes[done]
        feature = chosen.ravel()[owner[at]]
        self.nodes["feature"][parents] = feature
        self.nodes["bin"][parents] = at - (ends - widths.ravel())[owner[at]]
        first = len(self.counts)
        self.nodes["child"][parents] = first + 2 * np.arange(len(parents))
        for f, g in zip(feature.tolist(), best[done].tolist()):
            self.gain[f] = self.gain.get(f, 0.0) + g
        self._append(np.stack([left[at], right[at]], axis=1).reshape(-1, 2).astype(np.int64), np.repeat(self.levels[parents] + 1, 2))
        return np.arange(first, len(self.counts))

    def graft(self, node: int, below: dict, gain: dict) -> None:
        """Put a tree grown elsewhere in the place of a leaf."""
        moved = dict(below, child=np.where(below["child"] < 0, -1, below["child"] + len(self.nodes["child"]) - 1))
        for c, old in self.nodes.items():
            old[node] = moved[c][0]
            self.nodes[c] = np.concatenate([old, moved[c][1:].astype(NODE[c])])
        for f, g in gain.items():
            self.gain[f] = self.gain.get(f, 0.0) + g


def label_sums(bins: np.ndarray, slot: np.ndarray, chosen: np.ndarray, sizes: np.ndarray, repeats: np.ndarray,
               y: np.ndarray) -> np.ndarray:
    """Rows of both labels per node, chosen input and bin, in one row of numbers; ``slot`` is each row's node."""
    widths = sizes[chosen]
    starts = (np.cumsum(widths.ravel()) - widths.ravel()).reshape(widths.shape)
    place = starts[slot] + np.take_along_axis(bins, chosen[slot], axis=1)
    place = 2 * place + y[:, None]
    return np.bincount(place.ravel(), np.repeat(repeats, chosen.shape[1]), 2 * int(widths.sum())).astype(np.int64)


def leaf_of(nodes: dict, bins: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches."""
    node, at = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while len(at):
        at = at[nodes["child"][node[at]] >= 0]
        j = node[at]
        node[at] = nodes["child"][j] + (bins[at, nodes["feature"][j]] > nodes["bin"][j])
    return node


def grow_below(bins: np.ndarray, repeats: np.ndarray, y: np.ndarray, sizes: np.ndarray, seed: Sequence[int], depth: int,
               inputs: int, least: int) -> Tree:
    """The whole tree below a node, from the node's rows."""
    tree = Tree(np.bincount(y, repeats, 2).astype(np.int64), seed, inputs, least)
    node, nodes = np.zeros(len(y), np.int64), tree.divisible(np.zeros(1, np.int64), depth)
    while len(nodes):
        slots = np.full(len(tree.counts), -1)
        slots[nodes] = np.arange(len(nodes))
        kept = slots[node] >= 0
        bins, repeats, y, node = bins[kept], repeats[kept], y[kept], node[kept]
        chosen = tree.choose(nodes, sizes)
        children = tree.split(nodes, chosen, sizes, label_sums(bins, slots[node], chosen, sizes, repeats, y))
        child = tree.nodes["child"][node]
        right = bins[np.arange(len(node)), tree.nodes["feature"][node]] > tree.nodes["bin"][node]
        node = np.where(child < 0, 0, child + right)  # the root is no longer open: rows of finished nodes go there
        nodes = tree.divisible(children, depth)
    return tree


def unpacked(packing: Packing, packed: np.ndarray) -> np.ndarray:
    """Bin numbers (rows x inputs) of packed rows."""
    bins, column = np.zeros((packed.shape[1], len(packing.sizes)), np.uint8), Columns(packing, packed)
    for f in packing.inputs:
        bins[:, f] = column(f)
    return bins


def _add(some: dict, others: dict) -> dict:
    return some | {t: some[t] + sums if t in some else sums for t, sums in others.items()}


def fit_forest(data: BinnedRows, seed: int, numTrees: int = 100, maxDepth: int = 30, minInstancesPerNode: int = 1,
               featureSubsetStrategy: str = "sqrt", bootstrap: bool = True, impurity: str = "gini") -> ForestModel:
    """Fit ``numTrees`` classification trees; the settings mean what they mean for MLlib's ``RandomForestClassifier``."""
    if not data.rows:
        raise ValueError("no training rows")
    if impurity != "gini":
        raise ValueError(f"unknown impurity: {impurity}")
    size = len(data.edges)
    inputs = {"all": size, "sqrt": math.ceil(math.sqrt(size)), "log2": max(1, math.ceil(math.log2(size)))}[featureSubsetStrategy]
    step = max(1, BATCH_ROWS // data.rows)
    trees = []
    for first in range(0, numTrees, step):
        trees += _grow(data, seed, range(first, min(first + step, numTrees)), maxDepth, inputs, minInstancesPerNode, bootstrap)
    share = np.zeros(size)
    for tree in trees:
        total = sum(tree.gain.values())
        for f, g in tree.gain.items():
            share[f] += g / total
    edges = [e.tolist() for e in data.edges]
    return ForestModel({"edges": edges, "importances": (share / max(share.sum(), 1e-300)).tolist()}, [t.nodes for t in trees])


def _grow(data: BinnedRows, seed: int, numbers: Sequence[int], depth: int, inputs: int, least: int, bootstrap: bool) -> list[Tree]:
    packing, sizes = data.packing, np.array(data.packing.sizes)

    def drawn(block: tuple, tree: int) -> np.ndarray:
        part, _, y = block
        return np.random.default_rng([seed, tree, part]).poisson(1.0, len(y)) if bootstrap else np.ones(len(y), np.int64)

    def labels(block: tuple) -> dict:
        return {t: np.bincount(block[2] > 0, drawn(block, t), 2).astype(np.int64) for t in numbers}

    def reached(block: tuple, wanted: dict) -> Iterator[tuple]:
        """Per tree: the drawn rows in wanted nodes, and which of these each is in."""
        bins = unpacked(packing, block[1])
        for t, (nodes, ids) in wanted.items():
            slots = np.full(len(nodes["child"]), -1)
            slots[ids] = np.arange(len(ids))
            repeats, slot = drawn(block, t), slots[leaf_of(nodes, bins)]
            at = np.flatnonzero((slot >= 0) & (repeats > 0))
            yield t, bins, at, slot[at], repeats[at]

    def level_sums(wanted: dict, chosen: dict) -> Callable:
        return lambda block: {t: label_sums(bins[at], slot, chosen[t], sizes, repeats, (block[2][at] > 0).astype(np.int64))
                              for t, bins, at, slot, repeats in reached(block, wanted)}

    counts = data.blocks.map(labels).treeReduce(_add, 1)
    trees = {t: Tree(counts[t], [seed, t], inputs, least) for t in numbers}
    fresh = {t: np.zeros(1, np.int64) for t in numbers}
    small: dict = {t: [] for t in numbers}
    while True:
        wanted, chosen = {}, {}
        for t, nodes in fresh.items():
            nodes = trees[t].divisible(nodes, depth)
            large = trees[t].counts[nodes].sum(axis=1) > TASK_ROWS
            small[t] += nodes[~large].tolist()
            if large.any():
                wanted[t] = trees[t].nodes, nodes[large]
                chosen[t] = trees[t].choose(nodes[large], sizes)
        if not wanted:
            break
        sums = data.blocks.map(level_sums(wanted, chosen)).treeReduce(_add, 2)
        fresh = {t: trees[t].split(nodes, chosen[t], sizes, sums[t]) for t, (_, nodes) in wanted.items()}

    roots = [(t, node) for t in numbers for node in small[t]]
    if not roots:
        return list(trees.values())
    levels = [int(trees[t].levels[node]) for t, node in roots]
    wanted = {t: (trees[t].nodes, np.array(nodes)) for t, nodes in small.items() if nodes}
    before = {t: k for k, (t, node) in reversed(list(enumerate(roots)))}

    def pieces(block: tuple) -> Iterator[tuple]:
        for t, _, at, slot, repeats in reached(block, wanted):
            order = np.argsort(slot, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(slot[order])) + 1):
                if len(rows):
                    yield before[t] + int(slot[rows[0]]), (block[1][:, at[rows]], repeats[rows].astype(np.uint8), block[2][at[rows]] > 0)

    def below(item: tuple) -> tuple:
        key, found = item
        packed, repeats, y = (np.concatenate(part, axis=-1) for part in zip(*found))
        tree = grow_below(unpacked(packing, packed), repeats.astype(np.int64), y.astype(np.int64), sizes, [seed, *roots[key]],
                          depth - levels[key], inputs, least)
        return key, tree.nodes, tree.gain

    tasks = min(len(roots), max(data.blocks.context.defaultParallelism, len(numbers) * data.rows // TASK_ROWS))
    for key, nodes, gain in sorted(data.blocks.flatMap(pieces).groupByKey(tasks, int).map(below).collect(), key=lambda r: r[0]):
        t, node = roots[key]
        trees[t].graft(node, nodes, gain)
    return list(trees.values())


# --- the fitted model -----------------------------------------------------

class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        rows = [(k, *[bytearray(tree[c].tobytes()) for c in NODE]) for k, tree in enumerate(self.instance.trees)]
        schema = "tree int, " + ", ".join(f"{c} binary" for c in NODE)
        self.sparkSession.createDataFrame(rows, schema).write.parquet(os.path.join(path, "trees"))


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        rows = self.sparkSession.read.parquet(os.path.join(path, "trees")).orderBy("tree").toLocalIterator()
        model.trees = [{c: np.frombuffer(bytes(r[c]), t) for c, t in NODE.items()} for r in rows]
        return model


class ForestModel(StateModel):
    """Adds ``probability``, the mean of the trees' shares of both labels, to rows with a ``features`` vector."""

    def __init__(self, state: dict | None = None, trees: Sequence[dict] = ()):
        super().__init__(state)
        self.trees = list(trees)

    def write(self) -> _ForestWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> _ForestReader:
        return _ForestReader(cls)

    def ensemble(self) -> dict:
        """Node arrays of every tree (children, split, threshold, value, cover) and the tree weights."""
        edges = [np.array([*e, 0.0]) for e in self.get_state()["edges"]]
        starts = np.cumsum([0, *map(len, edges)])[:-1]
        flat, trees = np.concatenate(edges), []
        for t in self.trees:
            left, feature = t["child"].astype(np.int64), t["feature"].astype(np.int64)
            trees.append({"left": left, "right": np.where(left < 0, -1, left + 1), "feature": feature, "root": 0,
                          "threshold": np.where(left < 0, 0.0, flat[starts[feature] + t["bin"]]),
                          "value": t["value"].astype(float), "cover": t["cover"].astype(float)})
        return {"trees": trees, "weights": [1.0 / len(trees)] * len(trees)}

    def used_inputs(self) -> list[int]:
        """Vector positions that some tree splits on."""
        return sorted({int(f) for t in self.trees for f in np.unique(t["feature"]) if f >= 0})

    @property
    def featureImportances(self) -> DenseVector:
        """Each input's share of the fall in impurity, averaged over the trees."""
        return DenseVector(self.get_state()["importances"])

    def _transform(self, df: DataFrame) -> DataFrame:
        edges = [np.array(e) for e in self.get_state()["edges"]]
        trees = df.sparkSession.sparkContext.broadcast(self.trees)

        @F.pandas_udf("double")
        def probability(vectors: pd.Series) -> pd.Series:
            if not len(vectors):
                return pd.Series([], dtype=float)
            x = np.stack(vectors.to_numpy())
            bins = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1).astype(np.uint8)
            return pd.Series(sum(t["value"][leaf_of(t, bins)].astype(float) for t in trees.value) / len(trees.value))

        scored = df.withColumn("_probability", probability(vector_to_array(F.col("features"))))
        p = F.col("_probability")
        return scored.withColumn("probability", array_to_vector(F.array(1.0 - p, p))).drop("_probability")
