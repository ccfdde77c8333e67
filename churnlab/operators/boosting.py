"""Gradient-boosted trees for a 0/1 label, grown from histograms.

Every training row is kept as bin numbers, several inputs to a number.  One Spark job for each level of a tree
adds up, per open node, input and bin, the rows and what the trees so far leave to explain; these sums, whose size
depends on the inputs and not on the rows, say where to split.  They are whole numbers, so the same rows give the same
trees in whatever order the parts arrive.

Trees minimise the logistic loss: the first is fitted to labels of -1 and 1, later ones to the loss's gradient, and the
probability of label 1 is 1 / (1 + exp(-2 x margin)).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.stages import StateModel

# executors need only numpy, pandas and pyarrow: this module's functions travel with the task
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
SAMPLE = 20_000  # rows that bin edges are taken from, as only their rough places matter; all rows are binned
PACKED = 1024  # different values of one packed number
UNIT = 2.0 ** 30  # gradients, at most 4 in size, are added up in whole numbers of 1 / UNIT
REFRESH = 5  # trees, and levels of larger trees, after which the rows' places are stored anew; with several fits, one of each
SMALL_TREE = 15  # nodes up to which evaluating every node for all rows beats following each row
ONE_STEP_BYTES = 100_000_000  # sums of all tasks that the driver adds up itself; larger ones are added up by tasks first


def tree_output(tree: dict, column: Callable, rows: int) -> np.ndarray:
    """The tree's value for each row; ``column(input)`` gives an input's values."""
    left, right, feature, threshold, value = (tree[c] for c in ("left", "right", "feature", "threshold", "value"))

    def below(j):
        if left[j] < 0:
            return value[j]
        return np.where(column(feature[j]) <= threshold[j], below(left[j]), below(right[j]))

    if len(left) <= SMALL_TREE:
        return np.broadcast_to(below(tree["root"]), rows)
    inputs = np.unique(feature[left >= 0])
    x = np.stack([column(f) for f in inputs])
    place = np.searchsorted(inputs, feature)
    node, at = np.full(rows, tree["root"]), np.arange(rows)
    while len(at):
        at = at[left[node[at]] >= 0]
        j = node[at]
        node[at] = np.where(x[place[j], at] <= threshold[j], left[j], right[j])
    return value[node]


# --- bins -----------------------------------------------------------------

def bin_edges(values: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Where to split an input: between all its values if they are few, else between groups of about equal size."""
    found, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    between = (found[:-1] + found[1:]) / 2
    if len(between) < bins:
        return between
    edges, upto, stride = [], np.cumsum(counts), counts.sum() / bins
    target = stride
    for before, after, edge in zip(upto[:-1], upto[1:], between):
        if abs(before - target) < abs(after - target):
            edges.append(edge)
            target += stride
    return np.array(edges)


class Packing:
    """How inputs share packed numbers: a group's bin numbers are the digits of one number below ``PACKED``."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes = list(sizes)
        self.groups, width = [], PACKED
        for f, size in enumerate(sizes):
            if size < 2:
                continue  # nothing to split
            if width * size > PACKED:
                self.groups.append([])
                width = 1
            self.groups[-1].append(f)
            width *= size
        self.inputs = [f for group in self.groups for f in group]
        self.place = {f: (g, k) for g, group in enumerate(self.groups) for k, f in enumerate(group)}

    def shape(self, group: int) -> list[int]:
        return [self.sizes[f] for f in self.groups[group]]

    def pack(self, column: Callable, rows: int) -> np.ndarray:
        """Packed numbers (groups x rows) from each input's bin numbers."""
        packed = np.zeros((len(self.groups), rows), np.uint16)
        for out, group in zip(packed, self.groups):
            for f in group:
                out *= self.sizes[f]
                out += column(f).astype(np.uint16)
        return packed

    def digits(self, f: int) -> np.ndarray:
        """The input's bin number for every packed number of its group."""
        group, k = self.place[f]
        shape = self.shape(group)
        return (np.arange(math.prod(shape)) // math.prod(shape[k + 1:]) % shape[k]).astype(np.uint8)

    def sums(self, packed: np.ndarray, node: np.ndarray, nodes: int, weights: np.ndarray) -> np.ndarray:
        """Rows and sums of weights per node and bin of every input that can split, and in the last column per node."""
        found = []
        for g in range(len(self.groups)):
            width = math.prod(self.shape(g))
            joint = packed[g] + node * width if nodes > 1 else packed[g]
            rest = np.stack([np.bincount(joint, w, nodes * width) for w in (None, weights)])
            for size in self.shape(g):
                rest = rest.reshape(2, nodes, size, -1)
                found.append(rest.sum(axis=3))
                rest = rest.sum(axis=2)
        found.append(np.stack([np.bincount(node, w, nodes) for w in (None, weights)])[:, :, None])
        return np.concatenate(found, axis=2).astype(np.int64)


class Columns:
    """The inputs' bin numbers, each unpacked when first asked for."""

    def __init__(self, packing: Packing, packed: np.ndarray):
        self.packing, self.packed = packing, packed
        self.bins = np.empty((len(packing.sizes), packed.shape[1]), np.uint8)
        self.known: set = set()

    def __call__(self, f: int) -> np.ndarray:
        if f not in self.known:
            self.known.add(f)
            self.bins[f] = self.packing.digits(f)[self.packed[self.packing.place[f][0]]]
        return self.bins[f]


class BinnedRows:
    """Training rows as packed bin numbers, one block per partition, which any number of fits can share."""

    def __init__(self, rows: DataFrame, features: str, label: str):
        vectors = rows.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"))
        self.rows = vectors.count()
        sample = vectors if self.rows <= SAMPLE else vectors.sample(SAMPLE / self.rows, 1)
        x = np.stack(sample.select("x").toPandas()["x"].to_numpy()) if self.rows else np.empty((0, 0))
        self.edges = edges = [bin_edges(column) for column in x.T]
        self.packing = packing = Packing([len(e) + 1 for e in edges])

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packed, labels, part = [], [], 0
            for batch in batches:
                if batch.num_rows:
                    values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                    packed.append(packing.pack(lambda f: np.searchsorted(edges[f], values[:, f]), batch.num_rows))
                    labels.append(batch.column(1).to_numpy() > 0)
                    part = batch.column(2)[0].as_py()
            if packed:
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "packed": [np.hstack(packed).tobytes()],
                                                  "labels": [np.concatenate(labels).tobytes()]})

        def opened(row) -> tuple:
            y = np.where(np.frombuffer(row["labels"], bool), np.int8(1), np.int8(-1))
            return row["part"], np.frombuffer(row["packed"], np.uint16).reshape(-1, len(y)), y

        made = vectors.withColumn("part", F.spark_partition_id()).mapInArrow(blocks, "part int, packed binary, labels binary")
        self.blocks = made.rdd.map(opened).persist(StorageLevel.MEMORY_AND_DISK)
        self.parts = self.blocks.getNumPartitions()

    def release(self) -> None:
        self.blocks.unpersist()


# --- growing trees --------------------------------------------------------

@dataclass
class Level:
    """What the next level of a growing tree needs: rows and gradients by input and bin of its open nodes."""

    trees: list  # all earlier trees of the fit
    growing: dict
    nodes: int
    share: float
    seed: int


def reached_nodes(tree: dict, columns: Columns, rows: int, node: np.ndarray | None = None) -> np.ndarray:
    """The node that each row ends at.  Rows of a larger tree go on from ``node``, where they were when it had fewer levels."""
    left, right, feature, threshold = (tree[c] for c in ("left", "right", "feature", "threshold"))
    if len(left) <= SMALL_TREE:
        return tree_output(tree | {"value": np.arange(len(left))}, columns, rows)
    for f in set(feature[left >= 0].tolist()):
        columns(f)
    bins, start = columns.bins.reshape(-1), feature * rows
    node = np.full(rows, tree["root"]) if node is None else node.astype(np.int64)
    at = np.flatnonzero(left[node] >= 0)
    while len(at):
        j = node[at]
        j = np.where(bins[start[j] + at] <= threshold[j], left[j], right[j])
        node[at] = j
        at = at[left[j] >= 0]
    return node


def _moved_on(packing: Packing, ahead: dict) -> Callable:
    """Brings each fit's margins and nodes in a block up to date: past its finished trees and down its growing one."""

    def run(block: tuple) -> tuple:
        part, packed, y, places = block
        columns = Columns(packing, packed)
        new = {}
        for fit, (margin, node) in places.items():
            if fit in ahead:
                finished, growing = ahead[fit]
                for tree in finished:
                    margin = margin + tree["weight"] * tree["value"][reached_nodes(tree, columns, len(y), node)]
                    node = None
                new[fit] = margin, reached_nodes(growing, columns, len(y), node).astype(np.int32)
        return part, packed, y, new

    return run


def _level_sums(packing: Packing, levels: dict) -> Callable:
    """Per fit and open node of its growing tree: rows and gradients by input and bin, and of all its rows in the last column."""

    def run(block: tuple) -> dict:
        part, packed, y, places = block
        found = {}
        for fit, (margin, node) in places.items():
            slots, nodes, first, share, seed = levels[fit]
            node = slots[node]
            used = node >= 0
            if share < 1.0:
                used &= np.random.default_rng([seed, part]).random(len(y)) < share
            rows, label = packed, y
            if not used.all():
                at = np.flatnonzero(used)
                rows, node, label, margin = packed.take(at, axis=1), node[at], y[at], margin[at]
            gradient = label.astype(float) if first else 4.0 * label / (1.0 + np.exp(2.0 * label * margin))
            found[fit] = packing.sums(rows, node, nodes, np.rint(gradient * UNIT))
        return found

    return run


def _add(some: dict, others: dict) -> dict:
    return some | {fit: some[fit] + sums if fit in some else sums for fit, sums in others.items()}


def best_splits(sums: np.ndarray, packing: Packing, least: int, allowed: np.ndarray | None = None) -> list[tuple | None]:
    """Per node: gain, input, bin, and the (rows, gradient) left and right of the best split, or None.

    Of splits that are equally good, the one of the first input and lowest bin is taken.
    """
    sizes = np.array([packing.sizes[f] for f in packing.inputs], dtype=int)
    if not len(sizes):
        return [None] * sums.shape[1]
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    upto = np.cumsum(sums[:, :, :-1], axis=2)
    before = np.concatenate([np.zeros_like(upto[:, :, :1]), upto[:, :, ends[:-1] - 1]], axis=2)
    left = upto - before[:, :, owner]
    total = sums[:, :, -1:]
    right = total - left
    n_left, n_right, n = left[0], right[0], total[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[1] / UNIT) ** 2 / n_left + (right[1] / UNIT) ** 2 / n_right - (total[1] / UNIT) ** 2 / n
    possible = (n_left >= max(least, 1)) & (n_right >= max(least, 1)) & (gain > 1e-12 * n)
    if allowed is not None:
        possible &= allowed[:, np.array(packing.inputs)[owner]]
    gain = np.where(possible, gain, -np.inf)
    found: list = []
    for k, at in enumerate(gain.argmax(axis=1)):
        if gain[k, at] == -np.inf:
            found.append(None)
            continue
        f = owner[at]
        found.append((float(gain[k, at]), packing.inputs[f], int(at - (ends[f] - sizes[f])), left[:, k, at], right[:, k, at]))
    return found


def _grow(data: BinnedRows, trees: list, depth: int, least: int, inputs: int, share: float,
          seed: int) -> Generator[Level, np.ndarray, dict]:
    """One regression tree on the gradients; its thresholds are bin numbers.  Asks for the sums of each level."""
    rng = np.random.default_rng(seed)
    tree = {"left": [-1], "right": [-1], "feature": [-1], "threshold": [0], "value": [0.0], "cover": [0], "gain": [0.0]}
    open_nodes, asked, parents, above = [0], [0], [], None
    for level in range(max(depth, 1)):
        slots = np.full(len(tree["left"]), -1)
        slots[asked] = np.arange(len(asked))
        growing = {c: np.array(tree[c]) for c in ("left", "right", "feature", "threshold")} | {"value": slots, "root": 0}
        sums = yield Level(trees, growing, len(asked), share, seed)
        if parents:  # the larger child of each split has what the smaller one leaves of their parent
            at = np.searchsorted(open_nodes, asked)
            both = np.empty((2, len(open_nodes), sums.shape[2]), np.int64)
            both[:, at], both[:, at ^ 1] = sums, above[:, parents] - sums
            sums = both
        if level == 0:
            n, total = sums[:, 0, -1]
            tree["cover"][0], tree["value"][0] = int(n), float(total / UNIT / max(n, 1))
            if depth == 0:
                break
        allowed = None
        if inputs < len(data.edges):
            allowed = rng.random((len(open_nodes), len(data.edges))).argsort(axis=1) < inputs
        children, asked, parents, above = [], [], [], sums
        for slot, (node, split) in enumerate(zip(open_nodes, best_splits(sums, data.packing, least, allowed))):
            if split is None:
                continue
            parents.append(slot)
            asked.append(len(tree["left"]) + int(split[4][0] < split[3][0]))
            tree["gain"][node], tree["feature"][node], tree["threshold"][node] = split[:3]
            for side, (n, total) in zip(("left", "right"), split[3:]):
                tree[side][node] = len(tree["left"])
                children.append(len(tree["left"]))
                for name, value in (("left", -1), ("right", -1), ("feature", -1), ("threshold", 0), ("gain", 0.0),
                                    ("cover", int(n)), ("value", float(total / UNIT / n))):
                    tree[name].append(value)
        open_nodes = children
        if not open_nodes:
            break
    return {c: np.array(v) for c, v in tree.items()} | {"root": 0}


def _boost(data: BinnedRows, seed: int, maxIter: int = 20, maxDepth: int = 5, stepSize: float = 0.1,
           subsamplingRate: float = 1.0, minInstancesPerNode: int = 1,
           featureSubsetStrategy: str = "all") -> Generator[Level, np.ndarray, list]:
    """The trees of one fit, which asks for the sums of each level."""
    share = 1.0 if featureSubsetStrategy == "all" else float(featureSubsetStrategy)
    inputs = math.ceil(share * len(data.edges))
    trees: list = []
    for m in range(maxIter):
        tree = yield from _grow(data, trees, maxDepth, minInstancesPerNode, inputs, subsamplingRate, seed + m)
        trees.append(tree | {"weight": stepSize if m else 1.0})
    return trees


def _dealt(data: BinnedRows, settings: Sequence[dict]) -> RDD:
    """The blocks with each fit's margins and nodes; few blocks are repeated, each time for other fits, to occupy all cores."""
    cores, parts = data.blocks.context.defaultParallelism, data.parts
    groups = min(len(settings), cores // parts if parts <= cores else -(-2 * cores // parts))
    longest = sorted(range(len(settings)), key=lambda k: -settings[k].get("maxIter", 20) * settings[k].get("maxDepth", 5))
    fits = [longest[g::groups] for g in range(groups)]

    def start(block: tuple, group: int) -> tuple:
        part, packed, y = block
        return part, packed, y, {fit: (np.zeros(len(y)), None) for fit in fits[group]}

    if groups == 1:
        return data.blocks.map(lambda block: start(block, 0))
    repeated = data.blocks.flatMap(lambda block: [(block[0] * groups + g, (block, g)) for g in range(groups)])
    return repeated.partitionBy(parts * groups, int).map(lambda pair: start(*pair[1])).persist(StorageLevel.MEMORY_AND_DISK)


def fit_each(data: BinnedRows, seed: int, settings: Sequence[dict]) -> Iterator[tuple[int, BoostedTreesModel]]:
    """Fit boosted trees with each of the ``settings``; gives a fit's number and model when it ends.

    All fits grow side by side: one pass over the rows serves the next level of each.
    """
    if not data.rows:
        raise ValueError("no training rows")
    fits = {k: _boost(data, seed, **chosen) for k, chosen in enumerate(settings)}
    state, stale, sums = _dealt(data, settings), None, dict.fromkeys(fits)
    stored, passes = dict.fromkeys(fits, 0), 0  # trees that the stored margins include, and passes since they were stored
    try:
        while fits:
            levels = {}
            for k in list(fits):
                try:
                    levels[k] = fits[k].send(sums[k])
                except StopIteration as end:
                    del fits[k]
                    yield k, _model(data, end.value)
            if not levels:
                break
            ahead = {k: (level.trees[stored[k]:], level.growing) for k, level in levels.items()}
            passes += 1
            if stale is not None:  # the last pass has read, and so stored, the newer places
                stale.unpersist()
                stale = None
            move = _moved_on(data.packing, ahead)
            behind = sum(len(finished) + passes * (len(growing["left"]) > SMALL_TREE) for finished, growing in ahead.values())
            current = state.map(move)
            if behind >= max(REFRESH, len(ahead)):
                stale, state = state, current.persist(StorageLevel.MEMORY_AND_DISK)
                stored, passes = {k: len(level.trees) for k, level in levels.items()}, 0
            add = _level_sums(data.packing, {
                k: (level.growing["value"], level.nodes, not level.trees, level.share, level.seed) for k, level in levels.items()})
            size = 16 * data.parts * sum(level.nodes for level in levels.values()) * (1 + sum(data.packing.sizes))
            sums = current.map(add).treeReduce(_add, 1 if size <= ONE_STEP_BYTES else 2)
    finally:
        for kept in (stale, state):
            if kept is not None:
                kept.unpersist()


def fit_boosted_trees(data: BinnedRows, seed: int, **settings) -> BoostedTreesModel:
    """Fit ``maxIter`` trees; the settings mean what they mean for MLlib's ``GBTClassifier``.

    ``featureSubsetStrategy`` is "all" or the share of inputs that each split chooses among.
    """
    [(_, model)] = fit_each(data, seed, [settings])
    return model


def _model(data: BinnedRows, trees: list) -> BoostedTreesModel:
    stored = []
    for tree in trees:
        edges = [float(data.edges[f][b]) if f >= 0 else 0.0 for f, b in zip(tree["feature"], tree["threshold"])]
        stored.append({c: tree[c].tolist() for c in ("left", "right", "feature", "value", "cover", "gain")} | {"threshold": edges})
    return BoostedTreesModel({"trees": stored, "weights": [t["weight"] for t in trees], "inputs": len(data.edges)})


# --- the fitted model -----------------------------------------------------

class BoostedTreesModel(StateModel):
    """Adds ``probability``, the vector of both labels' probabilities, to rows with a ``features`` vector."""

    def ensemble(self) -> dict:
        """Node arrays of every tree (children, split, threshold, value, cover) and the tree weights."""
        state = self.get_state()
        whole = ("left", "right", "feature")
        trees = [{c: np.array(v, dtype=np.int64 if c in whole else float) for c, v in t.items()} | {"root": 0}
                 for t in state["trees"]]
        return {"trees": trees, "weights": state["weights"]}

    def used_inputs(self) -> list[int]:
        """Vector positions that some tree splits on."""
        return sorted({f for t in self.get_state()["trees"] for f in t["feature"] if f >= 0})

    @property
    def featureImportances(self) -> DenseVector:
        """Each input's share of the loss that all splits remove."""
        state = self.get_state()
        total = np.zeros(state["inputs"])
        for t in state["trees"]:
            inner = np.array(t["feature"]) >= 0
            np.add.at(total, np.array(t["feature"])[inner], np.array(t["gain"])[inner])
        return DenseVector(total / total.sum() if total.sum() > 0 else total)

    def _transform(self, df: DataFrame) -> DataFrame:
        ensemble, used = self.ensemble(), self.used_inputs()
        places = {f: k for k, f in enumerate(used)}

        @F.pandas_udf("double")
        def probability(columns: pd.DataFrame) -> pd.Series:
            values = [columns.iloc[:, k].to_numpy() for k in range(columns.shape[1])]
            margin = np.zeros(len(columns))
            for tree, weight in zip(ensemble["trees"], ensemble["weights"]):
                margin += weight * tree_output(tree, lambda f: values[places[f]], len(columns))
            return pd.Series(1.0 / (1.0 + np.exp(-2.0 * margin)))

        x = vector_to_array(F.col("features"))
        read = F.struct(*[x[f].alias(f"x{f}") for f in used or [0]])
        scored = df.withColumn("_probability", probability(read))
        p = F.col("_probability")
        return scored.withColumn("probability", array_to_vector(F.array(1.0 - p, p))).drop("_probability")
