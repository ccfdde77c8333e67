"""Splits, folds, class weights, tree SHAP and model pipelines."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import features, splits


def labelled(spark, n0=80, n1=20, copies=0):
    rows = [(i, f"t{i}", 0) for i in range(n0)] + [(1000 + i, f"t{i}", 1) for i in range(n1)]
    rows += [(5, "t5", 0)] * copies  # exact repeated rows
    return spark.createDataFrame(rows, "EmployeeID bigint, stamp string, target int")


def counts(df, col):
    return sorted((r["target"], r[col], r["count"]) for r in df.groupBy("target", col).count().collect())


def test_split_quotas(spark):
    out = splits.stratified_split(labelled(spark), "target", ["EmployeeID", "stamp"])
    assert counts(out, "split") == [(0, "test", 12), (0, "train", 56), (0, "validation", 12),
                                    (1, "test", 3), (1, "train", 14), (1, "validation", 3)]


def test_split_does_not_depend_on_partitioning(spark):
    df = labelled(spark, 500, 120, copies=40)
    a = splits.stratified_split(df.repartition(1), "target", ["EmployeeID", "stamp"])
    b = splits.stratified_split(df.repartition(7, "stamp").sortWithinPartitions(F.rand(3)), "target",
                                ["EmployeeID", "stamp"])
    def rows(d):
        return sorted(tuple(r) for r in d.select("EmployeeID", "stamp", "target", "split").collect())

    assert rows(a) == rows(b)
    other_seed = splits.stratified_split(df, "target", ["EmployeeID", "stamp"], seed=7)
    assert rows(other_seed) != rows(a)


def test_every_row_in_one_split(spark):
    df = labelled(spark, 90, 33, copies=10)
    out = splits.stratified_split(df, "target", ["EmployeeID", "stamp"])
    assert out.count() == df.count()
    n = {0: 100, 1: 33}
    for (t, name, c) in counts(out, "split"):
        held = math.ceil(3 * n[t] / 10)
        test = math.ceil(held / 2)
        assert c == {"train": n[t] - held, "test": test, "validation": held - test}[name]


def test_folds_balanced(spark):
    out = splits.stratified_folds(labelled(spark, 83, 17), "target", ["EmployeeID", "stamp"], k=5)
    for t in (0, 1):
        sizes = [c for (tt, _, c) in counts(out, "fold") if tt == t]
        assert max(sizes) - min(sizes) <= 1 and len(sizes) == 5


def test_class_weights_balance(spark):
    w = splits.class_weights(labelled(spark), "target").collect()
    assert sum(r["rows"] * r["weight"] for r in w) == pytest.approx(100)
    assert {r["target"]: r["weight"] for r in w} == {0: pytest.approx(100 / 160), 1: pytest.approx(100 / 40)}


def test_noise_columns_are_seeded(spark):
    df = labelled(spark)
    a = features.add_noise_columns(df, 42, ["EmployeeID", "stamp"]).orderBy("EmployeeID").collect()
    b = features.add_noise_columns(df.repartition(3), 42, ["EmployeeID", "stamp"]).orderBy("EmployeeID").collect()
    assert a == b
    assert all(1 <= r["WorkLifeBalanceScore_dummy"] <= 5 for r in a)


# --- tree SHAP against brute force ----------------------------------------

def tiny_tree():
    # a made-up depth-2 tree on features 0 and 1, with feature 0 used twice
    left = np.array([1, 3, 5, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, -1, -1])
    feat = np.array([0, 1, 0, -1, -1, -1, -1])
    thr = np.array([0.5, 0.5, 1.5, 0, 0, 0, 0])
    value = np.array([0, 0, 0, 1.0, 3.0, -2.0, 5.0])
    cover = np.array([100.0, 60.0, 40.0, 20.0, 40.0, 30.0, 10.0])
    return {"left": left, "right": right, "feature": feat, "threshold": thr, "value": value,
            "cover": cover, "root": 0}


def cond_expectation(tree, x, known, j=0):
    if tree["left"][j] < 0:
        return tree["value"][j]
    f = tree["feature"][j]
    a, b = tree["left"][j], tree["right"][j]
    if f in known:
        return cond_expectation(tree, x, known, a if x[f] <= tree["threshold"][j] else b)
    c = tree["cover"]
    return (c[a] * cond_expectation(tree, x, known, a) + c[b] * cond_expectation(tree, x, known, b)) / c[j]


def brute_shap(tree, x, n):
    phi = np.zeros(n)
    for i in range(n):
        others = [k for k in range(n) if k != i]
        for r in range(len(others) + 1):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(n - len(s) - 1) / math.factorial(n)
                phi[i] += w * (cond_expectation(tree, x, set(s) | {i}) - cond_expectation(tree, x, set(s)))
    return phi


def test_class_ranks_are_a_permutation_per_class(spark, medium):
    # rows read from a table and exploded into classes: every class must get the positions
    # 0..n-1 exactly once, however the shuffles are planned
    rows = spark.read.parquet(f"{medium}/employee_records.parquet").select("EmployeeID", "extracted_at")
    rows = rows.where(F.col("EmployeeID") % 19 == 0)
    df = rows.withColumn("cls", F.explode(F.sequence(F.lit(0), F.lit(4))))
    ranked = splits.class_ranks(df, "cls", ["EmployeeID", "extracted_at", "cls"], seed=42)
    st = ranked.groupBy("cls").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("_rank").alias("d"),
                                   F.min("_rank").alias("lo"), F.max("_rank").alias("hi"),
                                   F.max("_class_rows").alias("rows")).collect()
    assert len(st) == 5
    for r in st:
        assert (r["d"], r["lo"], r["hi"], r["rows"]) == (r["n"], 0, r["n"] - 1, r["n"])


def random_tree(splits, inputs, rng):
    """Arrays of a tree grown by splitting random leaves at 0, 1 or 2."""
    left, right, feature, threshold = [-1], [-1], [-1], [0.0]
    for _ in range(splits):
        j = int(rng.choice([i for i, c in enumerate(left) if c < 0]))
        feature[j], threshold[j] = int(rng.integers(inputs)), float(rng.integers(3))
        left[j], right[j] = len(left), len(left) + 1
        for column, empty in ((left, -1), (right, -1), (feature, -1), (threshold, 0.0)):
            column.extend([empty, empty])
    cover = np.zeros(len(left))
    for j in reversed(range(len(left))):
        cover[j] = rng.integers(1, 9) if left[j] < 0 else cover[left[j]] + cover[right[j]]
    return {"left": np.array(left), "right": np.array(right), "feature": np.array(feature), "threshold": np.array(threshold),
            "value": rng.normal(size=len(left)), "cover": cover, "root": 0}
