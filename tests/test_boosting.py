"""Boosted trees grown from histograms, against MLlib's own."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from churnlab.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=600), rng.integers(0, 5, 600), rng.exponential(size=600), rng.integers(0, 2, (600, 12))])
    y = (x[:, 0] + 0.4 * x[:, 1] + x[:, 3] * x[:, 4] + rng.normal(size=600) > 1.5).astype(int)
    table = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "x array<double>, target int")
    return table.select(array_to_vector("x").alias("features"), "target").coalesce(1).persist()


def scores(model, rows):
    return np.array([r[0] for r in model.transform(rows).select(vector_to_array(F.col("probability"))[1]).collect()])


def test_the_order_and_layout_of_rows_leave_no_trace(rows):
    fitted = [boosting.fit_boosted_trees(boosting.BinnedRows(r, "features", "target"), 42, maxIter=7, maxDepth=3).get_state()
              for r in (rows, rows.repartition(5))]
    assert fitted[0] == fitted[1]


def test_one_pass_over_the_rows_for_each_level(spark, rows):
    data = boosting.BinnedRows(rows, "features", "target")
    data.blocks.count()
    spark.sparkContext.setJobGroup("levels", "levels of boosted trees")
    boosting.fit_boosted_trees(data, 42, maxIter=6, maxDepth=2)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("levels")) == 12


def test_rows_that_differ_in_nothing_get_one_leaf(spark):
    same = spark.createDataFrame([([1.0], i % 2) for i in range(8)], "x array<double>, target int")
    same = same.select(array_to_vector("x").alias("features"), "target")
    model = boosting.fit_boosted_trees(boosting.BinnedRows(same, "features", "target"), 42, maxIter=2)
    assert scores(model, same) == pytest.approx(0.5)
    assert model.used_inputs() == []


def test_several_fits_share_their_passes_over_the_rows(spark, rows):
    data = boosting.BinnedRows(rows, "features", "target")
    data.blocks.count()
    settings = [{"maxIter": 2, "maxDepth": 3}, {"maxIter": 7, "maxDepth": 2}, {"maxIter": 5, "maxDepth": 1, "featureSubsetStrategy": "0.5"}]
    spark.sparkContext.setJobGroup("fits", "several fits of boosted trees")
    together = dict(boosting.fit_each(data, 42, settings))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("fits")) == 14
    for k, chosen in enumerate(settings):
        assert together[k].get_state() == boosting.fit_boosted_trees(data, 42, **chosen).get_state()


def full_tree(depth, inputs):
    """A tree with all its nodes, numbered level by level."""
    rng = np.random.default_rng(depth)
    inner, nodes = 2 ** depth - 1, np.arange(2 ** (depth + 1) - 1)
    is_inner = nodes < inner
    return {"left": np.where(is_inner, 2 * nodes + 1, -1), "right": np.where(is_inner, 2 * nodes + 2, -1), "root": 0,
            "feature": np.where(is_inner, rng.integers(0, inputs, len(nodes)), -1), "threshold": rng.integers(0, 3, len(nodes))}


def test_rows_go_on_from_their_nodes_when_a_tree_gets_another_level():
    bins = np.random.default_rng(1).integers(0, 4, (9, 500))
    packing = boosting.Packing([4] * 9)
    columns = boosting.Columns(packing, packing.pack(lambda f: bins[f], 500))
    tree = full_tree(6, 9)
    ends = boosting.reached_nodes(tree, columns, 500)
    cut = {c: v if c == "root" else v[:63] for c, v in tree.items()}
    cut |= {c: np.where(np.arange(63) < 31, cut[c], -1) for c in ("left", "right", "feature")}
    before = boosting.reached_nodes(cut, columns, 500)
    tree["threshold"][:31] = -1  # earlier levels, which would now send every row to the right, are not looked at again
    np.testing.assert_array_equal(boosting.reached_nodes(tree, columns, 500, before), ends)


def test_deep_fits_side_by_side_equal_each_alone(rows):
    data = boosting.BinnedRows(rows.repartition(3), "features", "target")
    settings = [{"maxIter": 3, "maxDepth": depth, "minInstancesPerNode": 2} for depth in (7, 6, 1, 7, 5, 2)]
    for k, model in boosting.fit_each(data, 42, settings):
        assert model.get_state() == boosting.fit_boosted_trees(data, 42, **settings[k]).get_state()
