"""Random forests grown from binned rows."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from churnlab.operators import boosting, forest


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=900), rng.integers(0, 5, 900), rng.integers(0, 2, (900, 7))])
    y = (x[:, 0] + x[:, 2] * x[:, 3] + rng.normal(size=900) > 0.8).astype(int)
    table = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "x array<double>, target int")
    return table.select(array_to_vector("x").alias("features"), "target").repartition(3, "features").persist()


def scores(model, rows):
    return np.array([r for r in model.transform(rows).select(vector_to_array(F.col("probability"))[1], "target").collect()])


@pytest.mark.parametrize("task_rows", [100, 100_000])
def test_trees_without_limits_tell_all_different_rows_apart(rows, monkeypatch, task_rows):
    monkeypatch.setattr(forest, "TASK_ROWS", task_rows)
    data = boosting.BinnedRows(rows, "features", "target")
    model = forest.fit_forest(data, 42, numTrees=2, featureSubsetStrategy="all", bootstrap=False)
    local = [(r[0].toArray(), r[1]) for r in rows.collect()]
    keys = [tuple(int(np.searchsorted(e, v)) for e, v in zip(data.edges, x)) for x, _ in local]
    alike = {k: np.mean([y for other, (_, y) in zip(keys, local) if other == k]) for k in set(keys)}
    np.testing.assert_allclose(scores(model, rows)[:, 0], [alike[k] for k in keys], atol=1e-6)


def test_deep_trees_take_few_passes_over_the_rows(spark, rows):
    data = boosting.BinnedRows(rows, "features", "target")
    spark.sparkContext.setJobGroup("forest", "a forest of deep trees")
    model = forest.fit_forest(data, 42, numTrees=20)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest")) <= 3
    assert len(model.trees) == 20


def test_saved_forest_scores_alike(spark, rows, tmp_path):
    model = forest.fit_forest(boosting.BinnedRows(rows, "features", "target"), 42, numTrees=7)
    model.write().save(str(tmp_path / "forest"))
    again = forest.ForestModel.load(str(tmp_path / "forest"))
    np.testing.assert_array_equal(scores(again, rows), scores(model, rows))
