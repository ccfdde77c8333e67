"""Order statistics and distribution distances against direct computation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import ordered


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    wide = [rng.choice([-1, 1]) * 10 ** rng.uniform(-8, 8) for _ in range(400)]
    return [*wide, 0.0, -0.0, 1.0, 2.0, 4.0, 0.5, np.nextafter(2.0, 0), 5e-324, 1e308, -1e308, *[3.0] * 500, *wide[:50]]


def test_ranges_ascend_with_values(spark, values):
    df = spark.createDataFrame([(float(v),) for v in [*values, float("inf"), float("-inf")]], "v double")
    got = sorted((r.v, r.r) for r in df.select("v", ordered.value_range("v").alias("r")).collect())
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:])) and len({r for _, r in got}) > 200


@pytest.mark.parametrize("n", [1, 2, 7, 900])
def test_quantiles_match_sorted_values(spark, values, n):
    picked = random.Random(n).sample(values, n)
    df = spark.createDataFrame([("a", float(v)) for v in picked] + [("b", 5.0)], "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    counts = df.groupBy("k", "v").count()
    got = {r.k: tuple(r)[1:] for r in ordered.quantiles(counts, probs, ["k"], "v", "count").collect()}
    assert got["b"] == (1, *[5.0] * 5)
    assert got["a"][0] == n and got["a"][1:] == pytest.approx(np.quantile(picked, probs).tolist(), rel=1e-12)


def test_distance_matches_direct_comparison(spark):
    rng = np.random.default_rng(3)
    left, right = rng.normal(size=300).round(1), rng.normal(0.4, 2, size=200).round(1)
    rows = [(float(v), 1, 0) for v in left] + [(float(v), 0, 1) for v in right]
    df = spark.createDataFrame([("a", *r) for r in rows] + [("b", 1.0, 1, 0)], "k string, v double, l long, r long")
    counts = df.groupBy("k", "v").agg(F.sum("l").alias("x"), F.sum("r").alias("y"))
    got = {r.k: r["shift"] for r in ordered.distance(counts, ["k"], "v", "x", "y").collect()}
    want = max(abs((left <= v).mean() - (right <= v).mean()) for v in [*left, *right])
    assert got["a"] == pytest.approx(want) and got["b"] is None
