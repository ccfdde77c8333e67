"""Isotonic calibration against its definition, on small invented scores with many ties."""

import random

import pytest

from churnlab.operators import calibration


def closest(points: list[tuple[float, int]]) -> dict[float, float]:
    """Per score, the highest over all lower starts of the lowest mean over all higher ends."""
    scores = sorted({s for s, _ in points})

    def mean(low, high):
        found = [y for s, y in points if low <= s <= high]
        return sum(found) / len(found)

    return {s: max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


def test_curve_is_the_closest_that_never_falls(spark):
    rng = random.Random(4)
    points = {g: [(s := rng.randrange(40) / 39, int(rng.random() < s)) for _ in range(90)] for g in "ab"}
    points["c"] = [(0.5, 1)]
    rows = spark.createDataFrame([(g, s, y) for g, found in points.items() for s, y in found],
                                 "run string, prediction_prob double, observed_label int")
    curve = calibration.isotonic_curve(rows, ["run"])
    wanted = spark.createDataFrame([*((g, s) for g in points for s in closest(points[g])), ("c", 0.1), ("c", 0.9), ("d", 0.5)],
                                   "run string, prediction_prob double")
    got = {(r.run, r.prediction_prob): r.calibrated_prob for r in calibration.on_curve(wanted, curve, ["run"]).collect()}
    expected = {(g, s): v for g in points for s, v in closest(points[g]).items()} | {("c", 0.1): 1.0, ("c", 0.9): 1.0, ("d", 0.5): None}
    assert got == {k: v if v is None else pytest.approx(v) for k, v in expected.items()}
