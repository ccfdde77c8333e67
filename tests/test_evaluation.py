"""Evaluation operators against brute force on small scored tables."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from churnlab.operators import evaluation as ev

SCHEMA = "run_id string, EmployeeID bigint, split string, prediction_prob double, observed_label int"


def scored(spark, labels, scores, run="r", split="test"):
    rows = [(run, i, split, float(s), int(y)) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, SCHEMA)


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def balanced(labels, pred):
    rec = []
    for c in (0, 1):
        idx = [i for i, y in enumerate(labels) if y == c]
        if idx:
            rec.append(sum(pred[i] == c for i in idx) / len(idx))
    return sum(rec) / len(rec)


def test_fixture_auc_cutoff_and_weighted_metrics(spark):
    df = scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert ev.roc_auc(df, ["run_id"]).first()["auc"] == pytest.approx(0.75)
    best = ev.best_threshold(df, ["run_id"]).first()
    assert best["cutoff"] == pytest.approx(10 / 99)
    w = ev.weighted_metrics(ev.confusion(df, ["run_id"], best["cutoff"]), ["run_id"]).first()
    assert w["precision"] == pytest.approx(0.833333, rel=1e-5) and w["f1"] == pytest.approx(0.733333, rel=1e-5)


def test_auc_matches_pairs_with_ties(spark):
    rng = random.Random(7)
    labels = [rng.random() < 0.3 for _ in range(300)]
    scores = [round(rng.random(), 2) for _ in range(300)]
    df = scored(spark, labels, scores)
    assert ev.roc_auc(df, ["run_id"]).first()["auc"] == pytest.approx(brute_auc(labels, scores))
    reversed_auc = ev.roc_auc(df.withColumn("prediction_prob", -F.col("prediction_prob")), ["run_id"]).first()
    assert reversed_auc["auc"] == pytest.approx(1 - brute_auc(labels, scores))


def test_auc_is_null_with_one_class(spark):
    assert ev.roc_auc(scored(spark, [1, 1], [0.2, 0.3]), ["run_id"]).first()["auc"] is None


def test_binned_auc_within_tolerance(spark):
    rng = random.Random(3)
    labels = [rng.random() < 0.2 for _ in range(2000)]
    scores = [min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * y, 0.2))) for y in labels]
    df = scored(spark, labels, scores)
    approx = ev.roc_auc_binned(df, ["run_id"]).first()["auc"]
    assert abs(approx - brute_auc(labels, scores)) <= 0.005


def test_binned_auc_falls_back_to_exact_when_bins_are_too_coarse(spark):
    labels = [1, 0] * 50
    scores = [0.30001 + i * 1e-7 for i in range(100)]
    df = scored(spark, labels, scores)
    got = ev.roc_auc_binned(df, ["run_id"], bins=10).first()["auc"]
    assert got == pytest.approx(brute_auc(labels, scores))


def brute_roc(labels, scores):
    th = sorted(set(scores), reverse=True)
    tps = [sum(1 for y, s in zip(labels, scores) if y == 1 and s >= t) for t in th]
    fps = [sum(1 for y, s in zip(labels, scores) if y == 0 and s >= t) for t in th]
    keep = [0] + [i for i in range(1, len(th) - 1)
                  if fps[i + 1] - 2 * fps[i] + fps[i - 1] != 0 or tps[i + 1] - 2 * tps[i] + tps[i - 1] != 0]
    keep += [len(th) - 1] if len(th) > 1 else []
    P, N = sum(labels), len(labels) - sum(labels)
    return [(0, None, 0.0, 0.0)] + [(k + 1, th[i], fps[i] / N, tps[i] / P) for k, i in enumerate(keep)]


def test_roc_curve_matches_brute_force(spark):
    rng = random.Random(11)
    labels = [int(rng.random() < 0.4) for _ in range(120)]
    scores = [round(rng.random(), 1) for _ in range(120)]
    got = [(r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in
           ev.roc_curve(scored(spark, labels, scores), ["run_id"], buckets=4).orderBy("point").collect()]
    exp = brute_roc(labels, scores)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g[0] == e[0] and g[1] == e[1] and g[2] == pytest.approx(e[2]) and g[3] == pytest.approx(e[3])


def test_best_threshold_matches_brute_force(spark):
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(200)]
    scores = [rng.random() for _ in range(200)]
    best, arg = 0.0, 0.5
    for i in range(100):
        t = i / 99
        ba = balanced(labels, [int(s >= t) for s in scores])
        if ba > best:
            best, arg = ba, t
    row = ev.best_threshold(scored(spark, labels, scores), ["run_id"]).first()
    assert row["cutoff"] == pytest.approx(arg) and row["best_balanced_accuracy"] == pytest.approx(best)


def test_report_rows_and_laws(spark):
    labels, scores = [0, 0, 1, 1, 1, 0], [0.9, 0.2, 0.7, 0.4, 0.6, 0.1]
    df = scored(spark, labels, scores)
    cm = ev.confusion(df, ["run_id"], 0.5)
    c = cm.first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (2, 1, 1, 2)
    rep = {r["entry"]: r for r in ev.classification_report(cm, ["run_id"]).collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["f1"] == pytest.approx(4 / 6)
    w = ev.weighted_metrics(cm, ["run_id"]).first()
    assert w["recall"] == pytest.approx(rep["accuracy"]["f1"])


def test_scored_set_drops_nan_null_and_repeats(spark):
    rows = [("r", 1, "test", 0.4, 1), ("r", 1, "test", 0.4, 1), ("r", 2, "test", float("nan"), 0),
            ("r", 3, "test", None, 1), ("r", 4, "test", 0.7, None), ("r", 5, "test", 0.2, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert ev.scored_set(df).count() == 2
    preds = [r["prediction"] for r in ev.apply_cutoff(df, 0.4).orderBy("EmployeeID").collect()]
    assert preds == [1, 1, None, None, 1, 0]


def test_metric_records_prefix_test_split(spark):
    from churnlab.plans.evaluation_queries import bundle, metric_records
    df = scored(spark, [0, 1, 0, 1], [0.2, 0.7, 0.6, 0.9]).unionByName(
        scored(spark, [0, 1], [0.1, 0.8], split="train"))
    recs = {(r["split"], r["metric_key"]) for r in metric_records(bundle(df, ["run_id", "split"], 0.5)).collect()}
    assert ("test", "test_roc_auc") in recs and ("train", "roc_auc") in recs and len(recs) == 14
