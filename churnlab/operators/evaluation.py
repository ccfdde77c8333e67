"""Evaluation of scored rows: confusion counts, metrics, ROC, AUC and cutoffs.

Everything works on a scored table (group keys, 0/1 label, score) and needs
no model.  Counts are grouped aggregates.  Anything that needs scores in
order (ROC points, exact AUC) runs on the distinct scores of each group,
bucketed by score range: bucket totals form a small table whose prefix sums
give each bucket its offset, and a window runs inside each (group, bucket).
So a run holding most rows is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
CUTOFF_STEPS = 99


def scored_set(log: DataFrame, keys: Sequence[str] = ("run_id", "EmployeeID"),
               score: str = "prediction_prob", label: str = "observed_label",
               extra: Sequence[str] = ("split",)) -> DataFrame:
    """Rows with a label and a real score; a row repeated for the same keys counts once.

    Repeats are exact copies, so the needed columns are de-duplicated with a
    hash aggregate on all of them (``dropDuplicates`` on a key subset would keep
    ``first`` of each other column, which plans as a sort-based aggregate).
    """
    s = F.col(score)
    cols = list(dict.fromkeys(list(keys) + [c for c in extra if c in log.columns] + [score, label]))
    return (log.where(F.col(label).isNotNull() & s.isNotNull() & ~F.isnan(s))
            .select(*cols).distinct())


def predicted(score: str, cutoff) -> F.Column:
    t = cutoff if isinstance(cutoff, F.Column) else F.lit(float(cutoff))
    return (F.col(score) >= t).cast("int")


def confusion(scored: DataFrame, groups: Sequence[str], cutoff=0.5, score: str = "prediction_prob",
              label: str = "observed_label") -> DataFrame:
    """groups, tn, fp, fn, tp at the cutoff (a number or a column, e.g. a per-group cutoff)."""
    p = predicted(score, cutoff)
    y = F.col(label)
    return scored.groupBy(*groups).agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p, r):
    return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))


def class_metrics(tn="tn", fp="fp", fn="fn", tp="tp") -> dict:
    """Per-class precision, recall, F1 and support from confusion columns (undefined is 0)."""
    tn, fp, fn, tp = F.col(tn), F.col(fp), F.col(fn), F.col(tp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return {"p1": p1, "r1": r1, "f1_1": _f1(p1, r1), "s1": tp + fn,
            "p0": p0, "r0": r0, "f1_0": _f1(p0, r0), "s0": tn + fp, "n": tn + fp + fn + tp}


def accuracy_exprs() -> dict:
    m = class_metrics()
    n = m["n"]
    present = (m["s1"] > 0).cast("int") + (m["s0"] > 0).cast("int")
    rec_sum = F.when(m["s1"] > 0, m["r1"]).otherwise(0.0) + F.when(m["s0"] > 0, m["r0"]).otherwise(0.0)
    return {"accuracy": F.try_divide((F.col("tp") + F.col("tn")).cast("double"), n.cast("double")),
            "balanced_accuracy": F.try_divide(rec_sum, present.cast("double")),
            "n": n.cast("bigint")}


def weighted_exprs() -> dict:
    m = class_metrics()
    n = m["n"].cast("double")
    w1, w0 = m["s1"] / n, m["s0"] / n
    return {"precision": w1 * m["p1"] + w0 * m["p0"],
            "recall": w1 * m["r1"] + w0 * m["r0"],
            "f1": w1 * m["f1_1"] + w0 * m["f1_0"]}


def binary_exprs(positive: int = 1) -> dict:
    m = class_metrics()
    if positive == 1:
        return {"precision": m["p1"], "recall": m["r1"], "f1": m["f1_1"]}
    return {"precision": m["p0"], "recall": m["r0"], "f1": m["f1_0"]}


def accuracy_metrics(cm: DataFrame, groups: Sequence[str]) -> DataFrame:
    e = accuracy_exprs()
    return cm.select(*groups, e["accuracy"].alias("accuracy"), e["balanced_accuracy"].alias("balanced_accuracy"),
                     e["n"].alias("n"))


def weighted_metrics(cm: DataFrame, groups: Sequence[str]) -> DataFrame:
    e = weighted_exprs()
    return cm.select(*groups, *[v.alias(k) for k, v in e.items()])


def class_prediction_metrics(rows: DataFrame, groups: Sequence[str], predicted_class: str = "predicted_class",
                             label: str = "observed_label") -> DataFrame:
    """groups and headline metrics of 0/1 predictions that come without a probability, so there is no AUC."""
    acc, w = accuracy_exprs(), weighted_exprs()
    return confusion(rows, groups, 1, predicted_class, label).select(
        *groups, w["f1"].alias("f1_score"), acc["accuracy"].alias("accuracy"), acc["balanced_accuracy"].alias("balanced_accuracy"),
        w["precision"].alias("precision"), w["recall"].alias("recall"), acc["n"].alias("n"))


def binary_metrics(cm: DataFrame, groups: Sequence[str], positive: int = 1) -> DataFrame:
    e = binary_exprs(positive)
    return cm.select(*groups, *[v.alias(k) for k, v in e.items()])


def classification_report(cm: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' per group."""
    m = class_metrics()
    acc = accuracy_exprs()["accuracy"]
    w = weighted_exprs()
    n = m["n"].cast("bigint")

    def row(entry, p, r, f, s):
        return F.struct(F.lit(entry).alias("entry"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    entries = F.array(
        row("0", m["p0"], m["r0"], m["f1_0"], m["s0"]),
        row("1", m["p1"], m["r1"], m["f1_1"], m["s1"]),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (m["p0"] + m["p1"]) / 2, (m["r0"] + m["r1"]) / 2, (m["f1_0"] + m["f1_1"]) / 2, n),
        row("weighted avg", w["precision"], w["recall"], w["f1"], n))
    return cm.select(*groups, F.inline(entries))


# --- ordered scores -------------------------------------------------------

def score_bucket(score: str, buckets: int) -> F.Column:
    """Bucket index in descending score order for scores in [0, 1] (others clamp to the ends)."""
    b = F.floor((F.lit(1.0) - F.col(score)) * F.lit(float(buckets)))
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("int")


def score_counts(scored: DataFrame, groups: Sequence[str], score: str = "prediction_prob",
                 label: str = "observed_label") -> DataFrame:
    """groups, score, pos, neg: class counts per distinct score (partial aggregation)."""
    return scored.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def cumulative_by_score(scored: DataFrame, groups: Sequence[str], score: str = "prediction_prob",
                        label: str = "observed_label", buckets: int = BUCKETS) -> DataFrame:
    """Per group and distinct score s (descending): pos, neg, tp and fp (rows scoring >= s),
    idx (0-based position), P and N (class totals), bucket."""
    groups = list(groups)
    d = score_counts(scored, groups, score, label).withColumn("_b", score_bucket(score, buckets))
    bt = d.groupBy(*groups, "_b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"),
                                      F.count(F.lit(1)).alias("bc"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offs = bt.select(*groups, "_b",
                     F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("tp0"),
                     F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("fp0"),
                     F.coalesce(F.sum("bc").over(before), F.lit(0)).alias("i0"),
                     F.sum("bp").over(whole).alias("P"), F.sum("bn").over(whole).alias("N"))
    j = d.join(offs, groups + ["_b"])
    inner = Window.partitionBy(*groups, "_b").orderBy(F.desc(score))
    run = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(*groups, score, "pos", "neg", "_b", "P", "N",
                    (F.col("tp0") + F.sum("pos").over(run)).alias("tp"),
                    (F.col("fp0") + F.sum("neg").over(run)).alias("fp"),
                    (F.col("i0") + F.row_number().over(inner) - 1).alias("idx"))


def roc_auc(scored: DataFrame, groups: Sequence[str], score: str = "prediction_prob",
            label: str = "observed_label") -> DataFrame:
    """groups, positives, negatives, auc: exact Mann-Whitney AUC with ties counting one half."""
    cum = cumulative_by_score(scored, groups, score, label)
    # a positive at s beats negatives below s (N - fp) and ties with the negatives at s
    contrib = F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))
    agg = cum.groupBy(*groups).agg(F.sum(contrib).alias("_u"), F.first("P").alias("positives"),
                                   F.first("N").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*groups, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      auc.alias("auc"))


def roc_curve(scored: DataFrame, groups: Sequence[str], score: str = "prediction_prob",
              label: str = "observed_label", buckets: int = BUCKETS) -> DataFrame:
    """groups, point, threshold, fpr, tpr with collinear intermediate points dropped.

    Point 0 is (0, 0) with a NULL threshold; then one point per kept distinct
    score in descending order.  Groups lacking a class are left out.
    """
    groups = list(groups)
    cum = cumulative_by_score(scored, groups, score, label, buckets).where((F.col("P") > 0) & (F.col("N") > 0))
    # the next point's class counts: within the bucket by lead, across buckets from the next bucket's first row
    inner = Window.partitionBy(*groups, "_b").orderBy(F.desc(score))
    cum = cum.withColumns({"_np": F.lead("pos").over(inner), "_nn": F.lead("neg").over(inner)})
    firsts = cum.groupBy(*groups, "_b").agg(F.max_by(F.struct("pos", "neg"), F.col(score)).alias("_f"))
    nb = Window.partitionBy(*groups).orderBy("_b")
    firsts = firsts.select(*groups, "_b", F.lead("_f").over(nb).alias("_next"))
    cum = cum.join(firsts, groups + ["_b"])
    nxt_pos = F.coalesce(F.col("_np"), F.col("_next.pos"))
    nxt_neg = F.coalesce(F.col("_nn"), F.col("_next.neg"))
    # the first point, the last point (it has no next) and every point where the step changes
    keep = ((F.col("idx") == 0) | nxt_pos.isNull()
            | (nxt_pos != F.col("pos")) | (nxt_neg != F.col("neg")))
    kept = cum.where(keep)
    kb = kept.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_k"))
    kb = kb.select(*groups, "_b", F.coalesce(F.sum("_k").over(nb.rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0)).alias("_k0"))
    kept = kept.join(kb, groups + ["_b"])
    pts = kept.select(*groups, (F.col("_k0") + F.row_number().over(inner)).cast("int").alias("point"),
                      F.col(score).cast("double").alias("threshold"),
                      (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))
    origin = (cum.select(*groups).distinct()
              .select(*groups, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return origin.unionByName(pts)


def roc_auc_binned(scored: DataFrame, groups: Sequence[str], score: str = "prediction_prob",
                   label: str = "observed_label", bins: int = 10000, tolerance: float = 0.005) -> DataFrame:
    """groups, positives, negatives, auc from fixed-width score bins, within ``tolerance`` of exact.

    Pairs inside one bin count one half, so the error is at most half the share
    of (positive, negative) pairs that share a bin; that bound is computed per
    group, and any group whose bound exceeds the tolerance gets the exact AUC.
    """
    groups = list(groups)
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1)).cast("int")
    bt = scored.groupBy(*groups, b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    below = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bt = bt.withColumn("_nb", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = bt.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("_nb") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum(F.col("pos") * F.col("neg")).alias("_ties"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    pn = F.col("positives").cast("double") * F.col("negatives")
    agg = agg.withColumns({"auc": F.when(pn > 0, F.col("_u") / pn),
                           "_bound": F.when(pn > 0, 0.5 * F.col("_ties") / pn).otherwise(F.lit(0.0))})
    fine = agg.where(F.col("_bound") <= tolerance).select(
        *groups, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), "auc")
    coarse = agg.where(F.col("_bound") > tolerance).select(*groups)
    exact = roc_auc(scored.join(coarse, groups, "left_semi"), groups, score, label)
    return fine.unionByName(exact)


# --- cutoff search --------------------------------------------------------

def _cutoff_index(score: str, steps: int) -> F.Column:
    """Largest i in 0..steps with i/steps <= score (-1 below 0), against the exact cutoff values."""
    s = F.col(score)
    k = F.least(F.greatest(F.floor(s * F.lit(float(steps))), F.lit(-1)), F.lit(steps)).cast("int")
    up = F.when((k < steps) & ((k + 1).cast("double") / F.lit(float(steps)) <= s), k + 1).otherwise(k)
    return F.when((up >= 0) & (up.cast("double") / F.lit(float(steps)) > s), up - 1).otherwise(up)


def best_threshold(scored: DataFrame, groups: Sequence[str], score: str = "prediction_prob",
                   label: str = "observed_label", steps: int = CUTOFF_STEPS) -> DataFrame:
    """groups, cutoff, best_balanced_accuracy over cutoffs i/steps, lowest on ties.

    Each score is mapped to the highest cutoff it reaches, so one grouped count
    gives the class counts for all cutoffs at once; groups lacking a class are
    left out, and with no cutoff above 0 the cutoff is 0.5.
    """
    groups = list(groups)
    k = scored.groupBy(*groups, _cutoff_index(score, steps).alias("_k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    tot = k.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    tot = tot.where((F.col("P") > 0) & (F.col("N") > 0))
    grid = tot.select(*groups, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_i"))
    g = grid.join(k.withColumnRenamed("_k", "_i"), groups + ["_i"], "left").fillna(0, subset=["pos", "neg"])
    # rows reaching cutoff i are those mapped to i or above
    down = Window.partitionBy(*groups).orderBy(F.desc("_i")).rowsBetween(Window.unboundedPreceding, 0)
    g = g.select(*groups, "_i", "P", "N", F.sum("pos").over(down).alias("tp"), F.sum("neg").over(down).alias("fp"))
    ba = (F.col("tp") / F.col("P") + (F.col("N") - F.col("fp")) / F.col("N")) / 2
    g = g.withColumn("_ba", ba)
    best = g.groupBy(*groups).agg(F.min_by(F.struct("_i", "_ba"), F.struct(-F.col("_ba"), F.col("_i"))).alias("_b"))
    found = F.col("_b._ba") > 0
    return best.select(*groups,
                       F.when(found, F.col("_b._i").cast("double") / F.lit(float(steps))).otherwise(0.5).alias("cutoff"),
                       F.when(found, F.col("_b._ba")).otherwise(0.0).alias("best_balanced_accuracy"))


def apply_cutoff(log: DataFrame, cutoff: float, score: str = "prediction_prob",
                 out: str = "prediction") -> DataFrame:
    """Adds 0/1 ``prediction`` (score >= cutoff); a NULL or NaN score gives NULL."""
    s = F.col(score)
    return log.withColumn(out, F.when(s.isNull() | F.isnan(s), F.lit(None))
                          .otherwise((s >= F.lit(float(cutoff))).cast("int")).cast("int"))
