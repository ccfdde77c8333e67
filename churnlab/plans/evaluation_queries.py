"""Evaluation jobs over logged predictions and tracked runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.operators import evaluation as ev
from churnlab.plans.reports import write_report
from churnlab.sources import runs
from churnlab.sources.tables import read_table

GROUPS = ["run_id", "split"]
LOG = "prediction_log"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG)


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return ev.scored_set(_log(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str, cutoff: float = preset.DEFAULT_CUTOFF) -> DataFrame:
    """tn, fp, fn, tp per run and split at the cutoff."""
    return ev.confusion(_scored(spark, folder), GROUPS, cutoff)


def accuracy_metrics(spark: SparkSession, folder: str, cutoff: float = preset.DEFAULT_CUTOFF) -> DataFrame:
    """Accuracy and balanced accuracy per run and split."""
    return ev.accuracy_metrics(ev.confusion(_scored(spark, folder), GROUPS, cutoff), GROUPS)


def weighted_metrics(spark: SparkSession, folder: str, cutoff: float = preset.DEFAULT_CUTOFF) -> DataFrame:
    """Support-weighted precision, recall and F1 per run and split."""
    return ev.weighted_metrics(ev.confusion(_scored(spark, folder), GROUPS, cutoff), GROUPS)


def binary_metrics(spark: SparkSession, folder: str, cutoff: float = preset.DEFAULT_CUTOFF,
                   positive: int = 1) -> DataFrame:
    """Precision, recall and F1 of the leaver class per run and split."""
    return ev.binary_metrics(ev.confusion(_scored(spark, folder), GROUPS, cutoff), GROUPS, positive)


def classification_report(spark: SparkSession, folder: str, cutoff: float = preset.DEFAULT_CUTOFF) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per run and split."""
    return ev.classification_report(ev.confusion(_scored(spark, folder), GROUPS, cutoff), GROUPS)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points per run and split, redundant points dropped."""
    return ev.roc_curve(_scored(spark, folder), GROUPS)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC per run and split."""
    return ev.roc_auc(_scored(spark, folder), GROUPS)


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Binned AUC per run and split, within 0.005 of the exact value."""
    return ev.roc_auc_binned(_scored(spark, folder), GROUPS)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The cutoff i/99 with the best balanced accuracy per run and split."""
    return ev.best_threshold(_scored(spark, folder), GROUPS)


def bundle(scored: DataFrame, groups, cutoff) -> DataFrame:
    """Headline metrics per group at a fixed cutoff or 'search' (best balanced accuracy)."""
    groups = list(groups)
    if cutoff == "search":
        cuts = ev.best_threshold(scored, groups)
        keyed = scored.join(cuts.select(*groups, "cutoff"), groups, "left").fillna(
            preset.DEFAULT_CUTOFF, subset=["cutoff"])
        cm = ev.confusion(keyed, groups + ["cutoff"], F.col("cutoff"))
    else:
        cm = ev.confusion(scored, groups, cutoff).withColumn("cutoff", F.lit(float(cutoff)))
    acc, w = ev.accuracy_exprs(), ev.weighted_exprs()
    m = cm.select(*groups, F.col("cutoff").cast("double"), w["f1"].alias("f1_score"),
                  acc["accuracy"].alias("accuracy"), acc["balanced_accuracy"].alias("balanced_accuracy"),
                  w["precision"].alias("precision"), w["recall"].alias("recall"))
    auc = ev.roc_auc(scored, groups).select(*groups, F.col("auc").alias("roc_auc"))
    return m.join(auc, groups, "left")


def metrics_bundle(spark: SparkSession, folder: str, cutoff=preset.DEFAULT_CUTOFF) -> DataFrame:
    """One row of headline metrics per run and split at a fixed or searched cutoff; the report
    ``run_metrics_<cutoff>`` holds them as metric rows."""
    out = write_report(spark, folder, LOG, f"metrics_{cutoff}", bundle(_scored(spark, folder), GROUPS, cutoff))
    write_report(spark, folder, LOG, f"run_metrics_{cutoff}", metric_records(out))
    return out


@dataclass
class Evaluation:
    """Each scored row with its prediction, plus per-group counts, report and AUC."""

    rows: DataFrame
    confusion: DataFrame
    report: DataFrame
    auc: DataFrame


def evaluate(scored: DataFrame, groups, cutoff: float = preset.DEFAULT_CUTOFF,
             keys=("run_id", "EmployeeID")) -> Evaluation:
    p = ev.predicted("prediction_prob", cutoff)
    rows = scored.select(*[c for c in keys if c not in groups], *groups, "observed_label", "prediction_prob",
                         p.alias("predicted"), (p == F.col("observed_label")).alias("correct"))
    cm = ev.confusion(scored, groups, cutoff)
    return Evaluation(rows, cm, ev.classification_report(cm, groups), ev.roc_auc(scored, groups))


def evaluate_with_rows(spark: SparkSession, folder: str, cutoff: float = preset.DEFAULT_CUTOFF) -> DataFrame:
    """Each scored row with predicted and true class; the counts, report and AUC of every run and
    split are kept as the reports ``confusion``, ``classification`` and ``auc``."""
    res = evaluate(_scored(spark, folder), GROUPS, cutoff)
    for name, table in [("confusion", res.confusion), ("classification", res.report), ("auc", res.auc)]:
        write_report(spark, folder, LOG, name, table)
    return res.rows.select("run_id", "EmployeeID", "split", "observed_label", "prediction_prob",
                           "predicted", "correct")


def apply_cutoff(spark: SparkSession, folder: str, cutoff: float = preset.INFERENCE_CUTOFF) -> DataFrame:
    """0/1 prediction for every logged row at the inference cutoff."""
    out = ev.apply_cutoff(_log(spark, folder), cutoff)
    return out.select("run_id", "EmployeeID", "split", "prediction_prob", "prediction")


def model_comparison(scored_test: DataFrame, runs_table: DataFrame, cutoff: float = preset.DEFAULT_CUTOFF,
                     positive: int = 1) -> DataFrame:
    """run_id, model_name, roc_auc, precision, recall, f1 of a chosen class on test rows."""
    cm = ev.binary_metrics(ev.confusion(scored_test, ["run_id"], cutoff), ["run_id"], positive)
    auc = ev.roc_auc(scored_test, ["run_id"]).select("run_id", F.col("auc").alias("roc_auc"))
    names = runs_table.select("run_id", "model_name")
    return (cm.join(auc, "run_id", "left").join(names, "run_id", "left")
            .select("run_id", "model_name", "roc_auc", "precision", "recall", "f1"))


def best_first(comparison: DataFrame) -> DataFrame:
    return comparison.orderBy(F.desc_nulls_last("roc_auc"), F.asc("run_id"))


def compare_models(spark: SparkSession, folder: str, cutoff: float = preset.DEFAULT_CUTOFF,
                   positive: int = 1) -> DataFrame:
    """Tracked runs compared on their test predictions; the evaluation dashboard reads the
    report ``model_comparison``."""
    test = _scored(spark, folder).where(F.col("split") == "test")
    table = model_comparison(test, read_table(spark, folder, "model_runs"), cutoff, positive)
    return best_first(write_report(spark, folder, LOG, "model_comparison", table))


def latest_records(records: DataFrame, key: str = preset.KEY, order: str = preset.EXTRACTED_AT,
                   cols=("Department", "JobRole", "Attrition")) -> DataFrame:
    """One row per key: the record with the latest extraction time (partial aggregation, no window)."""
    latest = F.max_by(F.struct(*[F.col(c) for c in cols], F.col(order)), F.col(order))
    return records.groupBy(key).agg(latest.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols],
                                                               F.col(f"_r.{order}").alias(order))


def attach_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Logged predictions beside the employee's latest workbook attributes."""
    # repeated log rows are exact copies: de-duplicate the needed columns with a hash aggregate
    log = _log(spark, folder).select("run_id", preset.KEY, "split", "prediction_prob", "observed_label").distinct()
    latest = latest_records(read_table(spark, folder, "employee_records"))
    return (log.join(latest, preset.KEY, "left")
            .select("run_id", preset.KEY, "split", "prediction_prob", "observed_label",
                    "Department", "JobRole", "Attrition", preset.EXTRACTED_AT))


def query_run_results(spark: SparkSession, folder: str, experiment: str | None = None) -> DataFrame:
    """Tracked runs with their visible parameters and latest metrics."""
    return runs.run_overview(read_table(spark, folder, "model_runs"), read_table(spark, folder, "run_params"),
                             read_table(spark, folder, "run_metrics"), experiment)


def metric_records(bundle_df: DataFrame, groups=("run_id", "split")) -> DataFrame:
    """The bundle as run metric rows: run_id, metric_key (prefixed 'test_' on the test split), value."""
    names = ["cutoff", "f1_score", "accuracy", "balanced_accuracy", "precision", "recall", "roc_auc"]
    long = bundle_df.unpivot(list(groups), names, "metric", "metric_value")
    key = F.when(F.col("split") == "test", F.concat(F.lit("test_"), F.col("metric"))).otherwise(F.col("metric"))
    return long.select("run_id", "split", key.alias("metric_key"), "metric_value")
