"""Watching staff records and models in use: employee histories, input drift and live predictions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.functions.columns import nan_to_null, repair_quoted_number, right_closed_bins
from churnlab.operators import calibration, drift, history
from churnlab.operators import evaluation as ev
from churnlab.plans.evaluation_queries import latest_records
from churnlab.plans.reports import write_report
from churnlab.sources.tables import read_table

RECORDS = "employee_records"

# Reference SQL of the jobs below, over tables of the same names.
with open(os.path.join(os.path.dirname(__file__), "employee_history.sql"), encoding="utf-8") as _f:
    EMPLOYEE_HISTORY_SQL = _f.read()
with open(os.path.join(os.path.dirname(__file__), "input_drift.sql"), encoding="utf-8") as _f:
    INPUT_DRIFT_SQL = _f.read()
with open(os.path.join(os.path.dirname(__file__), "live_predictions.sql"), encoding="utf-8") as _f:
    LIVE_PREDICTIONS_SQL = _f.read()
with open(os.path.join(os.path.dirname(__file__), "calibrated_scores.sql"), encoding="utf-8") as _f:
    CALIBRATED_SCORES_SQL = _f.read()

TENURE_SURVIVAL_SQL = """
-- Kaplan-Meier estimate of how long people stay, per department.
WITH latest AS (
    SELECT DISTINCT Department, EmployeeID, YearsAtCompany AS tenure, coalesce(Attrition = 'Yes', false) AS gone
    FROM employee_records QUALIFY rank() OVER (PARTITION BY EmployeeID ORDER BY extracted_at DESC) = 1
), ends AS (
    SELECT Department, tenure, count(*) AS people, count(*) FILTER (gone) AS leavers
    FROM latest WHERE tenure >= 0 AND NOT isnan(tenure) GROUP BY ALL
), risks AS (
    SELECT *, sum(people) OVER (PARTITION BY Department ORDER BY tenure DESC)::BIGINT AS at_risk FROM ends
), steps AS (
    SELECT *, product(1 - leavers / at_risk) OVER w AS survival, sum(leavers / nullif(at_risk * (at_risk - leavers), 0)) OVER w AS spread
    FROM risks WINDOW w AS (PARTITION BY Department ORDER BY tenure)
)
SELECT Department, tenure, at_risk, leavers, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM steps
"""

AUDIT_GROUPS_SQL = """
-- How often each group of staff is flagged, rightly and wrongly, per run and split.
WITH latest AS (
    SELECT DISTINCT EmployeeID, Gender, MaritalStatus, CASE WHEN Age > 0 AND Age <= 30 THEN 'Under 30' WHEN Age > 30 AND Age <= 40 THEN '30-40'
        WHEN Age > 40 AND Age <= 50 THEN '40-50' WHEN Age > 50 AND NOT isnan(Age) THEN '50+' END AS AgeGroup
    FROM employee_records QUALIFY rank() OVER (PARTITION BY EmployeeID ORDER BY extracted_at DESC) = 1
), scored AS (
    SELECT run_id, split, (prediction_prob >= 0.4)::INT AS flagged, observed_label AS y, Gender, MaritalStatus, AgeGroup
    FROM (SELECT DISTINCT * FROM prediction_log WHERE NOT isnan(prediction_prob)) LEFT JOIN latest USING (EmployeeID)
), long AS (
    SELECT run_id, split, flagged, y, 'Gender' AS attribute, Gender AS level FROM scored
    UNION ALL SELECT run_id, split, flagged, y, 'MaritalStatus', MaritalStatus FROM scored
    UNION ALL SELECT run_id, split, flagged, y, 'AgeGroup', AgeGroup FROM scored
)
SELECT run_id, split, attribute, level, count(*) AS scored, avg(flagged) AS flagged_share,
       avg(flagged) / nullif(sum(sum(flagged)) OVER w / sum(count(*)) OVER w, 0) AS relative_share,
       avg(flagged) FILTER (y = 1) AS true_positive_rate, avg(flagged) FILTER (y = 0) AS false_positive_rate
FROM long GROUP BY run_id, split, attribute, level WINDOW w AS (PARTITION BY run_id, split, attribute)
"""


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was recorded of each employee, from when until when, and which version is current.

    The report ``employee_history`` holds the versions with every workbook column.
    """
    records = read_table(spark, folder, RECORDS)
    state = [c for c in records.columns if c not in (preset.KEY, preset.EXTRACTED_AT, preset.SOURCE_FILE)]
    kept = write_report(spark, folder, RECORDS, "employee_history",
                        history.version_intervals(records, preset.KEY, preset.EXTRACTED_AT, state))
    return kept.select(preset.KEY, "version", "valid_from", "valid_to", "is_current", "records",
                       "Department", "JobRole", "MonthlyIncome", preset.SATISFACTION, preset.LABEL)


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's scoring requests against the records that models learn from, column by column."""
    columns = [*preset.NUMERIC_CLEAN, *preset.CATEGORICAL]

    def unique(table: str, *keys: str) -> DataFrame:
        low, high = preset.SATISFACTION_RANGE
        rows = read_table(spark, folder, table).select(*keys, *columns).distinct()  # copies count once
        return rows.withColumn(preset.SATISFACTION, repair_quoted_number(preset.SATISFACTION, low, high))

    requests = unique("score_requests", "request_id", "received_at").withColumn("month", F.trunc("received_at", "month"))
    found = drift.distribution_drift(unique(RECORDS, preset.KEY, preset.EXTRACTED_AT), requests, "month",
                                     preset.NUMERIC_CLEAN, preset.CATEGORICAL)
    return found.withColumnRenamed("rows", "requests")


def monitor_live_predictions(spark: SparkSession, folder: str, cutoff: float = preset.INFERENCE_CUTOFF) -> DataFrame:
    """Per run and month of scoring: staff flagged, and how predictions compare with the outcomes known so far."""
    log = read_table(spark, folder, "prediction_log").where("split = 'inference'").distinct()
    live = log.withColumn("month", F.trunc("scored_at", "month"))
    prob = F.when(~F.isnan("prediction_prob"), F.col("prediction_prob"))
    live = live.select("run_id", "month", prob.alias("prediction_prob"),
                       F.when(prob.isNotNull() & F.col("observed_label").isin(0, 1), F.col("observed_label")).alias("observed_label"))
    keys, known = ["run_id", "month"], F.col("observed_label").isNotNull()
    summary = live.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if(F.col("prediction_prob").isNull()).alias("unscored"),
        F.count_if(F.col("prediction_prob") >= cutoff).alias("flagged"), F.avg("prediction_prob").alias("mean_prob"),
        F.count("observed_label").alias("outcomes"),
        F.coalesce(F.sum(F.when(known, F.col("prediction_prob"))), F.lit(0.0)).alias("expected_leavers"),
        F.count_if(F.col("observed_label") == 1).alias("actual_leavers"))
    auc = ev.roc_auc(live.where(known), keys).select(*keys, F.col("auc").alias("roc_auc"))
    return summary.join(auc, keys, "left")


def tenure_survival(spark: SparkSession, folder: str, group: str = "Department") -> DataFrame:
    """Per department, the share still employed after each length of service; people who haven't left count as staying at least so long."""
    records = latest_records(read_table(spark, folder, RECORDS), cols=[group, preset.TENURE_REFERENCE, preset.LABEL])
    people = records.select(group, F.col(preset.TENURE_REFERENCE).alias("tenure"),
                            F.coalesce(F.col(preset.LABEL) == preset.POSITIVE_TEXT, F.lit(False)).alias("gone"))
    ends = people.where((F.col("tenure") >= 0) & ~F.isnan("tenure")).groupBy(group, "tenure").agg(
        F.count(F.lit(1)).alias("people"), F.count_if("gone").alias("leavers"))
    upto = Window.partitionBy(group).orderBy("tenure")
    ends = ends.withColumn("at_risk", F.sum("people").over(Window.partitionBy(group).orderBy(F.desc("tenure"))))
    stay = 1 - F.col("leavers") / F.col("at_risk")
    none_left = F.min(stay).over(upto) == 0
    survival = F.when(none_left, 0.0).otherwise(F.exp(F.sum(F.log(stay)).over(upto)))
    spread = F.sum(F.try_divide("leavers", F.col("at_risk") * (F.col("at_risk") - F.col("leavers")))).over(upto)
    return ends.select(group, "tenure", "at_risk", "leavers", survival.alias("survival"),
                       F.when(~none_left, survival * F.sqrt(spread)).alias("std_error"))


def audit_groups(spark: SparkSession, folder: str, cutoff: float = preset.INFERENCE_CUTOFF) -> DataFrame:
    """Per run, split and group of staff: how often people are flagged, against all staff, and how often rightly and wrongly."""
    staff = latest_records(read_table(spark, folder, RECORDS), cols=["Gender", "MaritalStatus", "Age"])
    staff = staff.withColumn("AgeGroup", right_closed_bins(nan_to_null("Age"), preset.AGE_EDGES, preset.AGE_LABELS))
    log = read_table(spark, folder, "prediction_log").where("prediction_prob IS NOT NULL AND NOT isnan(prediction_prob)").distinct()
    scored = log.join(staff.select(preset.KEY, "Gender", "MaritalStatus", "AgeGroup"), preset.KEY, "left").select(
        "run_id", "split", (F.col("prediction_prob") >= cutoff).cast("int").alias("flagged"), "observed_label",
        F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("level")) for c in ("Gender", "MaritalStatus", "AgeGroup")])))
    flagged, label = F.col("flagged"), F.col("observed_label")
    groups = scored.groupBy("run_id", "split", "attribute", "level").agg(
        F.count(F.lit(1)).alias("scored"), F.sum(flagged).alias("_flagged"), F.avg(flagged).alias("flagged_share"),
        F.avg(F.when(label == 1, flagged)).alias("true_positive_rate"), F.avg(F.when(label == 0, flagged)).alias("false_positive_rate"))
    everyone = Window.partitionBy("run_id", "split", "attribute")
    share = F.sum("_flagged").over(everyone) / F.sum("scored").over(everyone)
    return groups.select("run_id", "split", "attribute", "level", "scored", "flagged_share",
                         F.try_divide("flagged_share", share).alias("relative_share"), "true_positive_rate", "false_positive_rate")


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged score and the chance of leaving that it stands for, learned from its run's validation rows.

    Rows without a real score are left out, and a run without labelled validation rows gets no chances.  The reports
    ``calibration_curves`` and ``calibration_errors`` (mean squared error on test rows, before and after) stay beside it.
    """
    log = read_table(spark, folder, "prediction_log")
    rows = (log.where(nan_to_null(F.col("prediction_prob")).isNotNull())
            .select("run_id", "EmployeeID", "split", "prediction_prob", "observed_label").distinct())
    labelled = F.col("observed_label").isin(0, 1)
    curve = write_report(spark, folder, "prediction_log", "calibration_curves", calibration.isotonic_curve(
        rows.where((F.col("split") == "validation") & labelled), ["run_id"]))
    scored = write_report(spark, folder, "prediction_log", "calibrated_scores", calibration.on_curve(rows, curve, ["run_id"]))

    def error(column: str) -> F.Column:
        return F.avg((F.col(column) - F.col("observed_label")) ** 2)

    write_report(spark, folder, "prediction_log", "calibration_errors", scored.where((F.col("split") == "test") & labelled).groupBy("run_id").agg(
        F.count("*").alias("n"), error("prediction_prob").alias("error_before"), error("calibrated_prob").alias("error_after")))
    return scored.drop("observed_label")
