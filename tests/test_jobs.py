"""Cleaning, training and tuning jobs on small tables built here."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.operators import features
from churnlab.plans import prepare
from churnlab.plans.clean import clean_table
from churnlab.plans.training import TrainingData


def raw_rows(spark, n=40):
    """Made-up workbook rows; satisfaction texts hold junk, tabs and line ends but no quote mark."""
    texts = ["1", "\t3 ", "4", "2\n", "n/a", "excellent", "unknown", "5"]
    rows = [(i, float(25 + i % 7), float(i % 9), 3000.0 + i % 5, float(1 + i % 4), 1 + i % 3, 11.0 + i % 4, 3 + i % 2,
             0.0, 0.0, 0.0, texts[i % 8], "F" if i % 2 else "M", "Lab", "BSc", "Single",
             "Sr. Clerk" if i % 3 else "a`b", "Yes" if i % 4 == 0 else "No", "Rarely", None,
             "Yes" if i % 5 == 0 else "No", "a.xlsx") for i in range(n)]
    schema = ("EmployeeID bigint, Age double, YearsAtCompany double, MonthlyIncome double, DistanceFromHome double, "
              "JobLevel int, PercentSalaryHike double, PerformanceRating int, YearsInCurrentRole double, "
              "YearsSinceLastPromotion double, YearsWithCurrManager double, JobSatisfaction string, Gender string, "
              "Department string, Education string, MaritalStatus string, JobRole string, OverTime string, "
              "BusinessTravel string, ReviewComment string, Attrition string, source_file string")
    return spark.createDataFrame(rows, schema).withColumn("extracted_at", F.lit("2026-01-01").cast("timestamp_ntz"))


def test_cleaning_repairs_the_satisfaction_score_without_quote_marks(spark):
    result = clean_table(raw_rows(spark))
    assert result.dropped_sparse == ["ReviewComment"] and result.repaired == ["JobSatisfaction"]
    # readable scores are 1, 3, 4, 2 and 5, five of each: their median 3 fills the rest
    assert result.medians["JobSatisfaction"] == 3.0
    got = {r[0]: r[1] for r in result.pre_outlier.select("EmployeeID", "JobSatisfaction").collect()}
    assert [got[i] for i in range(1, 8)] == [3.0, 4.0, 2.0, 3.0, 3.0, 3.0, 5.0]
    counts = result.filter_counts()
    # YearsAtCompany is 0 for ids 0, 9, 18, 27 and 36
    assert (counts["raw"], counts["removed_by_range"], counts["after_range"]) == (40, 5, 35)
    assert counts["after_consistency"] == result.table.count()


def test_preparation_encodes_the_noise_level_and_keeps_noise_from_models(spark):
    prepared = prepare.prepare_dataset(raw_rows(spark))
    columns = prepared.table.columns
    assert "EmployeeEngagementLevel_dummy_High" in columns and "EmployeeEngagementLevel_dummy" not in columns
    assert not [c for c in prepare.model_features(prepared.table) if "_dummy" in c]
    assert prepared.key_unique and preset.KEY not in prepared.feature_columns()
    assert prepared.table.count() == prepared.cleaned.table.count()


@pytest.fixture(scope="module")
def data(spark):
    """Made-up prepared rows whose levels hold a full stop and a backtick."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        x, role = float(rng.normal()), ["Sr. Clerk", "a`b", "Head"][i % 3]
        rows.append((i, "t", x, role, int(x + (role == "Head") + rng.normal() * 0.4 > 0.5),
                     ["train", "train", "validation", "test"][i % 4]))
    raw = spark.createDataFrame(rows, "EmployeeID bigint, extracted_at string, x double, JobRole string, target int, "
                                      "split string")
    encoder = features.OneHot(["JobRole"]).fit(raw)
    return raw, TrainingData(encoder.transform(raw).persist(), {}, PipelineModel([encoder]),
                             ["x", *encoder.indicators()], encoder.indicators())
