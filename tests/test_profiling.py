"""Profiling reports against values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from churnlab.operators import features, profiling
from churnlab.plans.evaluation_queries import best_first, latest_records, model_comparison


@pytest.fixture
def staff(spark):
    rows = [("Sales", "F", "Yes", 1.0), ("Sales", "F", "No", 2.0), ("Sales", "M", "No", 3.0),
            ("Lab", "F", "No", 4.0), ("Lab", None, "Yes", 5.0), (None, "M", None, 100.0)]
    return spark.createDataFrame(rows, "Department string, Gender string, Attrition string, pay double")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_combination_counts(staff):
    got = [tuple(r) for r in profiling.combination_counts(staff, "Department", "Gender").collect()]
    assert got == [("Sales", "F", 2), ("Lab", "F", 1), ("Sales", "M", 1)]


def test_target_rate_and_crosstab(staff):
    rate = rows(profiling.target_rate_by_category(staff, ["Department"], "Attrition"), "level")
    assert rate == [("Department", "Lab", 2, 50.0, 50.0),
                    ("Department", "Sales", 3, pytest.approx(100 / 3), pytest.approx(200 / 3))]
    cross = rows(profiling.crosstab(staff, ["Gender"], "Attrition"), "level")
    assert cross == [("Gender", "F", 2, 1), ("Gender", "M", 1, 0)]  # the row without a label is left out


def test_box_stats(spark):
    # quartiles 2, 3, 4; the whiskers may reach from -1 to 7, so 50 is an outlier
    df = spark.createDataFrame([(v, "No") for v in (1.0, 2.0, 3.0, 4.0, 50.0)], "v double, y string")
    assert rows(profiling.box_stats(df, ["v"], "y"), "label") == [("v", "No", 2.0, 3.0, 4.0, 1.0, 4.0, 1, 5)]


def test_histogram(spark):
    # 8 values over a range of 8: Sturges gives a width of 2, Freedman-Diaconis 2 * 3.5 / 2 = 3.5
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 4, 5, 6, 8)], "v double")
    got = rows(profiling.histogram(df, "v", "before"), "bin")
    assert got == [("before", 0, 0.0, 2.0, 2), ("before", 1, 2.0, 4.0, 2), ("before", 2, 4.0, 6.0, 2),
                   ("before", 3, 6.0, 8.0, 2)]


def test_density_curve(spark):
    df = spark.createDataFrame([(0.0,), (2.0,)], "v double")
    h = math.sqrt(2) * 2 ** -0.2
    middle = 2 * math.exp(-1 / (2 * h * h)) / (2 * h * math.sqrt(2 * math.pi))
    got = rows(profiling.density_curve(df, "v", points=3), "point")
    assert [g[:2] for g in got] == [(0, 0.0), (1, 1.0), (2, 2.0)]
    assert got[1][2] == pytest.approx(middle) and got[0][2] == pytest.approx(got[2][2])


def test_outlier_report(staff):
    # median 3.5, deviations 0.5, 0.5, 1.5, 1.5, 2.5, 96.5: their median is 1.5
    r = profiling.outlier_report(staff, ["pay"], 3.5).first()
    half = 3.5 * 1.5 / 0.6745
    assert (r["median"], r["mad"], r["n_outside"]) == (3.5, 1.5, 1)
    assert (r["lower"], r["upper"]) == (pytest.approx(3.5 - half), pytest.approx(3.5 + half))
    assert (r["mean_before"], r["mean_after"]) == (pytest.approx(115 / 6), pytest.approx(3.0))
    assert r["std_after"] == pytest.approx(math.sqrt(2.5))


def test_correlation_matrix(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, None, 7.0), (4.0, 2.0, 7.0)],
                               "a double, b double, c double")
    got = {(r["row_var"], r["col_var"]): (r["corr"], r["n"]) for r in
           profiling.correlation_matrix(df, {c: F.col(c) for c in "abc"}).collect()}
    assert got[("a", "a")] == (1.0, 4) and got[("b", "b")] == (1.0, 3)
    # a: 1, 2, 4 and b: 2, 4, 2 have co-moment -2/3 and moments 14/3 and 8/3
    assert got[("b", "a")] == (pytest.approx(-(2 / 3) / math.sqrt(14 / 3 * 8 / 3)), 3)
    assert got[("c", "a")] == (None, 4) and got[("c", "c")] == (None, 4) and len(got) == 6


def test_ratio_to_group_mean(staff):
    got = rows(features.ratio_to_group_mean(staff, "pay", "Department", "r").select("pay", "r"), "pay")
    assert got == [(1.0, 0.5), (2.0, 1.0), (3.0, 1.5), (4.0, pytest.approx(4 / 4.5)), (5.0, pytest.approx(5 / 4.5)),
                   (100.0, None)]


def test_latest_record_per_employee(spark):
    df = spark.createDataFrame([(1, "A", 1), (1, "B", 3), (1, "C", 2), (2, "D", 1)], "id int, Department string, at int")
    assert rows(latest_records(df, "id", "at", ["Department"]), "id") == [(1, "B", 3), (2, "D", 1)]


def test_model_comparison(spark):
    # run a ranks both classes perfectly; run b puts one leaver below one stayer
    log = spark.createDataFrame([("a", 1, 0.9), ("a", 0, 0.1), ("b", 1, 0.8), ("b", 1, 0.3), ("b", 0, 0.4)],
                                "run_id string, observed_label int, prediction_prob double")
    runs = spark.createDataFrame([("a", "Tree"), ("b", "Forest")], "run_id string, model_name string")
    got = [tuple(r) for r in best_first(model_comparison(log, runs)).collect()]
    assert got == [("a", "Tree", 1.0, 1.0, 1.0, 1.0), ("b", "Forest", 0.5, 1.0, 0.5, pytest.approx(2 / 3))]
