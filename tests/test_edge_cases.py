"""Hand-computed edge cases for the cleaning, feature and test operators."""

import math

import pytest
from pyspark.sql import functions as F

from churnlab.functions.columns import repair_quoted_number
from churnlab.operators import cleaning, features, hypothesis, robust


def one_col(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_sparse_columns_strictly_above_limit(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (None, None), (4.0, 1.0)], "a double, b double")
    report = {r["column_name"]: r["dropped"] for r in cleaning.drop_sparse_columns_report(df).collect()}
    assert report == {"a": False, "b": True}


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "a double")
    row = cleaning.null_shares(df).first()
    assert row["null_count"] == 1


def test_repair_quoted_numbers(spark):
    vals = ['"3"', "'4'", '"9"', "abc", "7", None, " 3 ", "3.0", "-1", "NaN", "3d", "", "'7'"]
    df = one_col(spark, vals, "string")
    got = [r[0] for r in df.select(repair_quoted_number("x")).collect()]
    assert got == [3.0, 4.0, None, None, 7.0, None, 3.0, 3.0, -1.0, None, None, None, None]


def test_median_interpolates(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0, None])
    med = cleaning.fit_medians(df, ["x"]).first()
    assert med["median"] == 2.5 and med["filled"] == 1
    filled = cleaning.apply_fills(df, {"x": 2.5}, {})
    assert sorted(r[0] for r in filled.collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_all_null_column_stays_null(spark):
    df = one_col(spark, [None, None])
    assert cleaning.fit_medians(df, ["x"]).first()["median"] is None


def test_mode_smallest_on_ties(spark):
    df = one_col(spark, ["b", "b", "a", "a", None], "string")
    row = cleaning.fit_modes(df, ["x"]).first()
    assert (row["mode"], row["mode_rows"], row["filled"]) == ("a", 2, 1)


def test_mode_is_exact_about_case_and_space(spark):
    df = one_col(spark, ["Male ", "Male ", "Male", "male", "male"], "string")
    assert cleaning.fit_modes(df, ["x"]).first()["mode"] == "Male "


def test_modified_z_score(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0]).withColumn("k", F.lit(1))
    rows = cleaning.modified_z_score(df, "x", 3.0, key="k").collect()
    flagged = [r["value"] for r in rows if r["anomaly"]]
    assert flagged == [10.0]
    z = [r["modified_z"] for r in rows if r["value"] == 10.0][0]
    assert z == pytest.approx(5.05875)


def test_modified_z_score_zero_mad(spark):
    df = one_col(spark, [3.0, 3.0, 3.0, 4.0]).withColumn("k", F.lit(1))
    flagged = [r["value"] for r in cleaning.modified_z_score(df, "x", 3.0, key="k").collect() if r["anomaly"]]
    assert flagged == [4.0]


def test_null_is_never_an_outlier(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, None, 10.0])
    kept, _ = cleaning.filter_outliers(df, ["x"], 3.0)
    assert sorted((r[0] is None, r[0]) for r in kept.collect()) == [(False, 1.0), (False, 2.0), (False, 3.0),
                                                                      (True, None)]


def test_consistency_flag(spark):
    df = spark.createDataFrame([(6.0, 6.0), (6.0, 8.0), (6.0, None)], "ref double, v double")
    got = [r[0] for r in df.select(cleaning.consistency_flag("ref", ["v"])).collect()]
    assert got == [True, False, False]


def test_quantile_bins_right_closed(spark):
    df = one_col(spark, [0.0, 1.0, 2.0, 3.0, 4.0])
    out, edges = features.quantile_bins(df, "x", "g")
    assert edges == [1.0, 2.0, 3.0]
    assert [r["g"] for r in out.orderBy("x").collect()] == [None, "Close", "Moderate", "Far", "Very Far"]


def test_repeated_edges_leave_empty_bins(spark):
    df = one_col(spark, [1.0, 1.0, 1.0, 1.0, 5.0])
    out, _ = features.quantile_bins(df, "x", "g")
    assert sorted(r["g"] for r in out.collect()) == ["Close"] * 4 + ["Very Far"]


def test_fixed_age_bins(spark):
    from churnlab.functions.columns import right_closed_bins
    df = one_col(spark, [30.0, 31.0, 50.0, 51.0, 0.0])
    got = [r[0] for r in df.select(right_closed_bins("x", [0.0, 30.0, 40.0, 50.0],
                                                     ["Under 30", "30-40", "40-50", "50+"])).collect()]
    assert got == ["Under 30", "30-40", "40-50", "50+", None]


def test_standard_scale(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0])
    row = features.fit_scaling(df, ["x"]).first()
    assert row["mean"] == 4.0 and row["scale"] == pytest.approx(3.535534, rel=1e-6)
    model = features.StandardScale(["x"]).fit(df)
    scaled = model.transform(df)
    st = scaled.agg(F.avg("x"), F.stddev_pop("x")).first()
    assert st[0] == pytest.approx(0.0, abs=1e-12) and st[1] == pytest.approx(1.0)
    back = sorted(r[0] for r in model.inverse(scaled).collect())
    assert back == pytest.approx([1.0, 2.0, 3.0, 10.0])


def test_constant_column_scale_is_one(spark):
    row = features.fit_scaling(one_col(spark, [5.0, 5.0]), ["x"]).first()
    assert row["scale"] == 1.0


def test_compare_to_group_mode(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 1.0), ("g", 3.0), ("g", 3.0), ("g", None)],
                               "JobRole string, JobSatisfaction double")
    modes = features.group_modes_dict(df, "JobRole", "JobSatisfaction")
    assert modes == {"g": 1.0}
    from churnlab.operators.stages import lookup
    got = [r[0] for r in df.select(features.compare_to("JobSatisfaction", lookup("JobRole", modes))).collect()]
    assert got == ["equal", "equal", "greater", "greater", "less"]


def test_one_hot_indicators_sum_to_one_and_unseen_is_zero(spark):
    train = spark.createDataFrame([("Male",), ("Female",), ("male",), (None,)], "Gender string")
    model = features.OneHot(["Gender"]).fit(train)
    assert len(model.indicators()) == 3
    enc = model.transform(spark.createDataFrame([("Male",), ("Other",), (None,), ("male",)], "Gender string"))
    sums = [sum(r) for r in enc.collect()]
    assert sums == [1, 0, 0, 1]


def test_anova_fixture(spark):
    df = spark.createDataFrame([("Yes", v) for v in (1.0, 2.0, 3.0)] + [("No", v) for v in (4.0, 5.0, 6.0)],
                               "Attrition string, x double")
    row = hypothesis.anova(df, ["x"], "Attrition").first()
    assert row["f_stat"] == pytest.approx(13.5) and row["p_value"] == 0.0213 and row["n"] == 6


def test_anova_null_on_zero_within_variance(spark):
    df = spark.createDataFrame([("Yes", 1.0), ("Yes", 1.0), ("No", 2.0)], "Attrition string, x double")
    row = hypothesis.anova(df, ["x"], "Attrition").first()
    assert row["f_stat"] is None and row["p_value"] is None


def _cells(spark, a, b, c, d):
    rows = [("u", "Yes")] * a + [("u", "No")] * b + [("v", "Yes")] * c + [("v", "No")] * d
    return spark.createDataFrame(rows, "g string, Attrition string")


def test_chi_square_yates_fixture(spark):
    row = hypothesis.chi_square(_cells(spark, 10, 20, 30, 40), ["g"], "Attrition").first()
    assert row["dof"] == 1 and row["chi2"] == pytest.approx(0.446429, rel=1e-5) and row["p_value"] == 0.504


def test_chi_square_without_correction_above_one_dof(spark):
    rows = ([("u", "Yes")] * 10 + [("u", "No")] * 20 + [("v", "Yes")] * 30 + [("v", "No")] * 40
            + [("w", "Yes")] * 5 + [("w", "No")] * 5)
    df = spark.createDataFrame(rows, "g string, Attrition string")
    row = hypothesis.chi_square(df, ["g"], "Attrition").first()
    n, obs = 110, {("u", 1): 10, ("u", 0): 20, ("v", 1): 30, ("v", 0): 40, ("w", 1): 5, ("w", 0): 5}
    rt = {g: obs[(g, 1)] + obs[(g, 0)] for g in "uvw"}
    ct = {k: sum(obs[(g, k)] for g in "uvw") for k in (0, 1)}
    expected = sum((obs[(g, k)] - rt[g] * ct[k] / n) ** 2 / (rt[g] * ct[k] / n) for g in "uvw" for k in (0, 1))
    assert row["dof"] == 2 and row["chi2"] == pytest.approx(expected)
    assert row["p_value"] == pytest.approx(round(math.exp(-expected / 2), 4))


def test_chi_square_zero_dof(spark):
    df = spark.createDataFrame([("u", "Yes"), ("u", "No")], "g string, Attrition string")
    row = hypothesis.chi_square(df, ["g"], "Attrition").first()
    assert (row["chi2"], row["dof"], row["p_value"]) == (0.0, 0, 1.0)


def test_exact_quantiles_use_counts(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0])
    q = robust.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).first()
    assert (q["q0"], q["q1"], q["q2"]) == (1.75, 2.5, 4.75)


def test_strict_label_encoding_fails(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("maybe",)], "Attrition string")
    with pytest.raises(Exception, match="maybe"):
        cleaning.encode_label(df, strict=True).collect()
    lenient = [r["target"] for r in cleaning.encode_label(df).collect()]
    assert lenient == [1, 0, 0]


def test_selection_helpers(spark):
    from churnlab.operators import selection
    df = spark.createDataFrame([(1, "a", True, 2.0, 5)], "EmployeeID bigint, g string, b boolean, x double, r int")
    assert selection.select_by_name(df, suffix="_dummy").columns == df.columns
    assert selection.select_by_name(df, ["x", "missing"], prefix="Emp").columns == ["g", "b", "r"]
    marked = selection.mark_categorical(df, ["r"])
    assert selection.columns_by_type(marked, "categorical") == ["g", "r"]
    assert selection.columns_by_type(marked, "numeric") == ["EmployeeID", "x"]
    assert selection.bool_to_int(df).first()["b"] == 1
    many = spark.range(10).withColumn("s", F.col("id") % 3)
    assert [r["id"] for r in selection.head_tail(many, ["id"], 3, tail=True).collect()] == [9, 8, 7]
    top = selection.top_k(many.withColumn("name", F.col("id").cast("string")), "s", "name", 2).collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 2), (2, 5)]


def test_quoted_numbers_trim_all_white_space(spark):
    from churnlab.functions.columns import repair_quoted_number
    cases = [("\t3 ", 3.0), ("9\n", None), ('"4"\n', 4.0), ("three", None), (" '2' ", 2.0), ("3.0", 3.0)]
    got = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string").select(
        "i", repair_quoted_number("t").alias("v")).orderBy("i").collect()
    assert [r.v for r in got] == [v for _, v in cases]
