"""Profiling and hypothesis-test jobs over a folder of employee tables, and the
exploratory report that bundles them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.operators import cleaning, hypothesis, profiling
from churnlab.operators.selection import ends_with_places, head_tail
from churnlab.plans.clean import clean_table, pre_outlier_snapshot
from churnlab.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_records")


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and each column's type."""
    return profiling.table_overview(_records(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column: count, share and whether any exist."""
    return profiling.null_profile(_records(spark, folder))


def describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max per numeric workbook column."""
    return profiling.describe(_records(spark, folder), preset.NUMERIC_WORKBOOK)


def approx_describe(spark: SparkSession, folder: str) -> DataFrame:
    """As describe, with approximate quartiles for tables too large for exact ones."""
    return profiling.describe(_records(spark, folder), preset.NUMERIC_WORKBOOK, exact=False, accuracy=10000)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each level of every categorical column and the label."""
    return profiling.category_counts(_records(spark, folder), preset.CATEGORICAL_WITH_LABEL)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per Attrition value."""
    return profiling.class_distribution(_records(spark, folder), preset.LABEL)


def combination_counts(spark: SparkSession, folder: str, a: str = "JobRole", b: str = "JobLevel") -> DataFrame:
    """Frequency of each (JobRole, JobLevel) combination, most frequent first."""
    return profiling.combination_counts(_records(spark, folder), a, b).select(
        a, b, F.col("rows").cast("bigint"))


def target_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of leavers and stayers within each level of each categorical column."""
    return profiling.target_rate_by_category(_records(spark, folder), preset.CATEGORICAL, preset.LABEL)


def crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Level by label counts for each categorical column, zero-filled."""
    return profiling.crosstab(_records(spark, folder), preset.CATEGORICAL, preset.LABEL)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of each numeric column per label value."""
    return profiling.box_stats(_records(spark, folder), preset.NUMERIC_WORKBOOK, preset.LABEL)


def histogram(spark: SparkSession, folder: str, column: str = "DistanceFromHome",
              threshold: float = preset.REPORT_THRESHOLD) -> DataFrame:
    """Equal-width histogram before and after the robust band filter on the same column."""
    df = _records(spark, folder)
    after = cleaning.filter_within_bounds(df, column, threshold)
    return profiling.histogram(df, column, "before").unionByName(profiling.histogram(after, column, "after"))


def density_curve(spark: SparkSession, folder: str, column: str = "DistanceFromHome") -> DataFrame:
    """Gaussian kernel density on a 200-point grid, Scott bandwidth."""
    return profiling.density_curve(_records(spark, folder), column)


def outlier_report(spark: SparkSession, folder: str, threshold: float = preset.REPORT_THRESHOLD) -> DataFrame:
    """Robust bounds, values outside them and mean and spread before and after, per column."""
    return profiling.outlier_report(_records(spark, folder), preset.NUMERIC_WORKBOOK, threshold)


def correlation_variables() -> dict:
    """The numeric workbook columns and the 0/1 label (NULL for other label values)."""
    v = {c: F.col(c) for c in preset.NUMERIC_WORKBOOK}
    v[preset.TARGET] = (F.when(F.col(preset.LABEL) == preset.POSITIVE_TEXT, F.lit(1))
                        .when(F.col(preset.LABEL) == preset.NEGATIVE_TEXT, F.lit(0)))
    return v


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlation of the numeric columns and the label, lower triangle."""
    return profiling.correlation_matrix(_records(spark, folder), correlation_variables())


def anova(spark: SparkSession, folder: str) -> DataFrame:
    """One-way F test of each numeric column between leavers and stayers."""
    return hypothesis.anova(_records(spark, folder), preset.NUMERIC_WORKBOOK, preset.LABEL)


def chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of each categorical column against the label, Yates-corrected at one dof."""
    return hypothesis.chi_square(_records(spark, folder), preset.CATEGORICAL, preset.LABEL)


def _section(df: DataFrame, section: str, subject, item, value, detail=None) -> DataFrame:
    return df.select(F.lit(section).alias("section"), subject.cast("string").alias("subject"),
                     item.cast("string").alias("item"),
                     (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
                     value.cast("double").alias("value"))


def snapshot_head_tail(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first and last ``n`` rows, by extraction time and employee, of the snapshot before outlier removal."""
    snap = pre_outlier_snapshot(clean_table(_records(spark, folder)).pre_outlier)
    columns = [preset.KEY, preset.EXTRACTED_AT, *preset.NUMERIC_CLEAN, *preset.CATEGORICAL, preset.TARGET]
    return ends_with_places(snap.select(*columns), [preset.EXTRACTED_AT, preset.KEY], n)


def eda_report(spark: SparkSession, folder: str, snapshot: str = "post") -> DataFrame:
    """Exploratory report over the pre- or post-outlier snapshot, as one long table.

    Rows are (section, subject, item, detail, value): overview, summaries,
    counts, label rates, correlations, histograms, outlier views and box
    statistics.  The snapshot is cleaned in Spark and persisted once, since every
    section reads it.
    """
    cleaned = clean_table(_records(spark, folder))
    base = cleaned.pre_outlier if snapshot == "pre" else cleaned.table
    snap = pre_outlier_snapshot(base).withColumn(
        preset.LABEL, F.when(F.col(preset.TARGET) == 1, F.lit("Yes")).otherwise(F.lit("No"))).persist()
    numeric = [c for c in preset.NUMERIC_CLEAN if c in snap.columns]
    cat = [c for c in preset.CATEGORICAL if c in snap.columns]
    parts = []
    ov = profiling.table_overview(snap)
    parts.append(_section(ov, "overview", F.col("column_name"), F.col("data_type"), F.col("row_count")))
    d = profiling.describe(snap, numeric)
    long = d.unpivot([profiling.NAME], ["count", "mean", "std", "min", "p25", "p50", "p75", "max"], "stat", "v")
    parts.append(_section(long, "describe", F.col(profiling.NAME), F.col("stat"), F.col("v")))
    cd = profiling.class_distribution(snap, preset.LABEL)
    parts.append(_section(cd, "class_distribution", F.col("label"), F.lit("rows"), F.col("rows"), F.col("share")))
    cc = profiling.category_counts(snap, cat)
    parts.append(_section(cc, "category_counts", F.col(profiling.NAME), F.col("level"), F.col("rows")))
    tr = profiling.target_rate_by_category(snap, cat, preset.LABEL)
    parts.append(_section(tr, "target_rate", F.col(profiling.NAME), F.col("level"), F.col("pct_yes")))
    cm = profiling.correlation_matrix(snap, {c: F.col(c) for c in numeric + [preset.TARGET]})
    parts.append(_section(cm, "correlation", F.col("row_var"), F.col("col_var"), F.col("corr")))
    for c in ["DistanceFromHome", "MonthlyIncome"]:
        h = profiling.histogram(snap, c, "snapshot")
        parts.append(_section(h, "histogram", F.lit(c), F.col("bin"), F.col("count"),
                              F.concat_ws(",", F.col("lower").cast("string"), F.col("upper").cast("string"))))
    orp = profiling.outlier_report(snap, numeric, preset.REPORT_THRESHOLD)
    parts.append(_section(orp, "outliers", F.col(profiling.NAME), F.lit("n_outside"), F.col("n_outside")))
    bx = profiling.box_stats(snap, numeric, preset.LABEL)
    bl = bx.unpivot([profiling.NAME, "label"], ["q1", "median", "q3", "whisker_low", "whisker_high"], "stat", "v")
    parts.append(_section(bl, "box", F.col(profiling.NAME), F.col("stat"), F.col("v"), F.col("label")))
    order = [preset.KEY, preset.EXTRACTED_AT]
    for name, last in [("first_rows", False), ("last_rows", True)]:
        rows = head_tail(snap, order, tail=last)
        parts.append(_section(rows, name, F.col(preset.KEY), F.col(preset.EXTRACTED_AT), F.lit(None),
                              F.to_json(F.struct(*snap.columns))))
    return reduce(DataFrame.unionByName, parts)
