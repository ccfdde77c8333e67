"""Profiling reports: the tables behind an exploratory dashboard.

Wide aggregates are computed in one pass over the table and turned long with
``inline``; percentiles come from distinct-value counts (see ``robust``).
Results are small long-form tables (one row per column, level, bin or pair).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import nan_to_null
from churnlab.operators import cleaning, robust

NAME = robust.NAME


def _wide_to_long(wide: DataFrame, entries: list) -> DataFrame:
    return wide.select(F.inline(F.array(*entries)))


def table_overview(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, row_count, column_count: one row per column."""
    cols = df.schema.fields
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type")) for i, f in enumerate(cols)]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return (counted.select(F.inline(F.array(*entries)), "row_count")
            .select(F.col("position").cast("int"), "column_name", "data_type",
                    F.col("row_count").cast("bigint"), F.lit(len(cols)).cast("int").alias("column_count")))


def null_profile(df: DataFrame) -> DataFrame:
    """column_name, null_count, null_share, any_null (NaN counts as missing)."""
    return cleaning.null_shares(df).select(
        "column_name", "null_count", "null_share", (F.col("null_count") > 0).alias("any_null"))


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, count, mean, std (sample), min, max in one pass."""
    aggs = []
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    entries = [F.struct(F.lit(c).alias(NAME), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(cols)]
    return _wide_to_long(df.agg(*aggs), entries)


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max per column over non-null values.

    ``exact`` interpolates percentiles from distinct-value counts; otherwise
    ``percentile_approx`` is used, whose rank error is about n / accuracy.
    """
    cols = list(cols)
    q = (robust.exact_quantiles(df, cols, [0.25, 0.5, 0.75]) if exact
         else robust.approx_quantiles(df, cols, [0.25, 0.5, 0.75], accuracy))
    m = _moments(df, cols)
    out = m.join(q.drop("n"), NAME, "left")
    return out.select(NAME, F.col("count").cast("bigint"), "mean", "std", "min",
                      F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, level, rows for every non-null level (exact comparison)."""
    return robust.text_value_counts(df, cols, "level").select(NAME, "level", F.col("rows").cast("bigint"))


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """label, rows, share over non-null labels."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(_whole())
    return counts.select(F.col(label).cast("string").alias("label"), F.col("rows").cast("bigint"),
                         (F.col("rows") / total).alias("share"))


def _whole():
    # over a grouped result only (one row per label value or per bin)
    return Window.partitionBy()


def combination_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """a, b, rows for each combination of non-null values, most frequent first."""
    return (df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
            .groupBy(a, b).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc(a), F.asc(b)))


def target_rate_by_category(df: DataFrame, cols: Sequence[str], label: str,
                            positive: str = "Yes", negative: str = "No") -> DataFrame:
    """column_name, level, rows, pct_yes, pct_no; other labels stay in the denominator."""
    cols = list(cols)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols], F.col(label).alias("_y"))
    long = long.unpivot(["_y"], cols, NAME, "level").where(F.col("level").isNotNull())
    agg = long.groupBy(NAME, "level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_y") == positive).alias("_p"),
        F.count_if(F.col("_y") == negative).alias("_n"))
    return agg.select(NAME, "level", F.col("rows").cast("bigint"),
                      (F.lit(100.0) * F.col("_p") / F.col("rows")).alias("pct_yes"),
                      (F.lit(100.0) * F.col("_n") / F.col("rows")).alias("pct_no"))


def crosstab(df: DataFrame, cols: Sequence[str], label: str,
             positive: str = "Yes", negative: str = "No") -> DataFrame:
    """column_name, level, count_no, count_yes over rows with a level and a label."""
    cols = list(cols)
    long = df.where(F.col(label).isNotNull()).select(
        *[F.col(c).cast("string").alias(c) for c in cols], F.col(label).alias("_y"))
    long = long.unpivot(["_y"], cols, NAME, "level").where(F.col("level").isNotNull())
    return long.groupBy(NAME, "level").agg(
        F.count_if(F.col("_y") == negative).cast("bigint").alias("count_no"),
        F.count_if(F.col("_y") == positive).cast("bigint").alias("count_yes"))


def box_stats(df: DataFrame, cols: Sequence[str], label: str,
              labels: Sequence[str] = ("Yes", "No")) -> DataFrame:
    """Per (column, label): q1, median, q3, whiskers at the last values within 1.5 IQR, outliers, n."""
    cols = list(cols)
    wide = df.where(F.col(label).isin(list(labels))).select(
        F.col(label).alias("label"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    long = wide.unpivot(["label"], cols, NAME, "value").where(F.col("value").isNotNull())
    vc = long.groupBy(NAME, "label", "value").agg(F.count(F.lit(1)).alias("cnt"))
    q = robust.quantiles_from_counts(vc, [0.25, 0.5, 0.75], keys=(NAME, "label"))
    q = q.withColumns({"_lo": F.col("q0") - 1.5 * (F.col("q2") - F.col("q0")),
                       "_hi": F.col("q2") + 1.5 * (F.col("q2") - F.col("q0"))})
    # one row per (column, label): small, so broadcasting it is bounded
    j = vc.join(F.broadcast(q), [NAME, "label"])
    w = j.groupBy(NAME, "label").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"))
    j2 = vc.join(F.broadcast(w), [NAME, "label"])
    out = j2.groupBy(NAME, "label").agg(
        F.sum(F.when((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high")),
                     F.col("cnt")).otherwise(0)).alias("outliers"))
    res = q.join(w, [NAME, "label"]).join(out, [NAME, "label"])
    return res.select(NAME, "label", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                      F.col("q2").alias("q3"), "whisker_low", "whisker_high",
                      F.col("outliers").cast("bigint"), F.col("n").cast("bigint"))


def histogram_bins(n: int, lo: float, hi: float, p25: float, p75: float) -> int:
    """Number of equal-width bins: width = min(Sturges, Freedman-Diaconis), FD skipped at IQR 0."""
    r = hi - lo
    if n == 0 or r <= 0:
        return 1
    width = r / (math.log2(n) + 1)
    iqr = p75 - p25
    if iqr > 0:
        width = min(width, 2 * iqr / n ** (1.0 / 3.0))
    return max(1, int(math.ceil(r / width)))


def bin_index(x, lo: float, r: float, bins: int):
    """0-based bin of value x for bins [lo + i*r/bins, lo + (i+1)*r/bins), the last closed."""
    def edge(i):
        return F.lit(lo) + i * F.lit(r) / F.lit(float(bins))

    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(r)), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    # correct the guess against the exact edges, which is how the bins are defined
    down = F.when((guess > 0) & (x < edge(guess)), guess - 1).otherwise(guess)
    return F.when((down < bins - 1) & (x >= edge(down + 1)), down + 1).otherwise(down)


def histogram(df: DataFrame, column: str, stage: str) -> DataFrame:
    """stage, bin, lower, upper, count for an equal-width histogram with automatic width."""
    x = nan_to_null(F.col(column).cast("double"))
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    q = robust.exact_quantiles(vals, ["x"], [0.25, 0.75]).collect()
    spark = df.sparkSession
    schema = "stage string, bin int, lower double, upper double, count bigint"
    if not q:
        return spark.createDataFrame([], schema)
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, lo, hi = st["n"], st["lo"], st["hi"]
    bins = histogram_bins(n, lo, hi, q[0]["q0"], q[0]["q1"])
    r = hi - lo
    if r <= 0:
        idx = F.lit(0)
    else:
        idx = bin_index(F.col("x"), lo, r, bins)
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    width = F.lit(float(r)) / F.lit(float(bins))
    return (grid.join(counts, "bin", "left")
            .select(F.lit(stage).alias("stage"), "bin",
                    (F.lit(lo) + F.col("bin") * F.lit(float(r)) / F.lit(float(bins))).alias("lower"),
                    F.when(F.col("bin") == bins - 1, F.lit(hi))
                    .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(float(r)) / F.lit(float(bins))).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """point, x, density: Gaussian KDE with Scott bandwidth on an even grid over the range.

    Each distinct value emits its weighted kernel at every grid point, and the
    contributions are summed per point with partial aggregation; work is
    distinct values x points, with no join.
    """
    x = nan_to_null(F.col(column).cast("double"))
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                  F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    schema = "point int, x double, density double"
    n, s = st["n"], st["s"]
    if n is None or n < 2 or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    lo, hi = st["lo"], st["hi"]
    step = (hi - lo) / (points - 1)
    vc = vals.groupBy("x").agg(F.count(F.lit(1)).alias("cnt"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    exploded = vc.select("x", "cnt", F.explode(grid).alias("point"))
    g = F.lit(lo) + F.col("point") * F.lit(step)
    contrib = F.col("cnt") * F.exp(-F.pow(g - F.col("x"), 2) / F.lit(2 * h * h))
    norm = n * h * math.sqrt(2 * math.pi)
    return (exploded.groupBy("point").agg(F.sum(contrib).alias("_s"))
            .select(F.col("point").cast("int"), (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                    (F.col("_s") / F.lit(norm)).alias("density")))


def outlier_report(df: DataFrame, cols: Sequence[str], threshold: float = 3.5) -> DataFrame:
    """Per column: median, mad, robust band, values outside it, mean and std before and after."""
    cols = list(cols)
    st = cleaning.RobustStats.fit(df, cols)
    aggs, entries = [], []
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        lo, hi = cleaning.robust_band(st.median.get(c), st.mad.get(c), threshold)
        inside = x.between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
        outside = ((x < F.lit(lo)) | (x > F.lit(hi))) if lo is not None else F.lit(False)
        aggs += [F.count_if(outside).alias(f"o{i}"), F.avg(x).alias(f"mb{i}"), F.stddev_samp(x).alias(f"sb{i}"),
                 F.avg(F.when(inside, x)).alias(f"ma{i}"), F.stddev_samp(F.when(inside, x)).alias(f"sa{i}")]
        entries.append(F.struct(
            F.lit(c).alias(NAME), F.lit(st.median.get(c)).cast("double").alias("median"),
            F.lit(st.mad.get(c)).cast("double").alias("mad"),
            F.lit(lo).cast("double").alias("lower"), F.lit(hi).cast("double").alias("upper"),
            F.col(f"o{i}").cast("bigint").alias("n_outside"),
            F.col(f"mb{i}").alias("mean_before"), F.col(f"sb{i}").alias("std_before"),
            F.col(f"ma{i}").alias("mean_after"), F.col(f"sa{i}").alias("std_after")))
    return _wide_to_long(df.agg(*aggs), entries)


def correlation_matrix(df: DataFrame, variables: dict) -> DataFrame:
    """row_var, col_var, corr, n: pairwise-complete Pearson correlation, lower triangle with diagonal.

    ``variables`` maps a name to a column expression, in order.  Each row emits
    one (pair, y, x) record per pair and a grouped ``regr_*`` aggregate (with
    partial aggregation) gives every pair's co-moments; that keeps the generated
    code small, where one aggregate with four functions per pair does not.  A
    pair with zero variance or fewer than two complete rows gives NULL.
    """
    names = list(variables)
    base = df.select(*[nan_to_null(e.cast("double")).alias(f"v{i}") for i, e in enumerate(variables.values())])
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    records = F.array(*[F.struct(F.lit(k).alias("pair"), F.col(f"v{i}").alias("y"), F.col(f"v{j}").alias("x"))
                        for k, (i, j) in enumerate(pairs)])
    moments = base.select(F.inline(records)).groupBy("pair").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_count("y", "x").alias("n"))
    labels = df.sparkSession.createDataFrame(
        [(k, names[i], names[j]) for k, (i, j) in enumerate(pairs)], "pair int, row_var string, col_var string")
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    corr = F.when((F.col("n") >= 2) & (denom > 0),
                  F.when(F.col("row_var") == F.col("col_var"), 1.0).otherwise(F.col("sxy") / denom))
    # one row per pair on both sides: the label table is tiny and broadcast
    return (moments.join(F.broadcast(labels), "pair")
            .select("row_var", "col_var", corr.alias("corr"), F.col("n").cast("bigint").alias("n")))
