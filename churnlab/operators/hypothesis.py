"""Hypothesis tests of each column against a binary label.

The statistics come from one grouped aggregate per test; p-values are
computed on those few rows with the regularized Beta and Gamma functions of
the Commons Math library that ships with Spark, called through ``reflect``,
so nothing leaves the JVM and no statistics library is needed in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import nan_to_null
from churnlab.operators import robust

NAME = robust.NAME


def _reflect_double(cls: str, method: str, *args) -> F.Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def f_upper_tail(f: F.Column, d1: F.Column, d2: F.Column) -> F.Column:
    """P(F(d1, d2) > f) = I_{d2 / (d2 + d1 f)}(d2 / 2, d1 / 2)."""
    x = d2 / (d2 + d1 * f)
    return _reflect_double("org.apache.commons.math3.special.Beta", "regularizedBeta", x, d2 / 2, d1 / 2)


def chi2_upper_tail(x: F.Column, dof: F.Column) -> F.Column:
    """P(chi2(dof) > x) = Q(dof / 2, x / 2)."""
    return _reflect_double("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", dof / 2, x / 2)


def anova(df: DataFrame, cols: Sequence[str], label: str, groups: Sequence[str] = ("Yes", "No")) -> DataFrame:
    """column_name, f_stat, p_value (4 places), n: one-way F test between the label groups.

    Per column only non-null values count.  f_stat and p_value are NULL when a
    group is empty or the within-group sum of squares is 0.
    """
    cols = list(cols)
    g1, g0 = groups
    wide = df.where(F.col(label).isin([g1, g0])).select(
        F.col(label).alias("_g"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    long = wide.unpivot(["_g"], cols, NAME, "x").where(F.col("x").isNotNull())
    per = long.groupBy(NAME, "_g").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"),
                                        F.var_pop("x").alias("v"))
    agg = per.groupBy(NAME).agg(
        F.sum(F.when(F.col("_g") == g1, F.col("n")).otherwise(0)).alias("n1"),
        F.sum(F.when(F.col("_g") == g0, F.col("n")).otherwise(0)).alias("n0"),
        F.sum(F.when(F.col("_g") == g1, F.col("m"))).alias("m1"),
        F.sum(F.when(F.col("_g") == g0, F.col("m"))).alias("m0"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"))
    n = F.col("n1") + F.col("n0")
    grand = (F.col("n1") * F.col("m1") + F.col("n0") * F.col("m0")) / n
    ssb = F.col("n1") * F.pow(F.col("m1") - grand, 2) + F.col("n0") * F.pow(F.col("m0") - grand, 2)
    valid = (F.col("n1") > 0) & (F.col("n0") > 0) & (F.col("ssw") > 0)
    f = F.when(valid, ssb / (F.col("ssw") / (n - 2)))
    p = F.when(valid, F.round(f_upper_tail(f, F.lit(1.0), (n - 2).cast("double")), 4))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], f"{NAME} string")
    out = names.join(agg, NAME, "left").fillna(0, subset=["n1", "n0"])
    return out.select(NAME, f.alias("f_stat"), p.alias("p_value"), n.cast("bigint").alias("n"))


def chi_square(df: DataFrame, cols: Sequence[str], label: str,
               labels: Sequence[str] = ("Yes", "No")) -> DataFrame:
    """column_name, chi2, dof, p_value (4 places): independence of each column and the label.

    The contingency table covers the levels and labels that occur; missing
    cells count 0.  At one degree of freedom the Yates correction applies
    (|O - E| reduced by up to 0.5); at zero degrees chi2 is 0 and p is 1.
    """
    cols = list(cols)
    yes, no = labels
    wide = df.where(F.col(label).isin([yes, no])).select(
        F.col(label).alias("_y"), *[F.col(c).cast("string").alias(c) for c in cols])
    long = wide.unpivot(["_y"], cols, NAME, "level").where(F.col("level").isNotNull())
    cells = long.groupBy(NAME, "level").agg(F.count_if(F.col("_y") == yes).alias("a"),
                                              F.count_if(F.col("_y") == no).alias("b"))
    w = Window.partitionBy(NAME)
    cells = cells.select(NAME, "a", "b", F.sum("a").over(w).alias("ta"), F.sum("b").over(w).alias("tb"),
                         F.count(F.lit(1)).over(w).alias("levels"))
    n = F.col("ta") + F.col("tb")
    rt = F.col("a") + F.col("b")
    labels_present = (F.col("ta") > 0).cast("int") + (F.col("tb") > 0).cast("int")
    dof = (F.col("levels") - 1) * (labels_present - 1)

    def term(o, total):
        e = rt * total / n
        diff = F.abs(o - e)
        diff = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
        return F.when(total > 0, diff * diff / e).otherwise(F.lit(0.0))

    per = cells.select(NAME, dof.alias("dof"), (term(F.col("a"), F.col("ta")) + term(F.col("b"), F.col("tb"))).alias("t"))
    agg = per.groupBy(NAME).agg(F.first("dof").alias("dof"), F.sum("t").alias("chi2"))
    chi2 = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("chi2"))
    p = F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(F.round(chi2_upper_tail(chi2, F.col("dof").cast("double")), 4))
    return agg.select(NAME, chi2.alias("chi2"), F.col("dof").cast("int").alias("dof"), p.alias("p_value"))
