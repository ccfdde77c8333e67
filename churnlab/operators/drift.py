"""How far new rows have moved from the rows that a model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import nan_to_null
from churnlab.operators import ordered

NAME = "column_name"


def _counts(rows: DataFrame, period: str | None, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """period, column_name, value or level, n: how often each column holds each value, nulls included."""
    keys = [period] if period else []
    wide = rows.select(*keys, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in numeric], *[F.col(c).cast("string").alias(c) for c in text])
    numbers = wide.select(*keys, *numeric).unpivot(keys, list(numeric), NAME, "value").withColumn("level", F.lit(None).cast("string"))
    levels = wide.select(*keys, *text).unpivot(keys, list(text), NAME, "level").withColumn("value", F.lit(None).cast("double"))
    return numbers.unionByName(levels).groupBy(*keys, NAME, "value", "level").agg(F.count(F.lit(1)).alias("n"))


def distribution_drift(baseline: DataFrame, rows: DataFrame, period: str, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """period, column_name, rows, baseline_null_share, null_share, shift: every column of each period's rows against the baseline.

    ``shift`` lies between 0 (equal distributions) and 1.  For numbers it is the largest difference between the shares of values up to any
    value, for text half the sum of the levels' differences in share; nulls are left out, and without values on a side it is null.  NaN is null.
    """
    new = _counts(rows, period, numeric, text).withColumnsRenamed({"n": "new"}).withColumn("old", F.lit(0).cast("long"))
    periods = rows.select(period).distinct()
    old = _counts(baseline, None, numeric, text).withColumnsRenamed({"n": "old"}).withColumn("new", F.lit(0).cast("long"))
    old = old.join(F.broadcast(periods), how="cross")  # a few rows: the baseline's value counts, not its rows, once for each period
    keys = [period, NAME]
    both = new.unionByName(old).groupBy(*keys, "value", "level").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    missing = F.col("value").isNull() & F.col("level").isNull()
    totals = both.groupBy(*keys).agg(
        *[F.sum(c).alias(f"{c}_all") for c in ("old", "new")],
        *[F.sum(F.when(missing, F.col(c)).otherwise(0)).alias(f"{c}_null") for c in ("old", "new")])

    numbers = ordered.distance(both.where(F.col("value").isNotNull()), keys, "value", "old", "new")
    given = totals.select(*keys, *[(F.col(f"{c}_all") - F.col(f"{c}_null")).alias(f"{c}_given") for c in ("old", "new")])
    apart = F.abs(F.try_divide("old", "old_given") - F.try_divide("new", "new_given"))
    levels = both.where(F.col("level").isNotNull()).join(F.broadcast(given), keys).groupBy(*keys).agg((F.sum(apart) / 2).alias("shift"))
    return totals.join(numbers.unionByName(levels), keys, "left").select(
        *keys, F.col("new_all").alias("rows"), F.try_divide("old_null", "old_all").alias("baseline_null_share"),
        F.try_divide("new_null", "new_all").alias("null_share"), "shift")
