"""Column statistics computed with one shuffle over distinct values.

Exact percentiles are taken over a table of (column, value, count), built with map-side partial
aggregation, so a value that holds a third of all rows costs one counter.  They are then found by
distributed selection (see ``ordered``).  The ``approx`` variants run ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import nan_to_null
from churnlab.operators import ordered

NAME = "column_name"
VALUE = "value"
COUNT = "cnt"


def long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-null, non-NaN value of the columns."""
    cols = list(cols)
    wide = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    return (wide.unpivot([], cols, NAME, VALUE)
            .where(F.col(VALUE).isNotNull()))


def long_text(df: DataFrame, cols: Sequence[str], value: str = "level") -> DataFrame:
    """(column_name, level) for every non-null value of the text columns."""
    cols = list(cols)
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return wide.unpivot([], cols, NAME, value).where(F.col(value).isNotNull())


def numeric_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, cnt): distinct values per column with their row counts."""
    return long_numeric(df, cols).groupBy(NAME, VALUE).agg(F.count(F.lit(1)).alias(COUNT))


def quantiles_from_counts(vc: DataFrame, probs: Sequence[float], keys: Sequence[str] = (NAME,),
                          value: str = VALUE, count: str = COUNT) -> DataFrame:
    """keys + q0..qk: exact interpolated percentiles from a value-count table."""
    return ordered.quantiles(vc, probs, keys, value, count)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """column_name, n, q0..qk: exact interpolated percentiles of each column's non-null values."""
    return quantiles_from_counts(numeric_value_counts(df, cols), probs)


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """column_name, n, q0..qk: ``percentile_approx`` (rank error about n / accuracy)."""
    agg = F.percentile_approx(F.col(VALUE), [float(p) for p in probs], accuracy).alias("_q")
    out = long_numeric(df, cols).groupBy(NAME).agg(agg, F.count(F.lit(1)).alias("n"))
    return out.select(NAME, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def median_and_mad(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, n, median, mad: robust centre and spread of each column.

    The deviations are taken from the same distinct-value table, so the data is
    scanned and shuffled once; the per-column table of medians is one row per
    column and is broadcast.
    """
    vc = numeric_value_counts(df, cols)
    med = quantiles_from_counts(vc, [0.5]).select(NAME, "n", F.col("q0").alias("median"))
    dev = (vc.join(F.broadcast(med.select(NAME, "median")), NAME)
           .select(NAME, F.abs(F.col(VALUE) - F.col("median")).alias(VALUE), COUNT))
    mad = quantiles_from_counts(dev, [0.5]).select(NAME, F.col("q0").alias("mad"))
    return med.join(mad, NAME, "left")


def collect_by_name(stats: DataFrame, *fields: str) -> dict:
    """Small per-column statistics to a dict on the driver (one row per column)."""
    out = {}
    for row in stats.collect():
        out[row[NAME]] = tuple(row[f] for f in fields) if len(fields) > 1 else row[fields[0]]
    return out


def text_value_counts(df: DataFrame, cols: Sequence[str], value: str = "level") -> DataFrame:
    """(column_name, level, rows) for every non-null level of the text columns."""
    return long_text(df, cols, value).groupBy(NAME, value).agg(F.count(F.lit(1)).alias("rows"))


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, mode, mode_rows: most frequent non-null value, smallest on ties.

    Strings compare by code point (Spark compares UTF-8 bytes, which orders the
    same way).
    """
    counts = text_value_counts(df, cols, "level")
    best = F.min_by(F.struct(F.col("level"), F.col("rows")),
                    F.struct((-F.col("rows")).alias("neg"), F.col("level")))
    return (counts.groupBy(NAME).agg(best.alias("_b"))
            .select(NAME, F.col("_b.level").alias("mode"), F.col("_b.rows").alias("mode_rows")))


def group_modes(df: DataFrame, group: str, value: str) -> DataFrame:
    """group, mode: the most frequent non-null value within each group, smallest on ties.

    Counts are built per (group, value) with partial aggregation, so a group that
    holds most rows still costs one counter per distinct value.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")))
    best = F.min_by(F.col(value), F.struct((-F.col("_n")).alias("neg"), F.col(value)))
    return counts.groupBy(group).agg(best.alias("mode"))


def medians_and_modes(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """column_name, median, mode, mode_rows: one count of values for both kinds of column.

    Numeric and text values are unpivoted into one long table, counted per
    (column, value) with partial aggregation, and looked through per column: the exact
    interpolated median for numeric columns, the most frequent value (smallest
    on ties) for text columns.
    """
    numeric, text = list(numeric), list(text)
    parts = []
    if numeric:
        parts.append(long_numeric(df, numeric).select(NAME, VALUE, F.lit(None).cast("string").alias("level")))
    if text:
        parts.append(long_text(df, text).select(NAME, F.lit(None).cast("double").alias(VALUE), "level"))
    long = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    counts = long.groupBy(NAME, VALUE, "level").agg(F.count(F.lit(1)).alias(COUNT))
    best = F.min_by(F.struct("level", COUNT), F.struct((-F.col(COUNT)).alias("neg"), F.col("level")))
    modes_ = counts.where(F.col("level").isNotNull()).groupBy(NAME).agg(best.alias("_b")).select(
        NAME, F.col("_b.level").alias("mode"), F.col(f"_b.{COUNT}").alias("mode_rows"))
    medians = quantiles_from_counts(counts.where(F.col(VALUE).isNotNull()), [0.5]).select(NAME, F.col("q0").alias("median"))
    return medians.join(modes_, NAME, "full").select(NAME, "median", "mode", "mode_rows")
