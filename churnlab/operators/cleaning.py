"""Cleaning operators: sparse columns, quoted numbers, imputation, range and
consistency filters, robust outlier scores, label encoding.

Each operator that learns statistics does so in one aggregate pass and returns
the statistics as a small table (one row per column).  Applying them is a
projection or filter with literal values, so the big table is never joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.columns import (
    encode_label as encode_label_expr,
    is_missing,
    repair_quoted_number,
)
from churnlab.operators import robust

MAD_FLOOR = 1e-10
MAD_SCALE = 0.6745


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


# --- sparse columns -------------------------------------------------------

def null_shares(df: DataFrame) -> DataFrame:
    """column_name, position, null_count, rows, null_share for every column, in one pass.

    NaN in a floating column counts as missing; an empty string does not.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(F.col(c), _is_floating(df, c))).alias(f"_n{i}")
             for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.col(f"_n{i}").alias("null_count"))
               for i, c in enumerate(cols)]
    return (wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
            .select("column_name", F.col("position").cast("int").alias("position"),
                    F.col("null_count").cast("bigint").alias("null_count"), "rows",
                    F.try_divide(F.col("null_count").cast("double"), F.col("rows")).alias("null_share")))


def drop_sparse_columns_report(df: DataFrame, limit: float = 0.5) -> DataFrame:
    """column_name, position, null_share, dropped (share strictly above the limit)."""
    return null_shares(df).select(
        "column_name", "position", "null_share",
        F.coalesce(F.col("null_share") > F.lit(float(limit)), F.lit(False)).alias("dropped"))


def sparse_columns(df: DataFrame, limit: float = 0.5, protect: Sequence[str] = ()) -> list[str]:
    """Names of the columns to drop (a one-row-per-column result on the driver)."""
    rows = drop_sparse_columns_report(df, limit).where("dropped").select("column_name").collect()
    return [r[0] for r in rows if r[0] not in set(protect)]


def drop_sparse_columns(df: DataFrame, limit: float = 0.5,
                        protect: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """The table without columns whose null share exceeds the limit, and their names."""
    dropped = sparse_columns(df, limit, protect)
    return df.drop(*dropped), dropped


# --- quoted numbers -------------------------------------------------------

def detect_quoted_numeric(df: DataFrame, cols: Sequence[str] | None = None,
                          parse_limit: float = 0.5) -> DataFrame:
    """Per text column: has_quote, non_null, parse_share, flagged, in one pass.

    A column is flagged when some value holds a quote mark and most non-null
    values would parse as numbers once repaired (range check ignored).  That
    guards real text columns, where an apostrophe is not a sign of a number.
    """
    cols = list(cols) if cols is not None else string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [
            F.coalesce(F.bool_or(v.contains('"') | v.contains("'")), F.lit(False)).alias(f"_h{i}"),
            F.count(v).alias(f"_n{i}"),
            F.count(repair_quoted_number(v, check_range=False)).alias(f"_p{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_h{i}").alias("has_quote"),
                        F.col(f"_n{i}").alias("non_null"), F.col(f"_p{i}").alias("parsed"))
               for i, c in enumerate(cols)]
    out = wide.select(F.inline(F.array(*entries)))
    share = F.try_divide(F.col("parsed").cast("double"), F.col("non_null"))
    return out.select(
        "column_name", "has_quote", F.col("non_null").cast("bigint").alias("non_null"),
        share.alias("parse_share"),
        (F.col("has_quote") & F.coalesce(share > F.lit(float(parse_limit)), F.lit(False))).alias("flagged"))


def first_pass(df: DataFrame, limit: float, quote_candidates: Sequence[str],
               parse_limit: float = 0.5) -> tuple[list[str], list[str], int]:
    """Sparse columns, quoted-number columns and the row count from a single aggregate over the table."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(F.col(c), _is_floating(df, c))).alias(f"_n{i}") for i, c in enumerate(cols)]
    for i, c in enumerate(quote_candidates):
        v = F.col(c)
        aggs += [F.coalesce(F.bool_or(v.contains('"') | v.contains("'")), F.lit(False)).alias(f"_qh{i}"),
                 F.count(v).alias(f"_qn{i}"),
                 F.count(repair_quoted_number(v, check_range=False)).alias(f"_qp{i}")]
    row = df.agg(*aggs).first()
    rows = row["_rows"]
    sparse = [c for i, c in enumerate(cols) if rows and row[f"_n{i}"] / rows > limit]
    quoted = [c for i, c in enumerate(quote_candidates)
              if row[f"_qh{i}"] and row[f"_qn{i}"] and row[f"_qp{i}"] / row[f"_qn{i}"] > parse_limit]
    return sparse, quoted, rows


def quoted_numeric_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    return [r[0] for r in detect_quoted_numeric(df, cols).where("flagged").select("column_name").collect()]


def repair_quoted_numeric(df: DataFrame, cols: Sequence[str], low: float = 1.0,
                          high: float = 5.0) -> DataFrame:
    """Replace each text column by its repaired double value (see ``repair_quoted_number``)."""
    return df.withColumns({c: repair_quoted_number(F.col(c), low, high) for c in cols})


# --- imputation -----------------------------------------------------------

def fit_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, median, filled: exact interpolated median and the nulls it replaces."""
    cols = list(cols)
    med = robust.exact_quantiles(df, cols, [0.5]).select(robust.NAME, F.col("q0").alias("median"))
    nulls = df.agg(*[F.count_if(is_missing(F.col(c), _is_floating(df, c))).alias(c) for c in cols])
    filled = nulls.unpivot([], cols, robust.NAME, "filled")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            f"{robust.NAME} string, _pos int")
    return (names.join(med, robust.NAME, "left").join(filled, robust.NAME, "left")
            .orderBy("_pos").select(robust.NAME, "median", F.col("filled").cast("bigint").alias("filled")))


def fit_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, mode, mode_rows, filled: most frequent value, smallest on ties."""
    cols = list(cols)
    md = robust.modes(df, cols)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    filled = nulls.unpivot([], cols, robust.NAME, "filled")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            f"{robust.NAME} string, _pos int")
    return (names.join(md, robust.NAME, "left").join(filled, robust.NAME, "left")
            .orderBy("_pos").select(robust.NAME, "mode", F.col("mode_rows").cast("bigint"),
                                    F.col("filled").cast("bigint").alias("filled")))


def apply_fills(df: DataFrame, numeric_fills: dict, text_fills: dict) -> DataFrame:
    """Fill nulls with fitted values, keeping column order; filled numerics become double."""
    exprs = {}
    for c, v in numeric_fills.items():
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        exprs[c] = F.coalesce(x, F.lit(v).cast("double")) if v is not None else x
    for c, v in text_fills.items():
        if v is not None:
            exprs[c] = F.coalesce(F.col(c), F.lit(v))
    return df.withColumns(exprs)


# --- robust outliers ------------------------------------------------------

@dataclass
class RobustStats:
    """Per-column median and median absolute deviation."""

    median: dict = field(default_factory=dict)
    mad: dict = field(default_factory=dict)

    @staticmethod
    def fit(df: DataFrame, cols: Sequence[str]) -> "RobustStats":
        st = robust.median_and_mad(df, cols).collect()
        return RobustStats({r[robust.NAME]: r["median"] for r in st},
                           {r[robust.NAME]: r["mad"] for r in st})


def modified_z(c: str, median: float | None, mad: float | None):
    """0.6745 * (x - median) / MAD, with a zero MAD replaced by 1e-10."""
    if median is None:
        return F.lit(None).cast("double")
    m = float(mad) if mad else MAD_FLOOR
    return F.lit(MAD_SCALE) * (F.col(c).cast("double") - F.lit(float(median))) / F.lit(m)


def modified_z_score(df: DataFrame, column: str = "MonthlyIncome", threshold: float = 3.5,
                     key: str = "EmployeeID") -> DataFrame:
    """key, value, modified_z, anomaly (|z| > threshold; a null value is never anomalous)."""
    st = RobustStats.fit(df, [column])
    z = modified_z(column, st.median.get(column), st.mad.get(column))
    return df.select(key, F.col(column).cast("double").alias("value"), z.alias("modified_z"),
                     F.coalesce((F.abs(z) > F.lit(float(threshold))) & ~F.isnan(z), F.lit(False)).alias("anomaly"))


def outlier_flags(stats: RobustStats, cols: Sequence[str], threshold: float) -> dict:
    """Per column, a boolean expression that is true for an anomalous value."""
    flags = {}
    for c in cols:
        z = modified_z(c, stats.median.get(c), stats.mad.get(c))
        flags[c] = F.coalesce((F.abs(z) > F.lit(float(threshold))) & ~F.isnan(z), F.lit(False))
    return flags


def filter_outliers(df: DataFrame, cols: Sequence[str], threshold: float = 3.0,
                    stats: RobustStats | None = None) -> tuple[DataFrame, RobustStats]:
    """Rows with no anomaly in any scored column; every column is scored on the same input."""
    stats = stats or RobustStats.fit(df, cols)
    flags = outlier_flags(stats, cols, threshold)
    any_flag = F.lit(False)
    for f in flags.values():
        any_flag = any_flag | f
    return df.where(~any_flag), stats


def outlier_drop_counts(df: DataFrame, cols: Sequence[str], threshold: float,
                        stats: RobustStats) -> DataFrame:
    """column_name, flagged: rows each column's flag would drop, in one pass."""
    flags = outlier_flags(stats, cols, threshold)
    wide = df.agg(*[F.count_if(flags[c]).alias(c) for c in cols])
    return wide.unpivot([], list(cols), robust.NAME, "flagged")


def robust_band(median: float | None, mad: float | None, threshold: float) -> tuple:
    """(lower, upper) = median -/+ threshold * MAD / 0.6745, with no guard for MAD 0."""
    if median is None or mad is None:
        return None, None
    half = float(threshold) * float(mad) / MAD_SCALE
    return float(median) - half, float(median) + half


def filter_within_bounds(df: DataFrame, column: str = "MonthlyIncome",
                         threshold: float = 3.5) -> DataFrame:
    """Rows whose value lies inside the robust band, bounds included; nulls dropped."""
    st = RobustStats.fit(df, [column])
    lo, hi = robust_band(st.median.get(column), st.mad.get(column), threshold)
    if lo is None:
        return df.where(F.lit(False))
    v = F.col(column).cast("double")
    return df.where(v.between(F.lit(lo), F.lit(hi)))


# --- consistency, nulls, domains ------------------------------------------

def consistency_flag(reference: str, checked: Sequence[str]):
    """True when every checked column is <= the reference; any missing value gives false."""
    ok = F.lit(True)
    for c in checked:
        ok = ok & F.coalesce(F.col(c) <= F.col(reference), F.lit(False))
    return F.coalesce(ok & F.col(reference).isNotNull(), F.lit(False))


@dataclass
class ConsistencySplit:
    flagged: DataFrame
    passing: DataFrame
    failing: DataFrame
    flag: str

    def counts(self) -> DataFrame:
        """passes, rows: counts of passing and failing rows in one pass."""
        return self.flagged.groupBy(self.flag).agg(F.count(F.lit(1)).alias("rows"))


def split_inconsistent(df: DataFrame, reference: str, checked: Sequence[str],
                       flag: str = "passes") -> ConsistencySplit:
    flagged = df.withColumn(flag, consistency_flag(reference, checked))
    return ConsistencySplit(flagged, flagged.where(F.col(flag)).drop(flag),
                            flagged.where(~F.col(flag)).drop(flag), flag)


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with a missing value (NULL, or NaN in a floating column) in any checked column."""
    cols = list(cols) if cols is not None else df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | is_missing(F.col(c), _is_floating(df, c))
    return df.where(any_null)


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is missing or not exactly one of the allowed values."""
    return df.where(~F.coalesce(F.col(column).isin(list(allowed)), F.lit(False)))


def encode_label(df: DataFrame, label: str = "Attrition", out: str = "target",
                 strict: bool = False, positive: str = "Yes", negative: str = "No") -> DataFrame:
    """Add the 0/1 label; strict mode fails the job on any other value, NULL included."""
    return df.withColumn(out, encode_label_expr(F.col(label), positive, negative, strict))
