"""Cleaning job: raw workbook rows to analysis-ready rows.

Steps, each on the previous result:

1. drop columns whose null share exceeds 0.5;
2. repair text columns that hold quoted numbers (detected, not named);
3. fill numeric nulls with exact medians and text nulls with modes;
4. keep YearsAtCompany > 0 and Age >= 18 (the pre-outlier snapshot is taken here);
5. drop rows anomalous in any numeric column by modified z-score at 3.0,
   with medians and MADs fitted on the rows of step 4;
6. keep rows whose tenure columns do not exceed YearsAtCompany.

Every fit is one aggregate pass whose result is a handful of numbers per
column; applying them is a projection or filter with literals.  The rows of step 4
are written once under the shared folder and read back, so the raw rows are read
three times however many results are taken from the cleaned table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.operators import cleaning, robust
from churnlab.session import fresh_path
from churnlab.sources.tables import write_table


@dataclass
class CleanSettings:
    numeric: Sequence[str] = tuple(preset.NUMERIC_CLEAN)
    categorical: Sequence[str] = tuple(preset.CATEGORICAL_WITH_LABEL)
    key: str = preset.KEY
    label: str = preset.LABEL
    sparse_limit: float = preset.SPARSE_LIMIT
    outlier_threshold: float = preset.OUTLIER_THRESHOLD
    min_age: float = preset.MIN_AGE
    tenure_reference: str = preset.TENURE_REFERENCE
    tenure_checked: Sequence[str] = tuple(preset.TENURE_CHECKED)
    repair_range: tuple = preset.SATISFACTION_RANGE


@dataclass
class CleanResult:
    """The cleaned rows plus everything the job learned and reports."""

    table: DataFrame
    pre_outlier: DataFrame
    dropped_sparse: list
    repaired: list
    medians: dict
    modes: dict
    robust: cleaning.RobustStats
    settings: CleanSettings
    raw_rows: int = 0

    def filter_counts(self) -> dict:
        """Rows before and after each filter, from one pass over the range-filtered rows."""
        s = self.settings
        flags = cleaning.outlier_flags(self.robust, [c for c in s.numeric if c in self.pre_outlier.columns],
                                       s.outlier_threshold)
        no_outlier = F.lit(True)
        for f in flags.values():
            no_outlier = no_outlier & ~f
        consistent = cleaning.consistency_flag(s.tenure_reference, s.tenure_checked)
        row = self.pre_outlier.agg(
            F.count(F.lit(1)).alias("after_range"),
            F.count_if(no_outlier).alias("after_outliers"),
            F.count_if(no_outlier & consistent).alias("after_consistency"),
        ).first()
        d = {"raw": self.raw_rows, **row.asDict()}
        d["removed_by_range"] = d["raw"] - d["after_range"]
        d["removed_by_outliers"] = d["after_range"] - d["after_outliers"]
        d["removed_by_consistency"] = d["after_outliers"] - d["after_consistency"]
        return d

    def report(self) -> dict:
        """What the job dropped and repaired, and the rows each filter removed."""
        return {"dropped_sparse": self.dropped_sparse, "repaired": self.repaired, "rows": self.filter_counts()}


def pre_outlier_snapshot(pre: DataFrame, label: str = preset.LABEL,
                         target: str = preset.TARGET) -> DataFrame:
    """The snapshot handed to dashboards: label as 0/1, the text label dropped."""
    return cleaning.encode_label(pre, label, target).drop(label)


def clean_table(raw: DataFrame, settings: CleanSettings | None = None,
                snapshot_path: str | None = None) -> CleanResult:
    """Run the cleaning steps on raw workbook rows (repeated rows count separately)."""
    s = settings or CleanSettings()

    # 1 and 2, learned in one pass: sparse columns (the key and label are never dropped) and
    # text columns holding quoted numbers, among the text columns that are not categorical
    text_cols = [c for c in cleaning.string_columns(raw) if c not in set(s.categorical)]
    sparse, quoted, raw_rows = cleaning.first_pass(raw, s.sparse_limit, text_cols)
    dropped = [c for c in sparse if c not in (s.key, s.label)]
    t1 = raw.drop(*dropped)
    # the satisfaction score is a number by definition, whatever its text holds
    repaired = [c for c in text_cols if c in t1.columns and (c in quoted or c == preset.SATISFACTION)]
    low, high = s.repair_range
    t2 = cleaning.repair_quoted_numeric(t1, repaired, low, high)

    # 3. imputation with exact medians and modes
    numeric = [c for c in s.numeric if c in t2.columns]
    categorical = [c for c in s.categorical if c in t2.columns]
    fitted = robust.medians_and_modes(t2, numeric, categorical).collect()
    medians = {c: None for c in numeric}
    medians.update({r["column_name"]: r["median"] for r in fitted if r["column_name"] in set(numeric)})
    modes = {c: None for c in categorical}
    modes.update({r["column_name"]: r["mode"] for r in fitted if r["column_name"] in set(categorical)})
    t3 = cleaning.apply_fills(t2, medians, modes)

    # 4. range filter; a missing value fails it
    spark = raw.sparkSession
    t4 = spark.read.parquet(write_table(
        t3.where((F.col(s.tenure_reference) > 0) & (F.col("Age") >= F.lit(s.min_age))),
        fresh_path(spark, "stages", "in_range")))
    if snapshot_path:
        write_table(pre_outlier_snapshot(t4, s.label), snapshot_path)

    # 5. robust outliers, fitted on the range-filtered rows
    t5, stats = cleaning.filter_outliers(t4, numeric, s.outlier_threshold)

    # 6. tenure consistency
    t6 = cleaning.split_inconsistent(t5, s.tenure_reference, s.tenure_checked).passing

    return CleanResult(t6, t4, dropped, repaired, medians, modes, stats, s, raw_rows)


def leaver_share_by_group(cleaned: DataFrame, group: str = "Department", label: str = preset.LABEL,
                          positive: str = preset.POSITIVE_TEXT) -> DataFrame:
    """group, leavers, employees, leaver_pct for each group value."""
    return (cleaned.groupBy(group)
            .agg(F.count_if(F.col(label) == positive).alias("leavers"),
                 F.count(F.lit(1)).alias("employees"))
            .select(group, F.col("leavers").cast("bigint"), F.col("employees").cast("bigint"),
                    (F.lit(100.0) * F.col("leavers") / F.col("employees")).alias("leaver_pct")))
