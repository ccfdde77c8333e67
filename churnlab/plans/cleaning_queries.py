"""Cleaning jobs over a folder of employee tables.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame; the work runs when the caller acts on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.functions.columns import repair_quoted_number
from churnlab.operators import cleaning
from churnlab.plans.clean import clean_table as run_clean_table, leaver_share_by_group
from churnlab.plans.reports import report_path, write_report
from churnlab.session import fresh_path
from churnlab.sources import storage
from churnlab.sources.tables import read_csv, read_table, write_csv

RECORDS = "employee_records"
log = logging.getLogger(__name__)


def employee_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS)


def department_attrition_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """After cleaning, the share of employees who leave in each department."""
    cleaned = run_clean_table(employee_records(spark, folder)).table
    return leaver_share_by_group(cleaned, "Department")


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned workbook rows.  Two reports are kept beside them: ``pre_outlier``, the snapshot before
    outlier removal, and ``cleaning.json`` with the dropped and repaired columns and the rows that
    each filter removed."""
    result = run_clean_table(employee_records(spark, folder),
                             snapshot_path=report_path(spark, folder, RECORDS, "pre_outlier"))
    report = result.report()
    storage.write_json(spark, report_path(spark, folder, RECORDS, "cleaning.json"), report)
    log.info("cleaning: %s", report)
    return result.table


def drop_sparse_columns(spark: SparkSession, folder: str, limit: float = preset.SPARSE_LIMIT) -> DataFrame:
    """Null share of every column and whether it is dropped as sparse; the report ``without_sparse_columns`` holds the other columns."""
    df = employee_records(spark, folder)
    report = write_report(spark, folder, RECORDS, "null_shares", cleaning.drop_sparse_columns_report(df, limit))
    dropped = [r[0] for r in report.where("dropped").select("column_name").collect()]
    write_report(spark, folder, RECORDS, "without_sparse_columns", df.drop(*dropped))
    return report


def detect_quoted_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns holding quoted numbers, with the share that would parse."""
    return cleaning.detect_quoted_numeric(employee_records(spark, folder))


def repair_quoted_numeric(spark: SparkSession, folder: str, column: str = preset.SATISFACTION) -> DataFrame:
    """The raw satisfaction text beside its repaired numeric value."""
    low, high = preset.SATISFACTION_RANGE
    df = employee_records(spark, folder)
    return df.select(preset.KEY, F.col(column),
                     repair_quoted_number(F.col(column), low, high).alias(f"{column}_value"))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median and number of filled nulls per numeric workbook column; the report ``median_filled`` holds the filled rows."""
    df = employee_records(spark, folder)
    fitted = write_report(spark, folder, RECORDS, "medians", cleaning.fit_medians(df, preset.NUMERIC_WORKBOOK))
    medians = {r["column_name"]: r["median"] for r in fitted.collect()}
    write_report(spark, folder, RECORDS, "median_filled", cleaning.apply_fills(df, medians, {}))
    return fitted


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Mode, its row count and number of filled nulls per categorical column; the report ``mode_filled`` holds the filled rows."""
    df = employee_records(spark, folder)
    fitted = write_report(spark, folder, RECORDS, "modes", cleaning.fit_modes(df, preset.CATEGORICAL_WITH_LABEL))
    modes = {r["column_name"]: r["mode"] for r in fitted.collect()}
    write_report(spark, folder, RECORDS, "mode_filled", cleaning.apply_fills(df, {}, modes))
    return fitted


def modified_z_score(spark: SparkSession, folder: str, column: str = "MonthlyIncome",
                     threshold: float = preset.REPORT_THRESHOLD) -> DataFrame:
    """Robust z-score and anomaly flag of each row's value."""
    return cleaning.modified_z_score(employee_records(spark, folder), column, threshold, preset.KEY)


def filter_outliers(spark: SparkSession, folder: str,
                    threshold: float = preset.OUTLIER_THRESHOLD) -> DataFrame:
    """Rows with no robust anomaly in any numeric workbook column; the rows that each column
    flags are counted in the report ``outlier_flags``."""
    df = employee_records(spark, folder)
    kept, stats = cleaning.filter_outliers(df, preset.NUMERIC_WORKBOOK, threshold)
    write_report(spark, folder, RECORDS, "outlier_flags",
                 cleaning.outlier_drop_counts(df, preset.NUMERIC_WORKBOOK, threshold, stats))
    return kept


def filter_within_bounds(spark: SparkSession, folder: str, column: str = "MonthlyIncome",
                         threshold: float = preset.REPORT_THRESHOLD) -> DataFrame:
    """Rows whose value lies inside the robust band around the median."""
    return cleaning.filter_within_bounds(employee_records(spark, folder), column, threshold)


def consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per row, whether the tenure columns stay within YearsAtCompany; the reports ``consistency``,
    ``consistent_rows`` and ``inconsistent_rows`` hold the counts, the passing and the failing rows."""
    split = cleaning.split_inconsistent(employee_records(spark, folder), preset.TENURE_REFERENCE,
                                        preset.TENURE_CHECKED)
    write_report(spark, folder, RECORDS, "consistency", split.counts())
    write_report(spark, folder, RECORDS, "consistent_rows", split.passing)
    write_report(spark, folder, RECORDS, "inconsistent_rows", split.failing)
    return split.flagged.select(preset.KEY, preset.EXTRACTED_AT, "passes")


def rows_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a missing value among the columns that survive the sparse-column drop."""
    df = employee_records(spark, folder)
    sparse = set(cleaning.sparse_columns(df, preset.SPARSE_LIMIT))
    return cleaning.rows_with_nulls(df, [c for c in df.columns if c not in sparse])


def domain_violations(spark: SparkSession, folder: str, column: str = preset.SATISFACTION,
                      allowed=tuple(preset.SATISFACTION_ALLOWED)) -> DataFrame:
    """Rows whose value is missing or outside the allowed texts."""
    bad = cleaning.domain_violations(employee_records(spark, folder), column, allowed)
    return bad.select(preset.KEY, preset.EXTRACTED_AT, F.col(column).cast("string").alias("value"))


def encode_label(spark: SparkSession, folder: str, mode: str = "lenient") -> DataFrame:
    """The Attrition text beside its 0/1 encoding; strict mode fails on other values."""
    df = cleaning.encode_label(employee_records(spark, folder), preset.LABEL, preset.TARGET,
                               strict=(mode == "strict"))
    return df.select(preset.KEY, preset.LABEL, preset.TARGET)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the workbook rows as a header CSV stage and read them back typed."""
    df = employee_records(spark, folder)
    path = fresh_path(spark, "stages", "employee_records_csv")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)
