"""Feature, encoding and split jobs over a folder of employee tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.operators import cleaning, features, splits
from churnlab.plans import prepare as prep
from churnlab.plans.clean import clean_table
from churnlab.plans.reports import write_report
from churnlab.sources.tables import read_table

ENGINEERED_COLUMNS = list(features.FEATURE_INPUTS) + [preset.TARGET]
log = logging.getLogger(__name__)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_records")


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The attrition feature set and 0/1 label for every cleaned row.

    Features whose input columns are missing are left out; added and skipped ones are logged.
    """
    return engineered(clean_table(_records(spark, folder)).table)


def engineered(cleaned: DataFrame) -> DataFrame:
    """Key, label and the features that the cleaned rows' columns allow."""
    featured, model = prep.engineer(cleaned)
    log.info("features added: %s; skipped for missing inputs: %s", model.added(), model.skipped())
    return featured.select(preset.KEY, *[c for c in ENGINEERED_COLUMNS if c in featured.columns])


def quantile_bins(spark: SparkSession, folder: str, column: str = "DistanceFromHome") -> DataFrame:
    """DistanceFromHome in four right-closed bins at its exact quartiles."""
    binned, _ = features.quantile_bins(_records(spark, folder), column, "DistanceGroup")
    return binned.select(preset.KEY, F.col(column).cast("double"), "DistanceGroup")


def approx_quantile_bins(spark: SparkSession, folder: str, column: str = "DistanceFromHome") -> DataFrame:
    """DistanceFromHome bins at approximate quartiles (rank error well inside 1% of rows)."""
    binned, edges = features.quantile_bins(_records(spark, folder), column, "DistanceGroup",
                                           exact=False, accuracy=10000)
    log.info("approximate %s quartile edges used: %s", column, edges)
    return binned.select(preset.KEY, F.col(column).cast("double"), "DistanceGroup")


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """The learned vocabulary: one row per (column, level) with its indicator name and rows.

    The report ``one_hot_encoded`` holds the rows with an indicator for each level, ``one_hot_vocabulary`` the vocabulary.
    """
    df = _records(spark, folder)
    encoded = features.OneHot(preset.CATEGORICAL).fit(df).transform(df)
    write_report(spark, folder, "employee_records", "one_hot_encoded", encoded)
    return write_report(spark, folder, "employee_records", "one_hot_vocabulary", features.vocabulary(df, preset.CATEGORICAL))


def standard_scale_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population-std scale of each cleaned numeric column; the reports ``scaled`` and ``restored`` hold
    the scaled rows and the rows scaled back."""
    cleaned = clean_table(_records(spark, folder)).table
    model = features.StandardScale(preset.NUMERIC_CLEAN).fit(cleaned)
    scaled = write_report(spark, folder, "employee_records", "scaled", model.transform(cleaned))
    write_report(spark, folder, "employee_records", "restored", model.inverse(scaled))
    return spark.createDataFrame([(c, *model.get_state()["stats"][c]) for c in preset.NUMERIC_CLEAN],
                                 "column_name string, mean double, scale double")


def ratio_to_group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Income as a fraction of the department's mean income."""
    df = _records(spark, folder)
    out = features.ratio_to_group_mean(df, "MonthlyIncome", "Department", "IncomeToDeptAvg")
    return out.select(preset.KEY, "Department", F.col("MonthlyIncome").cast("double"), "IncomeToDeptAvg")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.encode_label(_records(spark, folder), preset.LABEL, preset.TARGET)


def stratified_split(spark: SparkSession, folder: str, seed: int = preset.SEED) -> DataFrame:
    """70/15/15 train, validation and test per class, reproducible for a seed; each split is a
    partition of the report ``splits_<seed>``, which is returned."""
    rows = _labelled(spark, folder).select(preset.KEY, preset.EXTRACTED_AT, preset.TARGET)
    out = splits.stratified_split(rows, preset.TARGET, prep.IDENTITY, seed)
    return write_report(spark, folder, "employee_records", f"splits_{seed}", out, ["split"])


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = preset.SEED) -> DataFrame:
    """k class-balanced folds, reproducible for a seed."""
    out = splits.stratified_folds(_labelled(spark, folder), preset.TARGET, prep.IDENTITY, k, seed)
    return out.select(preset.KEY, preset.EXTRACTED_AT, preset.TARGET, "fold")


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: rows and the weight that balances the classes; the report ``row_weights`` holds
    the weight of every row."""
    rows = _labelled(spark, folder).select(preset.KEY, preset.EXTRACTED_AT, preset.TARGET)
    write_report(spark, folder, "employee_records", "row_weights", splits.attach_class_weights(rows, preset.TARGET))
    return splits.class_weights(rows, preset.TARGET)


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared row's key, label and split (the job writes snapshots and split tables)."""
    table, _ = prep.load_or_prepare(spark, folder)
    return table.select(preset.KEY, preset.TARGET, "split")

