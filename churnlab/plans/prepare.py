"""Preparation job: raw workbook rows to featured, encoded, split tables.

In order: clean (writing the pre-outlier snapshot), derive features and the 0/1
label, write the post-feature snapshot and go on from it, add seeded noise
columns, one-hot encode the categoricals, split 70/15/15 per class and write
the three splits as partitions of one table.

The prepared table is written once under the shared folder and read back by
the training, evaluation and explanation jobs, as stages hand over through
files.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.operators import cleaning, features, splits
from churnlab.operators.models import FillMissingModel, QuotedNumberRepair
from churnlab.plans.clean import CleanResult, clean_table
from churnlab.session import fresh_path, work_path
from churnlab.sources import storage
from churnlab.sources.tables import read_table, table_path, write_table

IDENTITY = (preset.KEY, preset.EXTRACTED_AT)
# Part of the prepared-table key, so tables written by an older layout of this job are never reused.
LAYOUT_VERSION = 3


@dataclass
class Prepared:
    """The prepared rows (all splits) and what the job learned."""

    table: DataFrame
    cleaned: CleanResult
    features: features.AttritionFeaturesModel
    encoder: features.OneHotModel
    key_unique: bool

    def feature_columns(self) -> list:
        """The prepared columns that describe a row; a key that never repeats only names it."""
        names = [preset.TARGET, preset.EXTRACTED_AT, preset.SOURCE_FILE, "split"]
        names += [preset.KEY] if self.key_unique else []
        return [c for c in self.table.columns if c not in names]


def key_is_unique(df: DataFrame, key: str) -> bool:
    """True when no key value repeats (count against distinct count)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col(key)).alias("d")).first()
    return row["n"] == row["d"]


def engineer(cleaned: DataFrame, exact: bool = True) -> tuple[DataFrame, features.AttritionFeaturesModel]:
    """Feature columns and the lenient 0/1 label; group statistics over all given rows."""
    model = features.AttritionFeatures(exact_quantiles=exact).fit(cleaned)
    out = cleaning.encode_label(model.transform(cleaned), preset.LABEL, preset.TARGET)
    return out, model


def categorical_inputs(df: DataFrame) -> list:
    """The text columns to one-hot encode: workbook categoricals, derived ones and the noise level."""
    return [c for c in preset.CATEGORICAL + features.CATEGORICAL_FEATURES + [features.NOISE_LEVEL]
            if c in df.columns]


def prepare_dataset(raw: DataFrame, out_dir: str | None = None, seed: int = preset.SEED,
                    exact: bool = True) -> Prepared:
    """Run the whole preparation; snapshots go under ``out_dir`` (by default a new shared folder)."""
    spark = raw.sparkSession
    out_dir = out_dir or fresh_path(spark, "stages", "preparation")
    cleaned = clean_table(raw, snapshot_path=os.path.join(out_dir, "pre_outlier"))
    unique = key_is_unique(cleaned.table, preset.KEY)
    featured, fmodel = engineer(cleaned.table, exact)
    snapshot = write_table(featured.drop(preset.LABEL), os.path.join(out_dir, "post_features"))
    noisy = features.add_noise_columns(spark.read.parquet(snapshot), seed)
    encoder = features.OneHot(categorical_inputs(noisy)).fit(noisy)
    split = splits.stratified_split(encoder.transform(noisy), preset.TARGET, IDENTITY, seed)
    return Prepared(split, cleaned, fmodel, encoder, unique)


def preparation_stages(prepared: Prepared) -> list:
    """The fitted steps that turn a raw workbook row into a prepared row, for scoring.

    Rows are never dropped here: range, outlier and consistency filters shape the
    training table only, while scoring must return a result for every row.
    """
    c = prepared.cleaned
    low, high = c.settings.repair_range
    return [QuotedNumberRepair(c.repaired, low, high), FillMissingModel(c.medians, c.modes),
            prepared.features, prepared.encoder]


def fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """Identifies an input table by the path, size and modification time of its files."""
    files = storage.listing(spark, table_path(folder, name))
    parts = [table_path(folder, name)] + [f"{p}:{n}:{t}" for p, n, t in files]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def prepared_dir(spark: SparkSession, folder: str, seed: int = preset.SEED) -> str:
    key = f"{fingerprint(spark, folder, 'employee_records')}_{seed}_v{LAYOUT_VERSION}"
    return work_path(spark, "prepared", key)


def load_or_prepare(spark: SparkSession, folder: str, seed: int = preset.SEED) -> tuple[DataFrame, dict]:
    """The prepared split table for a folder, written once to the shared folder and then reused.

    Returns the table and the job's report (sparse columns, repaired columns,
    feature names, vocabulary size, key uniqueness).
    """
    out = prepared_dir(spark, folder, seed)
    marker = os.path.join(out, "report.json")
    if not storage.exists(spark, marker):
        prepared = prepare_dataset(read_table(spark, folder, "employee_records"), out, seed)
        write_table(prepared.table, os.path.join(out, "splits"), partition_by=["split"])
        PipelineModel(preparation_stages(prepared)).write().overwrite().save(os.path.join(out, "preparation"))
        report = {
            "dropped_sparse": prepared.cleaned.dropped_sparse,
            "repaired": prepared.cleaned.repaired,
            "features_added": prepared.features.added(),
            "features_skipped": prepared.features.skipped(),
            "indicators": prepared.encoder.indicators(),
            "key_unique": prepared.key_unique,
            "feature_columns": prepared.feature_columns(),
            "filter_counts": prepared.cleaned.filter_counts(),
        }
        storage.write_json(spark, marker, report)
    report = storage.read_json(spark, marker)
    return spark.read.parquet(os.path.join(out, "splits")), report


_PREPARATIONS: dict = {}


def load_preparation(spark: SparkSession, folder: str, seed: int = preset.SEED) -> PipelineModel:
    """The saved preparation stages for a folder (prepared first if needed), loaded once per session."""
    load_or_prepare(spark, folder, seed)
    path = os.path.join(prepared_dir(spark, folder, seed), "preparation")
    key = (spark.sparkContext.applicationId, path)
    if key not in _PREPARATIONS:
        _PREPARATIONS[key] = PipelineModel.load(path)
    return _PREPARATIONS[key]


def model_features(prepared: DataFrame) -> list:
    """Model inputs: every prepared column except key, label, split, noise and the tenure trio."""
    skip = {preset.KEY, preset.TARGET, preset.EXTRACTED_AT, preset.SOURCE_FILE, "split"}
    skip |= set(preset.MODEL_EXCLUDED)
    return [c for c in prepared.columns if c not in skip and not features.is_noise(c)]
