"""Training, saving, loading and scoring of attrition models.

Models train on the prepared split table (see ``prepare``) and are saved as
one pipeline (preparation + scaling + assembler + classifier) together with
their input schema, five sample input rows and the feature names, under a run
folder in the shared work area.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab import preset
from churnlab.operators import models
from churnlab.plans import prepare as prep
from churnlab.session import work_path
from churnlab.sources import storage
from churnlab.sources.tables import read_table


@dataclass
class TrainingData:
    """Prepared rows of every split, the preparation stages and the model inputs."""

    prepared: DataFrame
    report: dict
    preparation: PipelineModel
    features: list
    indicators: list

    def split(self, *names: str) -> DataFrame:
        return self.prepared.where(F.col("split").isin(list(names)))


def training_data(spark: SparkSession, folder: str, seed: int = preset.SEED) -> TrainingData:
    table, report = prep.load_or_prepare(spark, folder, seed)
    preparation = prep.load_preparation(spark, folder, seed)
    feats = prep.model_features(table)
    return TrainingData(table, report, preparation, feats, [f for f in feats if f in set(report["indicators"])])


def train(data: TrainingData, kind: str = "gbt", params: dict | None = None, seed: int = preset.SEED,
          splits=("train",), weight: str | None = None) -> models.FittedModel:
    """Fit a model on the given splits; the preparation stages go in front of it."""
    rows = data.split(*splits)
    return models.fit_model(rows, data.features, data.indicators, kind, params, seed,
                            weight=weight, prep_stages=data.preparation.stages)


def score_split(model: models.FittedModel, data: TrainingData, split: str,
                keep=(preset.KEY, preset.EXTRACTED_AT, preset.TARGET)) -> DataFrame:
    return model.score(data.split(split), keep=list(keep), prepared=True)


# --- saving and loading ---------------------------------------------------

def run_id_for(*parts) -> str:
    """A 32-hex-digit run id derived from what defines the run, so reruns reuse it."""
    return hashlib.md5("|".join(json.dumps(p, sort_keys=True, default=str) for p in parts).encode()).hexdigest()


def model_dir(spark: SparkSession, run_id: str) -> str:
    return work_path(spark, "runs", "artefacts", run_id)


# Loaded models by (application, path): a saved model does not change while it is in use, and
# loading a few hundred trees takes seconds, so each session loads it once.
_LOADED: dict = {}


def save_model(spark: SparkSession, model: models.FittedModel, path: str, input_rows: DataFrame) -> None:
    """Save the pipeline, the input schema, five sample input rows and the feature names."""
    _LOADED.pop((spark.sparkContext.applicationId, path), None)
    model.pipeline.write().overwrite().save(os.path.join(path, "model"))
    input_rows.limit(5).write.mode("overwrite").parquet(os.path.join(path, "input_example"))
    storage.write_json(spark, os.path.join(path, "meta.json"), {
        "features": model.features, "kind": model.kind, "params": model.params, "n_prep": model.n_prep,
        "input_schema": json.loads(input_rows.schema.json())})


def load_model(spark: SparkSession, path: str) -> models.FittedModel:
    """Load a model saved by ``save_model``; a missing path is an error."""
    meta_path = os.path.join(path, "meta.json")
    if not storage.exists(spark, meta_path):
        raise FileNotFoundError(f"no saved model at {path}")
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        meta = storage.read_json(spark, meta_path)
        pipe = PipelineModel.load(os.path.join(path, "model"))
        _LOADED[key] = models.FittedModel(pipe, meta["features"], meta["kind"], meta.get("params", {}),
                                          meta["n_prep"])
    return _LOADED[key]


def saved_schema(spark: SparkSession, path: str) -> T.StructType:
    return T.StructType.fromJson(storage.read_json(spark, os.path.join(path, "meta.json"))["input_schema"])


def raw_input_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw workbook rows a model scores (key, extraction time and workbook columns)."""
    df = read_table(spark, folder, "employee_records")
    return df.drop(preset.LABEL, "ReviewComment", preset.SOURCE_FILE)


def default_model(spark: SparkSession, folder: str, kind: str = "gbt", params: dict | None = None,
                  seed: int = preset.SEED) -> tuple[models.FittedModel, TrainingData, str]:
    """The model ``train_default`` fits for a folder: loaded when saved before, else trained now."""
    rid = default_model_id(spark, folder, kind, params, seed)
    path = model_dir(spark, rid)
    if storage.exists(spark, os.path.join(path, "meta.json")):
        return load_model(spark, path), training_data(spark, folder, seed), rid
    return train_default(spark, folder, kind, params, seed)


def default_model_id(spark: SparkSession, folder: str, kind: str, params: dict | None, seed: int) -> str:
    return run_id_for("default", prep.prepared_dir(spark, folder, seed), kind, params or {}, seed,
                      models.settings_key(kind, models.fit_rows(spark)))


def train_default(spark: SparkSession, folder: str, kind: str = "gbt", params: dict | None = None,
                  seed: int = preset.SEED) -> tuple[models.FittedModel, TrainingData, str]:
    """Train on the folder's training split and save the model for the scoring and explanation jobs."""
    data = training_data(spark, folder, seed)
    rid = default_model_id(spark, folder, kind, params, seed)
    model = train(data, kind, params, seed)
    save_model(spark, model, model_dir(spark, rid), raw_input_rows(spark, folder))
    return model, data, rid


# --- queries --------------------------------------------------------------

def _test_scores(spark: SparkSession, folder: str, kind: str, params: dict | None = None) -> DataFrame:
    model, data, _ = train_default(spark, folder, kind, params)
    return score_split(model, data, "test").select(preset.KEY, preset.TARGET, models.PROB)


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees (log-loss) fitted on the training split; test rows with their scores."""
    return _test_scores(spark, folder, "gbt")


def train_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """One seeded Gini tree grown without a depth limit (up to the engine's cap); test scores."""
    return _test_scores(spark, folder, "tree")


def train_random_forest(spark: SparkSession, folder: str, model_name: str = "RandomForest") -> DataFrame:
    """A seeded forest of 100 trees with square-root feature sampling; test scores."""
    return _test_scores(spark, folder, models.model_kind(model_name))


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw workbook row scored by the saved pipeline; no row is dropped."""
    model, _, _ = default_model(spark, folder, "gbt")
    rows = read_table(spark, folder, "employee_records")
    return model.score(rows, keep=[preset.KEY, preset.EXTRACTED_AT])


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Score requests with a model just fitted, still in memory, and with its saved copy."""
    model, _, rid = train_default(spark, folder, "gbt")
    reloaded = load_model(spark, model_dir(spark, rid))
    requests = read_table(spark, folder, "score_requests").distinct()
    before = model.score(requests, keep=["request_id"]).withColumnRenamed(models.PROB, "prob_before")
    after = reloaded.score(requests, keep=["request_id"]).withColumnRenamed(models.PROB, "prob_after")
    return before.join(after, "request_id")


def feature_importance(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The boosted model's own importances, named by its inputs, normalised, top 20."""
    model, _, _ = default_model(spark, folder, "gbt")
    ranked = sorted(models.importances(model), key=lambda t: (-t[1], t[0]))[:top]
    rows = [(i + 1, f, v) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")
