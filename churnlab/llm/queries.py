"""The text operators applied to a folder of tables, with production settings.

Each function takes the session and the folder and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import (
    decontamination,
    exact_dedup,
    language_model,
    languages,
    licenses,
    mixing,
    near_dedup,
    passages,
    quality,
    set_dedup,
    toxicity,
    vector_codes,
)
from churnlab.llm.samples import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labelled_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with labels, without the documents that are held out."""
    labels = table(spark, folder, "labels").select("doc_id", "quality", "toxic")
    return table(spark, folder, "documents").select("doc_id", "text").filter(~held_out()).join(labels, "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark passages, and how much of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", decontamination.words_hit().alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = near_dedup.near_groups(table(spark, folder, "documents"), width=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 poor, 1 readable but toxic, 2 good; ``selected`` if good is likelier than not."""
    rated = labelled_training_texts(spark, folder).withColumn(
        "grade", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    graded = quality.grade_texts(docs, quality.learn_grades(rated), keep=["doc_id"])
    return graded.select("doc_id", held_out().alias("held_out"), "expected_grade", "tail_probability",
                         (F.col("tail_probability") >= 0.5).alias("selected"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document; the closest one is named."""
    found = licenses.license_notices(table(spark, folder, "documents").select("doc_id", "text"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["dice"], n["license"])))
    return found.select("doc_id", best["license"].alias("license"), best["dice"].alias("dice"),
                        F.transform("notices", lambda n: n["license"]).alias("licenses"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that are not held out."""
    model = toxicity.learn_toxicity(labelled_training_texts(spark, folder))
    scored = toxicity.score_strength(table(spark, folder, "documents").select("doc_id", "text"), model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
                         "exact", "misspelt", "quoted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix takes from each document."""
    return mixing.mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the row with the largest id stays."""
    return exact_dedup.exact_groups(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from the documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = languages.learn_languages(docs.filter(~held_out()).select("text", "lang"))
    found = languages.identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "mixture")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of the documents that are not held out."""
    out = held_out(folds=7, fold=2)
    scored = language_model.score_texts(table(spark, folder, "documents").select("doc_id", "text", "lang"), ~out, kind_col="lang")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "n_bytes", "bits_per_byte")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are cut out."""
    cut = passages.remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles; the smallest id of each is kept."""
    return set_dedup.similar_groups(table(spark, folder, "documents"), width=4, percent=80)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, and what they lose."""
    return vector_codes.vector_codes(table(spark, folder, "embeddings"))
