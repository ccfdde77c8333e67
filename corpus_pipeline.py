"""Clean a folder's documents into a weighted training mix.

Every stage is a function of (spark, docs, folder) that works on all documents the
stage before it kept.  ``run`` applies them in order and stores each result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlab.llm.decontamination import drop_contaminated
from churnlab.llm.exact_dedup import drop_exact_copies
from churnlab.llm.mixing import mixed_documents
from churnlab.llm.near_dedup import drop_near_copies
from churnlab.llm.queries import table
from churnlab.llm.samples import held_out
from churnlab.llm.texts import unclashing
from churnlab.llm.toxicity import learn_toxicity, score_strength
from churnlab.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.select("doc_id", "text").filter(~held_out()).join(labels, "doc_id"))
    plain = unclashing(docs, "doc_id", "text")
    return score_strength(plain, model).filter("toxicity < 0.5").select(*plain.columns).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_variants(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return drop_near_copies(docs, width=3, radius=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat benchmark passages."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave the documents that the weighted mix of sources takes, with their number of ``copies``."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_variants),
    ("benchmark passages", drop_benchmark_texts),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the folder's documents; every stage's result is stored in the shared folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
