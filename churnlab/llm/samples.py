"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.texts import stored


def held_out(id_col: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether the CRC-32 of the id as text falls into the fold that is never learned from; null ids are held out."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % folds == fold, F.lit(True))


def labelled_sample(rows: DataFrame, text_col: str, label_col: str, bound: int) -> DataFrame:
    """``text`` and ``label`` of about ``bound`` distinct labelled texts at most, picked by text hash; stored once."""
    rows = rows.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), F.col(f"`{label_col}`").alias("label"))
    rows = rows.filter("label is not null").withColumn("pick", F.pmod(F.xxhash64("text"), F.lit(1 << 30)))
    count = rows.count()
    few = rows if count <= bound else rows.filter(F.col("pick") < int((1 << 30) * bound / count))
    return stored(few.dropDuplicates(["text", "label"]).select("text", "label"))
