"""Isotonic calibration: turn scores into chances that match how often the outcome happened."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.operators.evaluation import BUCKETS, score_bucket, score_counts


def pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring blocks, in order of ``from_score``, until their share of positives never falls."""
    kept: list[list] = []
    for start, pos, n in blocks.sort_values("from_score")[["from_score", "pos", "n"]].itertuples(index=False):
        while kept and kept[-1][1] * n >= pos * kept[-1][2]:
            start, before, rows = kept.pop()
            pos, n = pos + before, n + rows
        kept.append([start, pos, n])
    return pd.DataFrame(kept, columns=["from_score", "pos", "n"])


def isotonic_curve(scored: DataFrame, groups: Sequence[str], score: str = "prediction_prob",
                   label: str = "observed_label") -> DataFrame:
    """The never-falling step curve closest to the labels (0 or 1) in squares, per group.

    One row per step: groups, ``from_score``, ``pos`` and ``n`` (positives and rows on the step) and their share
    ``value``.  Scores are pooled within narrow ranges first and the few steps left are pooled per group: what is
    pooled in a part stays pooled in the whole, so the result is the same.
    """
    groups = list(groups)
    counts = score_counts(scored, groups, score, label).select(
        *groups, score_bucket(score, BUCKETS).alias("_b"), F.col(score).alias("from_score"), "pos", (F.col("pos") + F.col("neg")).alias("n"))
    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.select(*groups).schema)

    def pool(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        steps = pooled(blocks)
        for i, name in enumerate(groups):
            steps.insert(i, name, key[i])
        return steps

    schema = f"{keys}, from_score double, pos long, n long"
    parts = counts.groupBy(*groups, "_b").applyInPandas(pool, schema)
    return parts.groupBy(*groups).applyInPandas(pool, schema).withColumn("value", F.col("pos") / F.col("n"))


def on_curve(rows: DataFrame, curve: DataFrame, groups: Sequence[str], score: str = "prediction_prob",
             name: str = "calibrated_prob") -> DataFrame:
    """Add each row's value on its group's curve: the step at or below its score, else the first; null without a curve.

    As a curve never falls, that is the highest value of all steps up to the score.  It is looked up once per distinct score.
    """
    groups = list(groups)
    steps = curve.select(*groups, F.col("from_score").alias(score), "value")
    points = (rows.select(*groups, score).distinct().withColumn("value", F.lit(None).cast("double")).unionByName(steps)
              .withColumn("_b", score_bucket(score, BUCKETS)))
    lower = Window.partitionBy(*groups).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = points.groupBy(*groups, "_b").agg(F.max("value").alias("_top"), F.min("value").alias("_low")).select(
        *groups, "_b", F.max("_top").over(lower).alias("_below"), F.min("_low").over(Window.partitionBy(*groups)).alias("_first"))
    upto = Window.partitionBy(*groups, "_b").orderBy(score)
    found = points.join(ranges, [*groups, "_b"]).select(
        *groups, score, F.coalesce(F.greatest(F.max("value").over(upto), "_below"), "_first").alias(name)).distinct()
    return rows.join(found, [*groups, score], "left").select(*rows.columns, name)
