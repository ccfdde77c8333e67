"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.texts import stored


def _toward_smallest(links: DataFrame, all_sides: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node beside it: its larger ones, or itself and its smaller ones."""
    around = links
    if all_sides:
        around = links.union(links.select("low", "high")).toDF("high", "low")
    least = around.groupBy("high").agg(F.min("low").alias("least"))
    least = least.withColumn("least", F.least("least", "high"))
    tied = around.join(least, "high")
    if all_sides:
        out = tied.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        out = tied.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.select("high", "least"))
    return out.filter("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (two columns of node numbers) to ``node`` and ``root``, the smallest node it reaches.

    Every round rewires the links towards smaller nodes and stores them, so lineage
    stays short; it ends when a round changes nothing.  Nodes without a link to
    another node do not appear.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .filter("high <> low").distinct())
    state = None
    while True:
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                links.select("low", "low").distinct())
        state = digest
        links = stored(_toward_smallest(_toward_smallest(links, all_sides=True), all_sides=False))
