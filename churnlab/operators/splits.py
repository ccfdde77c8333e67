"""Stratified splits, folds and class weights.

Rows are ordered within their class by a seeded hash of the row's identity,
and quotas are cut from that order.  The order is computed as a distributed
sort: ``repartitionByRange`` on (class, hash, tiebreak) spreads every class --
and any hot group of identical rows -- over all partitions; each partition then
numbers its rows, and a table of (partition, class) counts, at most
partitions x classes rows, turns local positions into class ranks.  No window
is partitioned by the class, so a binary label never runs on two tasks.  The
ordered rows are checkpointed once, so the counts and the rows that use them
see the same partitions even after a retry.

Exact copies share the hash; the tiebreak among them is their position in the
input, which only decides *which* copy lands where, so the result as a
multiset of rows does not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.functions.columns import row_hash
from churnlab.operators.stages import lookup
from churnlab.session import ensure_checkpoint_dir

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def class_ranks(df: DataFrame, class_col: str, identity: Sequence[str], seed: int = preset.SEED,
                partitions: int | None = None, rank: str = "_rank", size: str = "_class_rows") -> DataFrame:
    """Adds ``rank`` (0-based position within the class in seeded order) and ``size`` (class rows)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumns({"_h": row_hash(seed, *identity), "_tie": F.monotonically_increasing_id()})
    ordered = (keyed.repartitionByRange(n, class_col, "_h", "_tie")
               .sortWithinPartitions(class_col, "_h", "_tie"))
    # Ranks come from partition numbering, and both the per-partition counts and the rows that
    # use them must see the very same partitions; a re-run shuffle may be coalesced differently.
    # So the ordered rows are written once to the shared checkpoint folder and read from there.
    ensure_checkpoint_dir(spark)
    ordered = ordered.checkpoint(eager=True)
    pos = ordered.withColumn("_m", F.monotonically_increasing_id())
    pos = pos.withColumns({"_pid": F.shiftright("_m", LOCAL_BITS),
                           "_loc": F.col("_m").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))})
    # (partition, class) counts: at most partitions x classes rows
    counts = pos.groupBy("_pid", class_col).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_loc").alias("_first"))
    w = Window.partitionBy(class_col).orderBy("_pid")
    offsets = counts.select(
        "_pid", class_col, "_first",
        (F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(class_col)).alias(size))
    offsets = offsets.fillna(0, subset=["_before"])
    # the offset table has one row per (partition, class), so broadcasting it is bounded
    joined = pos.join(F.broadcast(offsets), on=["_pid", class_col], how="inner")
    return (joined.withColumn(rank, F.col("_before") + F.col("_loc") - F.col("_first"))
            .drop("_h", "_tie", "_m", "_pid", "_loc", "_first", "_before"))


def split_quota_expr(rank: str = "_rank", size: str = "_class_rows") -> F.Column:
    """train / validation / test from a class rank: held = ceil(3n/10), test = ceil(held/2)."""
    n = F.col(size)
    held = F.floor((n * 3 + 9) / 10)
    test = F.floor((held + 1) / 2)
    valid = held - test
    train = n - held
    r = F.col(rank)
    return (F.when(r < train, F.lit("train"))
            .when(r < train + valid, F.lit("validation"))
            .otherwise(F.lit("test")))


def stratified_split(df: DataFrame, class_col: str, identity: Sequence[str], seed: int = preset.SEED,
                     out: str = "split") -> DataFrame:
    """70/15/15 train, validation and test per class, reproducible for a seed and input."""
    ranked = class_ranks(df, class_col, identity, seed)
    return ranked.withColumn(out, split_quota_expr()).drop("_rank", "_class_rows")


def stratified_folds(df: DataFrame, class_col: str, identity: Sequence[str], k: int = 5,
                     seed: int = preset.SEED, out: str = "fold") -> DataFrame:
    """k class-balanced folds: within each class fold sizes differ by at most one."""
    ranked = class_ranks(df, class_col, identity, seed)
    return ranked.withColumn(out, F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank", "_class_rows")


def class_weights(df: DataFrame, class_col: str) -> DataFrame:
    """class, rows, weight = n / (classes * class rows), for every class present."""
    counts = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()  # over the per-class table only: one row per class
    return counts.select(class_col, F.col("rows").cast("bigint"),
                         (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"))


def attach_class_weights(df: DataFrame, class_col: str, out: str = "weight") -> DataFrame:
    """Adds each row's class weight (a literal lookup of the per-class table)."""
    weights = {str(r[class_col]): r["weight"] for r in class_weights(df, class_col).collect()}
    return df.withColumn(out, lookup(F.col(class_col).cast("string"), weights))
