"""Versions of records over time, from change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.columns import named


def version_intervals(records: DataFrame, key: str, at: str, state: Sequence[str]) -> DataFrame:
    """One row per key and version: a record opens a version if any ``state`` column differs from the record before it.

    Null equals null and NaN equals NaN.  Repeated records count once.  Adds ``version`` (from 1), ``valid_from``,
    ``valid_to`` (start of the next version, null for the last), ``is_current`` and ``records``.
    """
    rows = records.select(key, at, *[named(c) for c in state]).distinct()
    in_order = Window.partitionBy(key).orderBy(at)
    now = F.struct(*[named(c) for c in state])
    placed = rows.withColumns({"_place": F.row_number().over(in_order), "_last": F.count(F.lit(1)).over(Window.partitionBy(key)),
                               "_opens": ~now.eqNullSafe(F.lag(now).over(in_order))})
    opened = placed.where("_opens")
    next_place = F.coalesce(F.lead("_place").over(in_order), F.col("_last") + 1)
    next_start = F.lead(at).over(in_order)
    return opened.select(key, F.row_number().over(in_order).alias("version"), F.col(at).alias("valid_from"),
                         next_start.alias("valid_to"), next_start.isNull().alias("is_current"),
                         (next_place - F.col("_place")).cast("bigint").alias("records"), *[named(c) for c in state])
