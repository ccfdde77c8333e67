"""Exact order statistics of distributed value counts.

Distinct values are grouped into narrow ranges by a fixed rule.  The ranges' totals are few, so
their running sums are cheap; values are put in order only inside a range.  No task therefore
holds all distinct values of a column, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"
LARGEST = 1.7976931348623157e308


def value_range(value: str | Column) -> Column:
    """Number of the range that a value lies in; ranges ascend with the values, and each spans less than half a percent of its values' size."""
    v = F.col(value) if isinstance(value, str) else value
    size = F.least(F.abs(v), F.lit(LARGEST))
    power = F.least(F.floor(F.log2(size)), F.lit(1023))
    step = F.floor((size / F.pow(F.lit(2.0), power) - 1) * 256)
    return F.when(v == 0, F.lit(0)).otherwise(F.signum(v).cast("long") * ((power + 1100) * 256 + step)).cast("long")


def running_counts(counts: DataFrame, keys: Sequence[str], value: str, amounts: Sequence[str], only=None) -> DataFrame:
    """Adds ``upto_<amount>``, the sum over all values up to this one, and ``all_<amount>``, the sum over all values, within the keys.

    ``only`` maps (sum before a range, sum with it, sum over all) of the first amount to a condition;
    ranges that fail it are left out before any value is put in order.
    """
    keys = list(keys)
    ranged = counts.withColumn(RANGE, value_range(value))
    totals = ranged.groupBy(*keys, RANGE).agg(*[F.sum(a).alias(f"_in_{a}") for a in amounts])
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = totals.select(*keys, RANGE, *[(F.sum(f"_in_{a}").over(upto) - F.col(f"_in_{a}")).alias(f"_before_{a}") for a in amounts],
                           *[F.sum(f"_in_{a}").over(whole).alias(f"all_{a}") for a in amounts],
                           F.sum(f"_in_{amounts[0]}").over(upto).alias("_with"))
    if only is not None:
        totals = totals.where(only(F.col(f"_before_{amounts[0]}"), F.col("_with"), F.col(f"all_{amounts[0]}")))
    inside = Window.partitionBy(*keys, RANGE).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(totals.drop("_with"), [*keys, RANGE])
    return joined.withColumns({f"upto_{a}": F.col(f"_before_{a}") + F.sum(a).over(inside) for a in amounts}).drop(
        RANGE, *[f"_before_{a}" for a in amounts])


def quantiles(counts: DataFrame, probs: Sequence[float], keys: Sequence[str], value: str, count: str) -> DataFrame:
    """keys, n, q0..qk: exact percentiles, interpolated between neighbours, of values that occur ``count`` times each."""

    def places(n: Column) -> list[tuple[Column, Column, Column]]:
        at = [F.lit(float(p)) * (n - 1) for p in probs]
        return [(F.floor(a), a, F.ceil(a)) for a in at]

    def holds_a_rank(before: Column, upto: Column, n: Column) -> Column:
        found = F.lit(False)
        for low, _, high in places(n):
            found = found | ((before <= low) & (low < upto)) | ((before <= high) & (high < upto))
        return found

    picked = running_counts(counts, keys, value, [count], holds_a_rank)
    upto, n = F.col(f"upto_{count}"), F.col(f"all_{count}")
    ends = [(F.min(F.when(upto > low, F.col(value))).alias(f"_low{i}"), F.min(F.when(upto > high, F.col(value))).alias(f"_high{i}"))
            for i, (low, _, high) in enumerate(places(n))]
    found = picked.groupBy(*keys).agg(F.first(n).alias("n"), *[e for pair in ends for e in pair])
    between = [F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
        (high - at) * F.col(f"_low{i}") + (at - low) * F.col(f"_high{i}")).alias(f"q{i}")
        for i, (low, at, high) in enumerate(places(F.col("n")))]
    return found.select(*keys, "n", *between)


def distance(counts: DataFrame, keys: Sequence[str], value: str, left: str, right: str) -> DataFrame:
    """keys, shift: the largest difference, over all values, between two distributions' shares of values up to it.

    ``left`` and ``right`` count each value on either side; a side without values gives NULL.
    """
    placed = running_counts(counts, keys, value, [left, right])
    shares = [F.try_divide(F.col(f"upto_{a}"), F.col(f"all_{a}")) for a in (left, right)]
    return placed.groupBy(*keys).agg(F.max(F.abs(shares[0] - shares[1])).alias("shift"))
