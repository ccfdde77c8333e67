"""Scores with their reasons, and the reported ends of a table, on small invented rows."""

import math
import random

import pytest

from churnlab.operators import  selection


@pytest.mark.parametrize("n", [2, 4, 9])
def test_ends_of_a_table(spark, n):
    df = spark.createDataFrame([(v, "x") for v in (5, 1, 3, 3, 2)], "v int, part_ string")
    got = [tuple(r)[:3] for r in selection.ends_with_places(df, ["v"], n).orderBy("part", "position").collect()]
    order, k = [1, 2, 3, 3, 5], min(n, 5)
    assert got == [("first", i + 1, order[i]) for i in range(k)] + [("last", i + 1, order[i]) for i in range(5 - k, 5)]
