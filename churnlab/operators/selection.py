"""Column selection, role marking and row-order helpers.

Roles (key, label, numeric, categorical, boolean, noise) are explicit and
default from the schema; the helpers here are projections, plus ordered limits
where a bounded report is the feature (first or last rows, top-k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLE_KEY = "churnlab.role"


def columns_by_type(df: DataFrame, kind: str) -> list[str]:
    """Column names by type: 'numeric', 'categorical' (text or marked categorical) or 'boolean'."""
    out = []
    for f in df.schema.fields:
        role = (f.metadata or {}).get(ROLE_KEY)
        if kind == "categorical" and (role == "categorical" or (isinstance(f.dataType, T.StringType) and not role)):
            out.append(f.name)
        elif kind == "numeric" and isinstance(f.dataType, T.NumericType) and role != "categorical":
            out.append(f.name)
        elif kind == "boolean" and isinstance(f.dataType, T.BooleanType):
            out.append(f.name)
    return out


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in columns_by_type(df, kind)])


def select_by_name(df: DataFrame, names: Sequence[str] = (), prefix: str | None = None,
                   suffix: str | None = None, contains: str | None = None, drop: bool = True) -> DataFrame:
    """Drop (or keep) columns named in a list or matching a prefix, suffix or substring.

    Names that are not in the table are ignored.
    """
    def hit(c: str) -> bool:
        return (c in set(names) or (prefix is not None and c.startswith(prefix))
                or (suffix is not None and c.endswith(suffix)) or (contains is not None and contains in c))

    keep = [c for c in df.columns if hit(c) != drop]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def mark_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Treat columns as categorical: cast to text and record the role in the column metadata,
    which exempts them from numeric operators."""
    return df.withColumns({c: F.col(f"`{c}`").cast("string").alias(c, metadata={ROLE_KEY: "categorical"})
                           for c in cols if c in df.columns})


def bool_to_int(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Booleans as 0/1 integers (all boolean columns by default)."""
    cols = list(cols) if cols is not None else columns_by_type(df, "boolean")
    return df.withColumns({c: F.col(f"`{c}`").cast("int") for c in cols})


def head_tail(df: DataFrame, order: Sequence[str], n: int = 5, tail: bool = False) -> DataFrame:
    """The first (or last) n rows in the given order; a bounded report by design."""
    cols = [F.desc(c) if tail else F.asc(c) for c in order]
    return df.orderBy(*cols).limit(n)


def ends_with_places(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first and last n rows in the given order, with their ``part`` (first or last) and ``position`` from 1.

    Fewer than 2n rows show up in both parts.  Rows that tie have places of their own.
    """
    def numbered(tail: bool) -> DataFrame:  # of n rows, so one task numbers them
        down = Window.orderBy(*[F.desc(c) if tail else F.asc(c) for c in order])
        return head_tail(df, order, n, tail).withColumn("position", F.row_number().over(down).cast("bigint"))

    first = numbered(False).withColumn("part", F.lit("first"))
    last = numbered(True).withColumn("position", F.lit(df.count() + 1) - F.col("position")).withColumn("part", F.lit("last"))
    return first.unionByName(last).select("part", "position", *df.columns)


def top_k(df: DataFrame, score: str, name: str, k: int = 20) -> DataFrame:
    """The k highest-scoring rows, ties broken by name, with their 1-based rank."""
    ranked = df.orderBy(F.desc(score), F.asc(name)).limit(k)
    rows = ranked.collect()
    return df.sparkSession.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                                           T.StructType([T.StructField("rank", T.IntegerType())]
                                                        + list(df.schema.fields)))
