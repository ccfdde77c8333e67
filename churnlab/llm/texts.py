"""Shared helpers: columns computed from whole texts, and rows picked by earlier decisions.

Texts reach Python as UTF-8 bytes in Arrow batches.  ``bytes.lower`` changes only
A-Z and ``bytes.split`` splits only at the six ASCII white-space characters, which
is the normalisation that the operators here share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.session import ensure_checkpoint_dir

TEXT = "__text_bytes"


def add_text_columns(docs: DataFrame, text_col: str, fields: T.StructType,
                     start: Callable[[], Callable[[bytes | None], tuple]],
                     keep: list[str] | None = None) -> DataFrame:
    """Append columns computed from each whole text, without a shuffle.

    ``start`` runs once per task and returns the function applied to every text
    (``None`` for a null).  ``keep`` names the input columns to return (default:
    all); an input column that has the name of a new one is replaced.
    """
    new = set(fields.names)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("binary").alias(TEXT))
    schema = T.StructType([*source.select(*[f"`{c}`" for c in kept]).schema.fields, *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        types = to_arrow_schema(fields)
        row = start()
        for batch in batches:
            made = [row(x.as_py()) for x in batch.column(len(kept))]
            columns = [pa.array([m[i] for m in made], types.field(i).type) for i in range(len(types))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *columns], names=schema.names)

    return source.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder so that later steps and lost executors reread them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def same(left: DataFrame, right: DataFrame, keys: list[str]):
    """Join condition that also matches nulls with nulls."""
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[k]) for k in keys))


def with_text_hash(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Tell apart rows that share an id: adds ``text_hash``, a hash of the whole text."""
    return docs.withColumn("text_hash", F.xxhash64(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))


def unclashing(docs: DataFrame, *used: str) -> DataFrame:
    """The same rows, with the columns that an operator doesn't read under names that it doesn't use either."""
    return docs.toDF(*[c if c in used else f"__column_{i}" for i, c in enumerate(docs.columns)])


def join_spread(rows: DataFrame, per_key: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Inner join of many rows a key with one row a key; the rows of a common key are spread over tasks by the hash of ``by``."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("__deal", F.pmod(F.xxhash64(by), F.lit(tasks)))
    copies = dealt.select(*keys, "__deal").distinct().join(per_key, keys)
    return dealt.join(copies, [*keys, "__deal"]).drop("__deal")
