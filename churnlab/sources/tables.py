"""Reading and writing stage tables.

Tables are Parquet files named after the table under a folder.  Between our own
stages we write Parquet; CSV is offered for hand-over to other tools.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write a stage table as Parquet, replacing what was there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


CSV_FILE_ROWS = 250_000


def write_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> str:
    """Write a stage table as header CSV, replacing what was there.

    Text with line breaks can't be read from the middle of a file, so one task
    reads each file; no file gets more than ``file_rows`` rows.

    Quotes are escaped by doubling and every text value that needs it is
    quoted, so commas, both quote marks, line breaks, outer spaces and long
    text survive.
    Empty strings come back as NULL, as in a plain CSV hand-over.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("maxRecordsPerFile", file_rows)
     .option("escape", '"')
     .option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV stage table with a known schema (inference only as a fallback)."""
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
