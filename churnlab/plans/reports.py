"""Tables that a job leaves beside its result, for dashboards and later jobs.

They live under the shared folder in one place per input table, so results over
different folders never replace each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.plans.prepare import fingerprint
from churnlab.session import work_path
from churnlab.sources.tables import write_table


def report_path(spark: SparkSession, folder: str, table: str, name: str) -> str:
    """Where the named report about a folder's table is kept."""
    return work_path(spark, "reports", fingerprint(spark, folder, table), name)


def write_report(spark: SparkSession, folder: str, table: str, name: str, report: DataFrame,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Write a report, replacing the last one of that name, and read it back."""
    return spark.read.parquet(write_table(report, report_path(spark, folder, table, name), partition_by))
