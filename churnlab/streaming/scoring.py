"""Continuous scoring of arriving staff requests.

Requests are read as a stream of Parquet files, which may land in any order.  A
redelivered request keeps its request_id and arrival time, so each micro-batch
leaves out the ids that other batches already wrote for the same arrival days; no
request is too old to be scored.  The batch is scored by the saved pipeline inside
``foreachBatch`` and written to its own ``batch=<id>`` folder with overwrite: a
batch replayed after a restart rewrites the same folder, so the sink is
idempotent, and the checkpoint makes a restart resume where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.operators import models
from churnlab.sources import storage

OUTPUT_SCHEMA = "request_id bigint, EmployeeID bigint, prediction_prob double, prediction int, scored_at timestamp_ntz"


def scoring_stream(spark: SparkSession, source: str, schema, model: models.FittedModel, output: str,
                   checkpoint: str, cutoff: float = preset.INFERENCE_CUTOFF,
                   files_per_batch: int = 1, available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
        batch = batch.withColumn("arrival_day", day).dropDuplicates(["request_id"])
        if storage.exists(batch.sparkSession, output):
            days = [r.arrival_day for r in batch.select("arrival_day").distinct().collect()]
            earlier = _written(batch.sparkSession, output).where(
                (F.col("batch") != batch_id) & F.col("arrival_day").isin(days)).select("arrival_day", "request_id")
            batch = batch.join(earlier, ["arrival_day", "request_id"], "left_anti")
        scored = model.score(batch, keep=["request_id", preset.KEY, "arrival_day"])
        out = scored.select(
            "request_id", preset.KEY, models.PROB,
            (F.col(models.PROB) >= F.lit(cutoff)).cast("int").alias("prediction"),
            F.localtimestamp().alias("scored_at"), "arrival_day")
        out.write.mode("overwrite").partitionBy("arrival_day").parquet(os.path.join(output, f"batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def _written(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMA + ", batch bigint, arrival_day date").parquet(output)


def read_scored(spark: SparkSession, output: str) -> DataFrame:
    """The scored requests written so far (one row per request_id)."""
    if not storage.exists(spark, output):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return _written(spark, output).drop("batch", "arrival_day")
