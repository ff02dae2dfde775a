"""Streaming monitor of encoder training logs: block means of 100 points per run.

Log rows arrive late and out of order. Each micro-batch is appended to a
raw table partitioned by batch id (a replayed batch overwrites its own
partition), then the runs touched by the batch are recomputed from all
their raw rows: points are deduplicated (the latest logged non-null loss
wins), numbered by step, and every full block of 100 points gives one
mean. Results are kept by hash buckets of the run ids: the buckets of the touched
runs are replaced, so a late point that shifts a run's numbering rewrites a small
part of the table, its folders don't grow with the number of runs, and run ids stay
as they are. A restart from the checkpoint yields the same final table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import scratch_path
from ..operators.series import latest_points, number_points, trailing_block_mean
from .ingest import BATCH, path_exists, write_batch_partition

RESULT_SCHEMA = "run_id string, point long, step long, mean_loss double, bucket int"
BUCKETS = 64


@dataclass
class MonitorTables:
    raw: str
    result: str
    checkpoint: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RESULT_SCHEMA).parquet(self.result).select("run_id", "point", "step", "mean_loss")


def block_means_for_runs(raw: DataFrame, window: int = 100) -> DataFrame:
    points = latest_points(raw, "run_id", "step", "loss", "logged_at")
    numbered = number_points(points, "run_id", "step")
    return trailing_block_mean(numbered, "run_id", "step", "loss", window)


def _monitor_writer(raw_path: str, result_path: str, window: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_partition(batch, raw_path, batch_id)
        bucket = F.pmod(F.xxhash64("run_id"), F.lit(BUCKETS)).cast("int")
        raw = spark.read.parquet(raw_path).withColumn("bucket", bucket)
        touched = [r[0] for r in raw.filter(F.col(BATCH) == batch_id).select("bucket").distinct().collect()]
        history = raw.filter((F.col(BATCH) <= batch_id) & F.col("bucket").isin(touched)).drop(BATCH, "bucket")
        block_means_for_runs(history, window).withColumn("bucket", bucket).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(result_path)

    return write


def monitor_stream(
    spark: SparkSession, source: str, schema: T.StructType, window: int = 100,
    tables: MonitorTables | None = None, files_per_batch: int = 1,
) -> MonitorTables:
    """Run the monitor over everything now in ``source`` and stop."""
    tables = tables or MonitorTables(scratch_path(spark, "loss-raw"), scratch_path(spark, "loss-blocks"),
                                     scratch_path(spark, "loss-checkpoint"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(_monitor_writer(tables.raw, tables.result, window))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, tables.result):
        empty = spark.createDataFrame([], RESULT_SCHEMA)
        empty.write.mode("overwrite").partitionBy("bucket").parquet(tables.result)
    return tables
