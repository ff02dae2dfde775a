"""Streaming ingest of the spending panel with exact-duplicate removal.

Rows are read with Structured Streaming from Parquet files. Each
micro-batch is written by ``foreachBatch`` into a table partitioned by
batch id: NaN becomes null, rows repeated inside the batch collapse to
one, and rows already present in earlier batches are removed with an
anti-join on a content key (SHA-256 of the row's JSON form, so null equals
null). Replaying a batch after a restart overwrites only its own
partition and compares only with earlier batches, so the table never
loses or doubles a row; the checkpoint records which batches are done.
No row is dropped for lateness: duplicates are found by content, not
within a watermark, and the state is the written table rather than an
in-memory store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import ceil_div, scratch_path
from ..sources.tables import normalize_nan

KEY = "_row_key"
BATCH = "_batch"
# Rows that one task compares and writes; a task holds them in memory.
ROWS_PER_TASK = 250_000


def content_key(df: DataFrame) -> DataFrame:
    """Add a 256-bit key of the full row content (nulls included).

    Timestamps enter as microseconds, as text would cut them, and 0.0 and -0.0
    as the same number.
    """
    def exact(field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        return c.alias(field.name)

    return df.withColumn(KEY, F.sha2(F.to_json(F.struct(*map(exact, df.schema.fields))), 256))


@dataclass
class StreamTable:
    table: str
    checkpoint: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table).drop(KEY, BATCH)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_batch_partition(rows: DataFrame, table: str, batch_id: int) -> None:
    """Replace exactly the partition of ``batch_id`` (idempotent on replay)."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(table)


def _dedupe_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Dealt out by key first, so that no task holds more rows when batches are larger.
        tasks = max(spark.sparkContext.defaultParallelism, ceil_div(batch.count(), ROWS_PER_TASK))
        rows = content_key(normalize_nan(batch)).repartition(tasks, KEY).dropDuplicates([KEY])
        if path_exists(spark, table):
            earlier = spark.read.parquet(table).filter(F.col(BATCH) < F.lit(batch_id)).select(KEY)
            rows = rows.join(earlier, KEY, "left_anti")
        write_batch_partition(rows, table, batch_id)

    return write


def ingest_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
) -> StreamTable:
    """Run the ingest stream over everything now in ``source`` and stop.

    ``table`` and ``checkpoint`` default to fresh folders under the shared
    working folder; pass existing ones to resume a stopped run.
    """
    table = table or scratch_path(spark, "stream-table")
    checkpoint = checkpoint or scratch_path(spark, "stream-checkpoint")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(_dedupe_writer(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return StreamTable(table, checkpoint)
