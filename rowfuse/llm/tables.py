"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..core import scratch_path, ship_package

# Texts per Arrow batch: long texts make a batch of the default 10,000 rows too large.
TEXTS_PER_BATCH = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and keep text batches small."""
    ship_package(spark)
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(_BATCH_SETTING, str(TEXTS_PER_BATCH))
