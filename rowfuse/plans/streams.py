"""Streaming jobs over the input tables, run to completion on what is there now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import scratch_path
from ..sources.schemas import LOSS_TRACE, RISK_PATIENTS, SPEND_PANEL
from ..sources.tables import read_table, table_path
from ..streaming.ingest import ingest_stream
from ..streaming.loss_monitor import monitor_stream
from ..streaming.risk_scores import save_model, score_stream
from .columns import RISK_LABEL, RISK_SCALED


def land_as_files(df: DataFrame, files: int, spark: SparkSession, label: str) -> str:
    """Lay a table out as ``files`` Parquet files in a fresh landing folder.

    A file stream source reads a folder that receives files; rows are spread
    over the files by a hash, so copies of a row may arrive in different
    micro-batches.
    """
    folder = scratch_path(spark, label)
    df.repartition(files, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.rand(7))).write.parquet(folder)
    return folder


def stream_spend_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the spending panel into a deduplicated table (late rows kept)."""
    landing = land_as_files(read_table(spark, tables_dir, "spend_panel"), 4, spark, "spend-landing")
    out = ingest_stream(spark, landing, SPEND_PANEL)
    return out.read(spark).select("rownames", "zper", "year", "meddol", "received_at")


STREAM_INGEST_SQL = """
SELECT DISTINCT rownames, zper,
  CASE WHEN isnan(year) THEN NULL ELSE year END AS year,
  CASE WHEN isnan(meddol) THEN NULL ELSE meddol END AS meddol,
  received_at
FROM (SELECT DISTINCT * FROM spend_panel)
"""


def stream_loss_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the training logs as a stream and report 100-point block means per run."""
    landing = land_as_files(read_table(spark, tables_dir, "loss_trace"), 4, spark, "loss-landing")
    return monitor_stream(spark, landing, LOSS_TRACE).read(spark)


def stream_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the heart attack model, then score the patients as a stream."""
    model = scratch_path(spark, "risk-model")
    save_model(read_table(spark, tables_dir, "risk_patients"), RISK_SCALED, RISK_LABEL, model)
    # A stream reads a table that is one file only by a pattern.
    source = table_path(tables_dir, "{risk_patients}")
    return score_stream(spark, source, RISK_PATIENTS, model, ["patient_id"],
                        scratch_path(spark, "risk-scores"), scratch_path(spark, "risk-scores-checkpoint"))
