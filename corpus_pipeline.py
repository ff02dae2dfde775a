"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before has kept and returns those it
keeps, with the same columns; the last one returns token ids. What a stage returns
is written to the shared working folder and read again, so that a lost executor
costs no more than a part of one stage. The ids that a stage leaves out are counted
first; as long as they are few, the texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfuse.core import join_small
from rowfuse.llm.bpe import encode_documents
from rowfuse.llm.decontaminate import find_leaks
from rowfuse.llm.quality import classify
from rowfuse.llm.secrets import new_ledger, redact, scan_history
from rowfuse.llm.simhash import near_duplicates
from rowfuse.llm.tables import keep, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    scores = classify(docs, read_table(spark, tables_dir, "labels"))
    return join_small(docs, keep(scores.where("predicted = 0").select("doc_id"), "rejected"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group.

    Documents without an id are told apart by their texts and yield to those with one.
    Of repeated rows one stays.
    """
    text = F.xxhash64("text")
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.shiftrightunsigned(text, 2) + (1 << 62)))
    groups = keep(near_duplicates(keyed, "_key").select(F.col("doc_id").alias("_key"), "component_id"), "near-duplicates")
    kept = join_small(keyed, groups.where("_key <> component_id").select("_key"), "_key", "left_anti")
    repeated = keep(groups.groupBy("_key").count().where("count > 1").select("_key"), "repeated-ids")
    once = join_small(kept, repeated, "_key", "left_semi").withColumn("_text", text).dropDuplicates(["_key", "_text"])
    return join_small(kept, repeated, "_key", "left_anti").select(docs.columns).unionAll(once.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that hold a benchmark item."""
    leaks = keep(find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count the characters anew."""
    spans = F.col("_secrets")
    found = F.size(spans) > 0
    clean = F.when(found, redact(F.col("text"), spans)).otherwise(F.col("text"))
    return scan_history(docs, new_ledger(spark), out="_secrets").withColumn("text", clean).withColumn(
        "n_chars", F.when(found, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
