"""Token counts of a corpus for every context limit, from one exact histogram."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bpe import load_tokenizer, read_vocabulary
from .tables import keep, prepare_workers, read_table

LENGTHS_PER_BUCKET = 256


def length_histogram(docs: DataFrame, text_col: str = "text", vocabulary_dir: str | None = None) -> DataFrame:
    """``(length, documents)``: how many texts encode to each number of tokens.

    Null and empty texts have length 0. An empty table gives an empty histogram.
    """
    prepare_workers(docs.sparkSession)
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_dir)

    def run(batches):
        tokenizer = load_tokenizer(vocabulary.value)
        for batch in batches:
            lengths = [len(tokenizer.encode(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "length bigint").groupBy("length").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row for each length that occurs.

    Returns, beside ``length`` and ``documents``: ``longer_documents`` and
    ``longer_tokens``, the sums over all greater lengths; ``tokens``, the whole
    corpus; ``truncated_tokens``, what is left of it when texts are cut at
    ``length``; and ``share``, the part of documents that fit, so that the q
    quantile is the least length with a share of q or more.

    For a limit between two lengths take the row of the lower one: there are
    ``longer_documents`` more tokens for each token above its length.
    """
    counted = keep(histogram.withColumn("bucket", F.floor(F.col("length") / LENGTHS_PER_BUCKET)), "length-histogram")
    tokens = F.sum(F.col("length") * F.col("documents"))
    sums = counted.groupBy("bucket").agg(F.sum("documents").alias("bucket_documents"), tokens.alias("bucket_tokens"))
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    later = sums.select("bucket", *(F.coalesce(F.sum(f"bucket_{c}").over(above), F.lit(0)).alias(f"later_{c}")
                                    for c in ("documents", "tokens")),
                        *(F.sum(f"bucket_{c}").over(every).alias(f"all_{c}") for c in ("documents", "tokens")))
    within = Window.partitionBy("bucket").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = {
        "documents": F.coalesce(F.sum("documents").over(within), F.lit(0)) + F.col("later_documents"),
        "tokens": F.coalesce(F.sum(F.col("length") * F.col("documents")).over(within), F.lit(0)) + F.col("later_tokens"),
    }
    rows = counted.join(later, "bucket").select(
        "length", "documents", *(c.alias(f"longer_{n}") for n, c in longer.items()), "all_documents",
        F.col("all_tokens").alias("tokens"))
    return rows.withColumn(
        "truncated_tokens", F.col("tokens") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")
    ).withColumn("share", 1 - F.col("longer_documents") / F.col("all_documents")).drop("all_documents")


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context totals of all documents."""
    return context_totals(length_histogram(read_table(spark, tables_dir, "documents")))
