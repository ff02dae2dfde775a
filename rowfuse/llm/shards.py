"""Cut a corpus into shards that all have the corpus's mixture of sources.

Rows are shuffled within each source by a seeded hash. A row's place there, as a
fraction of the source's size, spreads every source evenly over [0, 1); in the
order of these fractions the sources interleave in proportion, and cutting that
order into equal runs gives shards that match the mixture.

Ranks are counted in two steps: rows per bucket of the order first, places
within a bucket then. So no source, however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import keep, read_table

LEAST_BUCKETS, ROWS_PER_BUCKET = 4096, 100_000
# Bytes that a row takes in a shard beside its text.
ROW_OVERHEAD = 16


def _rank(rows: DataFrame, group: list[str], bucket: str, order: list[Column | str]) -> DataFrame:
    """``rows`` with ``rank``, from 0, and ``size`` of the group, in the order of bucket and ``order``."""
    counts = rows.groupBy(*group, bucket).count()
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = keep(counts.select(
        *group, bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"),
        F.sum("count").over(Window.partitionBy(*group)).alias("size")), "bucket-offsets")
    place = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order))
    return rows.withColumn("place", place).join(offsets, [*group, bucket]).withColumn(
        "rank", F.col("offset") + F.col("place") - 1).drop("place", "offset")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", seed: int = 42) -> DataFrame:
    """Give every row a shard and a slot in it.

    Returns ``(doc_id, size, text_crc32, shard, slot)``. Row counts of shards
    differ by one at most, and so, nearly, do those of each source. Slots count
    from 0 without a gap. ``size`` is the text's UTF-8 bytes and ``ROW_OVERHEAD``;
    null texts count as empty. A null source is a source of its own. Repeated
    rows are placed one by one, in an order that can't be told apart. An empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    shuffled = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = keep(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size_bytes"),
        F.crc32(text).alias("text_crc32"), F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source"),
        shuffled.alias("shuffled")), "shard-rows")
    total = rows.count()
    buckets = max(LEAST_BUCKETS, total // ROWS_PER_BUCKET)
    by_source = _rank(rows.withColumn("bucket", F.pmod("shuffled", F.lit(buckets))), ["source"], "bucket",
                      ["shuffled", "doc_id", "text_crc32"])
    # Each source starts at a point of its own, or all sources of one row would meet at 0.5.
    start = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    fraction = (F.col("rank") + start) / F.col("size")
    spread = by_source.select("doc_id", "size_bytes", "text_crc32", "source", "shuffled", fraction.alias("fraction"))
    spread = spread.withColumn("bucket", F.floor(F.col("fraction") * buckets)).withColumn("all", F.lit(0))
    ranked = _rank(spread, ["all"], "bucket", ["fraction", "source", "shuffled", "doc_id", "text_crc32"])
    shard = F.floor(F.col("rank") * shards / F.lit(max(total, 1)))
    return ranked.withColumn("shard", shard.cast("int")).select(
        "doc_id", F.col("size_bytes").alias("size"), "text_crc32", "shard",
        (F.col("rank") - F.ceil(F.col("shard") * F.lit(total) / shards)).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the rows of ``docs`` into one folder for each shard, in the order of slots.

    ``placed`` comes from ``assign_shards``; ids must be unique.
    """
    places = placed.select(F.col("doc_id").alias(id_col), "shard", "slot")
    docs.join(places, id_col).repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
