"""Near-duplicate documents by 64-bit similarity fingerprints.

Every document gets a SimHash of its word shingles. Fingerprints that differ
in few bits are found with the binary Golay code: a fingerprint is cut into
three segments, and a pair within two bits agrees fully on one segment and in
all but one bit on the next one (taken in a circle). The first is matched as
it is, the second by the indices of nearby Golay codewords, so that an equality
join finds every such pair; the bit distance is then checked exactly.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import connected_components
from .tables import keep, prepare_workers, read_table

HASH_SEED = 42
# Lowest bit and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the perfect binary Golay code with words of 23 bits.
GOLAY_GENERATOR = 0b110001110101
GOLAY_BITS, GOLAY_CHECK_BITS = 23, 11
# Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 200_000


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """64-bit hashes of the text's word shingles, repeats included.

    Letters A-Z count as lower case, words are parted by ASCII white space. A
    text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return []
    if len(parts) <= words:
        return [xxh64_intdigest(b" ".join(parts), HASH_SEED)]
    shingles = zip(*(parts[i:] for i in range(words)))
    return list(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)))


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are those set in over half of ``hashes``."""
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i:i + SHINGLES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc_id, bits)``: each document's fingerprint as a signed 64-bit number."""
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            bits = [majority_bits(np.array(shingle_hashes(t.as_py(), shingle_words), dtype=np.uint64))
                    for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())],
                                             names=["doc_id", "bits"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits bigint")


def golay_syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator; zero for a codeword."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECK_BITS - 1, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_GENERATOR << (bit - GOLAY_CHECK_BITS))
    return rest


@lru_cache(maxsize=1)
def golay_errors() -> np.ndarray:
    """For each remainder, the error patterns of up to four bits that leave it.

    The code is perfect for three errors: one pattern of at most three bits
    comes first in each row. Only where it has three bits are there others, of
    four bits, always five. Rows with fewer patterns are filled with -1.
    """
    patterns = np.array([sum(1 << b for b in bits) for n in range(5)
                         for bits in combinations(range(GOLAY_BITS), n)], dtype=np.int64)
    table = np.full((1 << GOLAY_CHECK_BITS, 6), -1, dtype=np.int64)
    used = np.zeros(len(table), dtype=np.int64)
    for pattern, rest in zip(patterns, golay_syndromes(patterns)):
        table[rest, used[rest]] = pattern
        used[rest] += 1
    return table


def codeword_keys(bits: np.ndarray) -> np.ndarray:
    """Join keys of each fingerprint, shape (fingerprints, segments, 6), -1 for none.

    A key holds the segment's number, its exact bits and the index of a Golay
    codeword within four bits of the next segment. The first of the six is the
    nearest codeword, within three bits. Two segments one bit apart therefore
    share it: the nearest codeword of one is within four bits of the other.
    """
    words = [(bits.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
             for low, width in SEGMENTS]
    keys = np.empty((len(bits), len(SEGMENTS), 6), dtype=np.int64)
    for i, exact in enumerate(words):
        near = words[(i + 1) % len(words)]
        errors = golay_errors()[golay_syndromes(near)]
        index = (near[:, None] ^ errors) >> GOLAY_CHECK_BITS
        stem = (i << GOLAY_BITS | exact) << (GOLAY_BITS - GOLAY_CHECK_BITS)
        keys[:, i, :] = np.where(errors < 0, -1, stem[:, None] | index)
    return keys


def close_pairs(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(one, other)`` of nodes whose fingerprints differ in 1 to ``max_bits`` bits.

    ``nodes`` has the columns ``node`` and ``bits``, each fingerprint once.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("three segments find fingerprints up to two bits apart")

    def run(batches):
        for batch in batches:
            bits = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            keys = codeword_keys(bits)
            row, segment, rank = np.nonzero(keys >= 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(bits[row]),
                 pa.array(keys[row, segment, rank]), pa.array(rank == 0)],
                names=["node", "bits", "key", "nearest"])

    node_type = nodes.schema["node"].dataType.simpleString()
    keyed = nodes.select("node", "bits").mapInArrow(
        run, f"node {node_type}, bits bigint, key bigint, nearest boolean")
    one = keyed.where("nearest").select("key", F.col("node").alias("one"), F.col("bits").alias("one_bits"))
    other = keyed.select("key", F.col("node").alias("other"), F.col("bits").alias("other_bits"))
    distance = F.bit_count(F.col("one_bits").bitwiseXOR(F.col("other_bits")))
    return one.join(other, (one.key == other.key) & (F.col("one_bits") < F.col("other_bits"))
                    & (distance <= max_bits)).select("one", "other")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of up to ``max_bits`` bits.

    Returns ``(doc_id, fingerprint, component_id)``, one row per input row:
    the fingerprint as 16 hexadecimal digits and the smallest id of the group.
    Null and empty texts have fingerprint zero and are linked like any other.
    Rows that share an id count as one document. A row with a null id links
    nothing, and its component is that of the others with its fingerprint.

    Equal fingerprints are merged before any join, so the size of a group of
    copies does not matter.
    """
    prints = keep(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = keep(prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null"),
                 "fingerprint-groups")
    joined = connected_components(close_pairs(nodes, max_bits), "one", "other")
    groups = nodes.join(joined, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
