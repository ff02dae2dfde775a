"""Near-duplicate embeddings by exact cosine links within a label.

Vectors are compared tile by tile as 8-bit integers. Each vector knows how far its
quantised form is from it, which bounds the error of every product: most pairs
are surely below or above the threshold, and only the rest are computed again in
double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import ship_package
from .components import connected_components
from .tables import keep, read_table

# Vectors in one block of a label; a task compares two blocks.
BLOCK_ROWS = 1024
# Covers the rounding of single-precision scaling.
ROUNDING = 1e-6
PAIRS_AT_ONCE = 100_000


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, their scales, and the length of each error."""
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(units - whole * scale[:, None], axis=1)


def linked(one: np.ndarray, other: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``one`` and ``other`` have a cosine of at least ``threshold``."""
    norms = [np.linalg.norm(v, axis=1) for v in (one, other)]
    (a, a_scale, a_error), (b, b_scale, b_error) = (quantise(v / n[:, None]) for v, n in zip((one, other), norms))
    # Integer products are exact in single precision up to 2**24.
    exact = np.float32 if 127 * 127 * one.shape[1] < 1 << 24 else np.float64
    product = (a.astype(exact) @ b.astype(exact).T) * np.outer(a_scale, b_scale)
    bound = a_error[:, None] + (1 + a_error[:, None]) * b_error[None, :] + ROUNDING
    found = product >= threshold + bound
    rows, columns = np.nonzero(np.abs(product - threshold) <= bound)
    for i in range(0, len(rows), PAIRS_AT_ONCE):
        r, c = rows[i:i + PAIRS_AT_ONCE], columns[i:i + PAIRS_AT_ONCE]
        found[r, c] = np.einsum("ij,ij->i", one[r], other[c]) / (norms[0][r] * norms[1][c]) >= threshold
    return found


def smallest_reachable(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the smallest id that links lead to."""
    least = ids.copy()
    open_nodes = links.any(axis=1)
    for start in np.argsort(ids, kind="stable"):
        if open_nodes[start]:
            edge = np.zeros(len(ids), dtype=bool)
            edge[start] = True
            while edge.any():
                open_nodes &= ~edge
                least[edge] = ids[start]
                edge = links[edge].any(axis=0) & open_nodes
    return least


def compare_blocks(threshold: float):
    """Kernel for one pair of blocks: link counts and one link into each group."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        vectors = np.stack(table.column("vector").to_numpy()).astype(np.float64)
        low, high = (np.flatnonzero(block == table.column(c)[0].as_py()) for c in ("low", "high"))
        links = np.zeros((len(ids), len(ids)), dtype=bool)
        if len(low) and len(high):
            links[np.ix_(low, high)] = linked(vectors[low], vectors[high], threshold)
        links |= links.T
        np.fill_diagonal(links, False)
        some = links.any(axis=1)
        return pa.table({"node": ids[some], "links": (links @ copies)[some].astype(np.int64),
                         "group": smallest_reachable(links, ids)[some]})

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns ``(vec_id, n_links, component_id, kept)``, one row per input row:
    how many others it links to, the smallest id that links lead to, and whether
    that is its own. A vector links to nothing if it or its label is null, if it
    is zero or empty, or if it holds a null or a number that isn't finite.
    Vectors of different lengths are not compared. Ids are whole numbers, and
    unique; rows with a null id are compared and have a null ``kept``.

    Equal vectors are compared once. Every two blocks of a label meet in one
    task, which passes on at most one link per vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = keep(usable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).where("node is not null"), "distinct-vectors")
    kind = ["label", "width"]
    sized = distinct.withColumn("width", F.size("vector"))
    blocks = sized.groupBy(*kind).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = sized.join(blocks, kind).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = met.select(*kind, F.least("block", "mate").alias("low"), F.greatest("block", "mate").alias("high"),
                       "block", "node", "copies", "vector")
    found = keep(pairs.groupBy(*kind, "low", "high").applyInArrow(
        compare_blocks(threshold), "node bigint, links bigint, group bigint"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = keep(distinct.join(counts, "node", "left").join(
        connected_components(found, "node", "group"), "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "vector-groups")
    return rows.join(groups, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
