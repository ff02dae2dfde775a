"""A Merkle manifest of a corpus: one root, and for every document the witness that ties it to the root.

Each document's digest is a leaf. The leaves of a source form a tree in which every 16
neighbours have one parent; the roots of the sources form a tree of the same kind.

Leaves are appended in order, in aligned blocks that tasks work on side by side. An
open subtree carries the witnesses of its leaves so far, and each later sibling that
completes it extends them. The roots of the blocks are then appended in the same way,
as often as needed, and their witnesses extend those of the leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import with_ordinal
from .tables import keep, prepare_workers

FAN_OUT = 16
# A block is a full subtree of this height, so that blocks never share a parent below their roots.
BLOCK_HEIGHT = 3
BLOCK = FAN_OUT ** BLOCK_HEIGHT


def document_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """Hex SHA-256 of the fields; their lengths keep apart what would read alike, and null differs from empty."""
    fields = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in fields]), 256)


def append_all(nodes: list[str], height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root that ``nodes`` have ``height`` levels above them, and each one's witness.

    A witness lists, from the bottom up, what stands before and after the node among its siblings.
    """
    witnesses: list[list[tuple[str, str]]] = [[] for _ in nodes]
    open_runs: list[list[tuple[str, range]]] = [[] for _ in range(height + 1)]

    def complete(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        digests = "".join(digest for digest, _ in run)
        end = 0
        for digest, leaves in run:
            sibling = digests[:end], digests[end + len(digest):]
            end += len(digest)
            for leaf in leaves:
                witnesses[leaf].append(sibling)
        append(level + 1, sha256(digests.encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def append(level: int, digest: str, leaves: range) -> None:
        open_runs[level].append((digest, leaves))
        if level < height and len(open_runs[level]) == FAN_OUT:
            complete(level)

    for place, node in enumerate(nodes):
        append(0, node, range(place, place + 1))
    for level in range(height):
        if open_runs[level]:
            complete(level)
    return open_runs[height][0][0], witnesses


def _height(size: int) -> int:
    """Levels that a block needs in a tree of ``size`` nodes: fewer than usual where it is the whole tree."""
    height = 0
    while size > 1 and height < BLOCK_HEIGHT:
        size, height = -(-size // FAN_OUT), height + 1
    return height


def _in_order(block: pa.Table) -> tuple[pa.Table, list[str], int]:
    block = block.sort_by("place")
    return block, block.column("node").to_pylist(), _height(block.column("size")[0].as_py())


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and, level by level, the roots of their blocks, up to one root for each tree."""
    def root(block: pa.Table) -> pa.Table:
        block, digests, height = _in_order(block)
        first = block.slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist([{"tree": first["tree"], "place": first["place"] // BLOCK,
                                      "size": -(-first["size"] // BLOCK), "node": append_all(digests, height)[0]}])

    levels, below = [nodes], nodes
    while True:
        blocks = below.select("tree", "place", "size", "node").groupBy("tree", F.expr(f"place div {BLOCK}"))
        levels.append(keep(blocks.applyInArrow(root, "tree string, place bigint, size bigint, node string"), "roots"))
        below = levels[-1].where("size > 1")
        if below.isEmpty():
            return levels


def _extension(kept: list[str], given: list[str]):
    """Appends a block's nodes again and extends their witnesses by that of the block's root."""
    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, digests, height = _in_order(block)
        rest = [(step["before"], step["after"]) for step in above.column("witness")[0].as_py()]
        witnesses = [own + rest for own in append_all(digests, height)[1]]
        steps = [step for witness in witnesses for step in witness]
        sides = [pa.array([step[i] for step in steps], pa.string()) for i in (0, 1)]
        ends = pa.array(range(0, len(steps) + 1, len(witnesses[0])) if steps else [0] * (len(digests) + 1), pa.int32())
        return pa.table(
            [*(block.column(c) for c in kept),
             *(pa.array(above.column(c).to_pylist() * len(digests), pa.string()) for c in given),
             pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))],
            names=[*kept, *given, "witness"])

    return extend


def _extend(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest level with the witness of each node.

    ``ends`` holds for each tree the witness of its root, and texts that all nodes of the tree are given.
    """
    given = [c for c in ends.columns if c not in ("tree", "witness")]
    above = None
    for level in reversed(range(len(levels))):
        nodes = levels[level] if level == 0 else levels[level].where("size > 1")
        if above is not None:
            types = T.StructType([*nodes.schema, *(T.StructField(c, T.StringType()) for c in given), ends.schema["witness"]])
            nodes = nodes.groupBy("tree", F.expr(f"place div {BLOCK}")).cogroup(
                above.groupBy("tree", "place")).applyInArrow(_extension(nodes.columns, given), types)
        if level:
            roots = levels[level].where("size = 1").select("tree", "place").join(ends, "tree")
            above = keep(roots if above is None else roots.unionByName(nodes.select(roots.columns)), "witnesses")
    return nodes


def build_manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the columns ``subroot``, ``root`` and ``witness``.

    Needs the columns source, doc_id and leaf; others are kept. The leaves of a source
    stand in the order of doc_id, null first, those of one id in the order of their
    digests. A null source is a source of its own and comes first. Repeated rows are
    leaves of their own. An empty table gives an empty result.
    """
    prepare_workers(leaves.sparkSession)
    columns = leaves.columns
    # Names of its own keep the columns of the tree apart from those of the caller.
    rows = keep(leaves.select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"),
                              F.col("leaf").alias("node"), "doc_id", F.struct(*columns).alias("row")), "leaves")
    ordered = with_ordinal(rows, ["tree", "doc_id", "node"], "ordinal").select("tree", "node", "row", "ordinal")
    trees = keep(ordered.groupBy("tree").agg(F.min("ordinal").alias("first"), F.count("*").alias("size")), "trees")
    by_source = _grow(ordered.join(trees, "tree").select(
        "tree", (F.col("ordinal") - F.col("first")).alias("place"), "size", "node", "row"))

    roots = by_source[1].where("size = 1")
    for level in by_source[2:]:
        roots = roots.union(level.where("size = 1"))
    sources = with_ordinal(roots.select(F.col("tree").alias("own"), "node"), ["own"], "place")
    top = _grow(sources.select(F.lit("").alias("tree"), "place", F.lit(trees.count()).cast("bigint").alias("size"), "node", "own"))
    none = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    proved = _extend(top, top[-1].where("size = 1").select("tree", F.col("node").alias("root"), none.alias("witness")))
    ends = proved.select(F.col("own").alias("tree"), F.col("node").alias("subroot"), "root", "witness")
    return _extend(by_source, keep(ends, "subroots")).select("row.*", "subroot", "root", "witness")


def siblings(witness: Column) -> Column:
    """All sibling digests of a witness in order, joined."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


def fold(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` leads to; any other than the manifest's shows that the document was changed."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
