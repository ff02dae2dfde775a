"""The manifest equals a plain tree over all leaves, and its witnesses expose any change."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from rowfuse.llm.manifest import build_manifest, document_digest, fold, siblings


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``nodes`` and the joined siblings of each, level by level."""
    proofs, level = [""] * len(nodes), [(n, [i]) for i, n in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for run in runs:
            for node, below in run:
                for i in below:
                    proofs[i] += "".join(n for n, b in run if b is not below)
        level = [(digest("".join(n for n, _ in run)), sum((b for _, b in run), [])) for run in runs]
    return level[0][0], proofs


def check(spark, rows):
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string")
    sources = {}
    for source, doc_id, leaf in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(sources[s])]) for s in names}
    root, tops = plain_tree([trees[s][0] for s in names])
    wanted = sorted((leaf, trees[s][0], root, proof + top) for s, top in zip(names, tops)
                    for (*_, leaf), proof in zip(sorted(sources[s]), trees[s][1]))
    manifest = build_manifest(leaves)
    found = manifest.select("leaf", "subroot", "root", siblings(F.col("witness")),
                            fold(F.col("leaf"), F.col("witness")) == F.col("root")).collect()
    assert all(r[-1] for r in found)
    assert sorted(tuple(r)[:4] for r in found) == wanted


def test_blocks_join_to_the_same_tree_as_one_pass(spark):
    """Several blocks, the last with a single leaf, beside sources that end at every height."""
    sizes = {"large": 2 * 4096 + 1, "block": 4096, "run": 16, "run and one": 17, "lone": 1, None: 3, "": 2, "é": 257}
    check(spark, [(s, i, digest(f"{s}{i}")) for s, n in sizes.items() for i in range(n)])


def test_one_source_one_leaf_repeated_rows_and_null_ids(spark):
    check(spark, [("a", 5, digest("a"))])
    check(spark, [("a", 5, digest("a"))] * 3 + [("a", None, digest("b")), ("a", None, digest("c")), ("a", 4, digest("a"))])


def test_more_sources_than_siblings(spark):
    check(spark, [(f"source {i}", j, digest(f"{i} {j}")) for i in range(40) for j in range(i % 3 + 1)])


def test_changed_documents_lead_to_another_root(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "x") for i in range(40)], "doc_id long, text string, root string")
    one = F.lit("one")

    def leaf(text):
        return document_digest(F.col("doc_id"), one, one, F.lit(3), text)

    changed = F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text"))
    manifest = build_manifest(docs.select(one.alias("source"), "doc_id", leaf(F.col("text")).alias("leaf"), leaf(changed).alias("now")))
    bad = manifest.where(fold(F.col("now"), F.col("witness")) != F.col("root"))
    assert [r.doc_id for r in bad.collect()] == [7]


def test_fields_can_not_run_into_each_other(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "abc")], "x string, y string")
    x, y = F.col("x"), F.col("y")
    assert rows.select(document_digest(x, y, x, x, y)).distinct().count() == 5
    assert rows.select(document_digest(x, y, x, x, y)).where("false").count() == 0


def test_an_empty_table_gives_an_empty_manifest(spark):
    assert build_manifest(spark.createDataFrame([], "source string, doc_id long, leaf string")).count() == 0
