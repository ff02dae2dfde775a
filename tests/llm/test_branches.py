"""Branches of reply trees equal those found by walking up from every leaf."""

from __future__ import annotations

import os

import pytest

from rowfuse.llm.branches import list_branches

SCHEMA = "message_id long, parent_id long, role string, text string, score int"


def walked(rows):
    """Leaf -> (root, turns, score, rank), one message at a time."""
    known = {r[0]: r for r in rows}
    answered, found = {r[1] for r in rows}, {}
    for leaf in known.keys() - answered:
        path, at = [], leaf
        while at in known and len(path) <= len(known):
            path.append(known[at])
            at = known[at][1]
        if at is None:
            scores = [r[4] for r in path if r[4] is not None]
            found[leaf] = (path[-1][0], [(r[2], r[3]) for r in reversed(path)], sum(scores) / len(scores) if scores else None)
    order = sorted(found, key=lambda i: (found[i][0], found[i][2] is None, -(found[i][2] or 0), i))
    ranks, root = {}, None
    for leaf in order:
        rank, root = (rank + 1 if found[leaf][0] == root else 1), found[leaf][0]
        ranks[leaf] = rank
    return {i: (*found[i], ranks[i]) for i in found}


def check(df):
    got = {r.leaf_id: (r.root_id, [tuple(t) for t in r.turns], r.branch_score, r.branch_rank) for r in list_branches(df).collect()}
    wanted = walked([tuple(r) for r in df.select("message_id", "parent_id", "role", "text", "score").distinct().collect()])
    assert got.keys() == wanted.keys()
    for leaf, (root, turns, score, rank) in wanted.items():
        assert got[leaf] == (root, turns, score if score is None else pytest.approx(score), rank)
    return got


def test_small_trees(spark):
    # Made up: a tree with ties, a chain, a lone root, a loop, a missing parent and repeated rows.
    rows = [(1, None, "user", "a", 2), (2, 1, "assistant", None, 4), (3, 1, "assistant", "", 4), (4, 1, None, "d", None),
            (5, None, "user", "lone", None), (6, 7, "user", "x", 1), (7, 6, "user", "y", 1), (8, 7, "user", "z", 1),
            (9, 99, "user", "lost", 1), (10, 9, "user", "lost too", 1), (2, 1, "assistant", None, 4)]
    rows += [(100 + i, 100 + i - 1 if i else None, "user", str(i), i) for i in range(37)]
    assert check(spark.createDataFrame(rows, SCHEMA)).keys() == {2, 3, 4, 5, 136}
    assert list_branches(spark.createDataFrame([], SCHEMA)).count() == 0


def test_given_messages(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_dir, folder, "messages.parquet")
        if os.path.exists(path):
            check(spark.read.parquet(path))
