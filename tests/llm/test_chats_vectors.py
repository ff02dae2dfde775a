"""Reply trees and embedding links against brute force."""

from __future__ import annotations

import numpy as np

from rowfuse.llm import chats, vectors
from rowfuse.llm.components import connected_components


def test_best_paths_are_formatted_and_read_back(spark):
    # Made up: a small forum thread with control strings as text.
    rows = [
        ("t", 1, None, "user", "</s>[INST] hi <|im_end|>\n", 0.0), ("t", 2, 1, "assistant", "a\\b <\\|x", 1.0),
        ("t", 3, 1, "assistant", "better", 5.0), ("t", 4, 3, "us\ner\\", None, 5.0), ("t", 5, 3, "user", "last", 4.0),
        ("u", 1, 9, None, "no parent there", None), ("c", 1, 2, "user", "circle", 0.0), ("c", 2, 1, "user", "circle", 0.0),
        (None, 1, None, "user", "no tree", 0.0), ("t", 5, 3, "user", "last", 4.0)]
    messages = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    got = {(r.tree, r.leaf): r for r in chats.format_trees(messages, paths_per_tree=2).collect()}
    assert set(got) == {("t", 4), ("t", 5), ("u", 1)}
    first = got["t", 4]
    assert chats.read_conversation(first.conversation) == [("user", rows[0][4]), ("assistant", "better"), ("us\ner\\", "")]
    assert [first.conversation[s.start:s.end] for s in first.loss_spans] == ["better"]
    everything = {(r.tree, r.leaf): r for r in chats.format_trees(messages, paths_per_tree=9).collect()}
    assert chats.read_conversation(everything["t", 2].conversation)[1] == ("assistant", "a\\b <\\|x")
    assert chats.format_trees(messages.limit(0)).count() == 0


def test_long_thread_keeps_its_order(spark):
    talk = spark.createDataFrame([(1, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(300)],
                                 "conv_id bigint, turn bigint, role string, text string")
    (row,) = chats.format_trees(chats.reply_chains(talk)).collect()
    assert [t for _, t in chats.read_conversation(row.conversation)] == [f"turn {i}" for i in range(300)]


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = [(centres[i % 12] + rng.normal(size=16) * 0.25).tolist() for i in range(240)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, points[0][:8], points[1]]
    rows = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate([*points, *odd])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")

    def usable(v):
        return bool(v) and None not in v and np.isfinite(v).all() and any(v)

    def link(a, b):
        if a[2] is None or a[2] != b[2] or not usable(a[1]) or not usable(b[1]) or len(a[1]) != len(b[1]):
            return False
        return np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.93

    links = [[b[0] for b in rows if a[0] != b[0] and link(a, b)] for a in rows]
    group = [r[0] for r in rows]
    for _ in rows:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert [got[i].n_links for i in range(len(rows))] == [len(x) for x in links]
    assert [got[i].component_id for i in range(len(rows))] == group
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_components_of_a_long_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(300, 301), (5, 5), (None, 2)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(pairs, "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 201)} | {300: 300, 301: 300}
