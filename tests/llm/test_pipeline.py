"""The corpus pipeline: its filters on odd rows, and all stages on a small corpus."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, secret_spans string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", None if t is None else len(t), "own") for i, t in rows], SCHEMA)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(words))


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    copy, lone, nameless = prose(1), prose(2), prose(3)
    rows = [(1, copy), (1, copy), (None, copy), (2, copy), (5, lone), (None, nameless), (None, nameless), (7, None), (8, "")]
    table(spark, rows).write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert kept.columns == table(spark, []).columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, copy), (5, lone), (0, nameless), (7, "")])
    assert corpus_pipeline.drop_near_duplicates(spark, table(spark, []), "").count() == 0


def test_secrets_are_replaced_and_other_columns_left_alone(spark):
    # Made up for the test: this opens nothing.
    rows = {r.doc_id: r for r in corpus_pipeline.redact_secrets(
        spark, table(spark, [(1, "a password: hunter2hunter2 b"), (2, None), (3, "clean")]), "").collect()}
    assert "hunter2" not in rows[1].text and rows[1].n_chars == len(rows[1].text)
    assert (rows[2].text, rows[3].text, rows[3].n_chars, rows[3].secret_spans) == (None, "clean", 5, "own")


def test_all_stages_keep_most_documents(spark, sf001):
    ids = corpus_pipeline.run(spark, sf001)
    total = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert ids.columns == ["doc_id", "ids"]
    assert total / 2 < ids.count() == ids.select("doc_id").distinct().count() < total
