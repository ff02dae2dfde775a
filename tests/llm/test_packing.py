"""Packing: whole documents come back from the sequences, and few sequences are used."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from rowfuse.llm import packing
from rowfuse.llm.packing import assemble, pack_pieces, place_lengths, token_pieces


def slow_sum_of_squares(lengths, capacity):
    """Tries every place for every item and counts the squares anew."""
    gaps, placed = [], []
    for size in lengths:
        options = []
        room = [(i, gap) for i, gap in enumerate(gaps) if gap >= size] or [(len(gaps), capacity)]
        for i, gap in room:
            after = gaps[:i] + [gap - size] + gaps[i + 1:]
            counts = np.bincount([g for g in after if g] or [0])
            counts[0] = 0
            options.append(((counts ** 2).sum(), gap - size, i))
        best = min(options)
        gaps[best[2]:best[2] + 1] = [best[1]]
        placed.append((best[0], len(gaps)))
    return placed


def test_each_length_goes_where_the_squares_are_smallest():
    rng = np.random.default_rng(5)
    for _ in range(30):
        capacity = int(rng.integers(5, 30))
        lengths = rng.integers(1, capacity + 1, 60)
        sequence, offset, full = place_lengths(lengths, capacity)
        gaps = {}
        for i, (s, o, size) in enumerate(zip(sequence, offset, lengths)):
            assert gaps.get(s, capacity) == capacity - o
            gaps[s] = capacity - o - size
        assert [f for f in full] == [gaps[s] == 0 for s in sequence]
        squares, used = slow_sum_of_squares(lengths.tolist(), capacity)[-1]
        counts = np.bincount([g for g in gaps.values() if g] or [0])
        counts[0] = 0
        assert ((counts ** 2).sum(), len(gaps)) == (squares, used)


def test_documents_come_back_from_the_sequences(spark):
    texts = [None, "", "one", "two words", "word " * 500, "x" * 3000, "Größe 東京 \U0001f600", "one", "word " * 129]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = token_pieces(docs, 128).cache()
    packed = pack_pieces(pieces.drop("ids"), 128)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in assemble(pieces, packed).collect()}
    assert all(0 < len(ids) <= 128 for ids in sequences.values())
    assert sum(map(len, sequences.values())) == packed.agg({"length": "sum"}).first()[0]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += sequences[r.sequence_id][r.offset:r.offset + r.length].tolist()
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    # Only documents longer than a sequence are cut.
    assert {r.doc_id for r in packed.where("piece > 0").collect()} == {i for i, ids in found.items() if len(ids) > 128}


def test_little_room_is_left(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 1500)
    pieces = spark.range(6000).selectExpr("id as doc_id", "0 as piece", "1 + pmod(xxhash64(id), 1500) as length")
    packed = pack_pieces(pieces).toPandas()
    assert len(packed) == 6000
    assert packed.sequence_id.nunique() <= 1.005 * -(-packed.length.sum() // 2048)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, 0, 5)] * 7 + [(1, 0, 10)] * 3
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, 10).toPandas()
    assert len(packed) == 10 and packed.sequence_id.nunique() == 7
    assert pack_pieces(pieces.limit(0), 10).count() == 0
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_pieces(empty).count() == 0


def test_checksums_are_those_of_little_endian_ids(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = token_pieces(docs).selectExpr("ids", "crc32(ids) as crc").first()
    assert row.crc == zlib.crc32(np.frombuffer(row.ids, "<u4").astype("<u4").tobytes())
