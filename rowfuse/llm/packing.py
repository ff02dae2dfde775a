"""Pack documents into token sequences of one fixed length, leaving little room unused.

Each document's ids and an end mark are cut only where they exceed a sequence. A
piece then goes where the sum of squares is smallest afterwards: for every residual
gap, the number of open sequences with that gap, squared. This keeps many different
gaps on offer, so that most sequences end exactly full. Long pieces are placed first,
and a sequence is begun only where no open one has room.

Tasks pack shares of the pieces on their own. Sequences that a task leaves open are
taken apart, and their pieces are packed again together with those of other tasks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .bpe import WordTokenizer, read_vocabulary
from .tables import keep, prepare_workers, read_table

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
# A task holds the lengths of so many pieces, never their ids.
PIECES_PER_TASK = 100_000
# How often pieces are packed at most; most come to rest the first time.
ROUNDS = 3


class LibraryTokenizer(WordTokenizer):
    """Encodes words never seen before by the ``tokenizers`` library, which is faster at these."""

    def __init__(self, description: str):
        super().__init__(description)
        self.model = Tokenizer.from_str(description).model

    def _encode_word(self, word: str) -> tuple[int, ...]:
        symbols = "".join([self.inner[b] for b in word.encode("utf-8", "surrogatepass")])
        return tuple([token.id for token in self.model.tokenize(symbols)])


@lru_cache(maxsize=1)
def load_tokenizer(description: str) -> LibraryTokenizer:
    """One tokenizer per worker process, kept from task to task."""
    return LibraryTokenizer(description)


def token_pieces(docs: DataFrame, length: int = SEQUENCE_LENGTH, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary_dir: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every document's ids, cut at ``length``.

    ``ids`` holds little-endian unsigned 32-bit numbers, ``start`` counts the
    document's ids before the piece. Null and empty texts give the end mark alone.
    """
    prepare_workers(docs.sparkSession)
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_dir)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids"]

    def run(batches):
        tokenizer = load_tokenizer(vocabulary.value)
        for batch in batches:
            source, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array(tokenizer.encode(text.as_py()) + [END_OF_DOCUMENT], "<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    source.append(row)
                    pieces.append((piece, start, len(part), part.tobytes()))
            columns = zip(*pieces) if pieces else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary())))], names=names)

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, "
                                "length bigint, ids binary")


def place_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum-of-squares packing of ``lengths`` in their order.

    Returns for each its sequence, its offset there, and whether the sequence ended full.
    """
    open_by_gap = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full: list[bool] = []
    for i, size in enumerate(lengths.tolist()):
        # By new gap g: one sequence fewer has the gap g + size, one more the gap g.
        change = 2 * (open_by_gap[:capacity - size + 1] - open_by_gap[size:]) + 2
        change[0] -= 1  # full sequences are not counted
        possible = open_by_gap[size:] > 0
        possible[-1] = not possible.any()
        gap = int(np.where(possible, change, np.iinfo(np.int64).max).argmin())
        before = gap + size
        if before == capacity:
            sequence[i] = len(full)
            full.append(False)
        else:
            sequence[i] = waiting[before].pop()
            open_by_gap[before] -= 1
        offset[i] = capacity - before
        if gap:
            waiting[gap].append(sequence[i])
            open_by_gap[gap] += 1
        else:
            full[sequence[i]] = True
    return sequence, offset, np.array(full, bool)[sequence]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each in a sequence.

    Needs the columns doc_id, piece and length (1 to ``capacity``); all columns are
    kept, so leave the ids themselves out. Within a sequence the offsets leave no gap.
    Repeated rows are placed one by one. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    prepare_workers(spark)
    result = T.StructType(pieces.schema.fields + [
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("full", T.BooleanType())])
    column, done, rest = pieces.columns.index("length"), [], keep(pieces, "pieces")

    for turn in range(ROUNDS):
        def pack(batches, turn=turn):
            batches = list(batches)
            if not batches:
                return
            share = pa.Table.from_batches(batches).combine_chunks()
            sequence, offset, full = place_lengths(share.column(column).to_numpy(), capacity)
            sequence += (turn << 56) + (TaskContext.get().partitionId() << 24)
            for name, values in (("sequence_id", sequence), ("offset", offset), ("full", full)):
                share = share.append_column(name, pa.array(values))
            yield from share.to_batches()

        tasks = max(1, -(-rest.count() // PIECES_PER_TASK))
        # A full order: a lost task that runs again places its pieces as before.
        shares = rest.repartition(tasks).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        placed = keep(shares.mapInArrow(pack, result), "packed")
        if tasks == 1 or turn == ROUNDS - 1:
            done.append(placed)
            break
        done.append(placed.where("full"))
        rest = placed.where("not full").select(pieces.columns)
    packed = done[0]
    for more in done[1:]:
        packed = packed.union(more)
    return packed.drop("full")


def assemble(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the packed sequences, ready for training.

    ``pieces`` comes from ``token_pieces``, ``packed`` from ``pack_pieces``; document ids must be unique.
    """
    placed = pieces.select("doc_id", "piece", "ids").join(
        packed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids")).select(
        "sequence_id", (F.octet_length("ids") / 4).cast("bigint").alias("length"), "ids")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
