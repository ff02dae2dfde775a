"""Score documents by how much better a target model predicts them than a background model.

Both are bigram models of one form over one vocabulary, the words and punctuation
marks of all documents, so vocabulary and phrases grow with the corpus. Each gives
every token a probability of its own, and a document's score is the mean difference
of its tokens' losses. Documents are dealt into parts of
bounded size. Each part sends its distinct words and word pairs, with their counts,
to the places where the counts of all parts are added up, and gets the sums back
for its own ones. A pair is sent once by each part, however common it is, and no
table of counts has to fit into one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import shuffle_partitions
from .tables import keep, prepare_workers, read_table
from .words import mixed, word_hashes

# Bytes of text in a part.
PART_BYTES = 8_000_000
# Weight of a word's own probability among those of the words seen after another, in occurrences.
WORD_WEIGHT = 100.0
# Stand for any word, in the count of all words, and for the end of a text. Words are even, pairs odd.
ANY, END = np.uint64(0), np.uint64(2)


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers as compressed bytes, those of equal rank together."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, count: int, kind: type) -> np.ndarray:
    raw = pa.decompress(packed, decompressed_size=8 * count, codec="zstd", asbytes=True)
    return np.frombuffer(np.frombuffer(raw, dtype=np.uint8).reshape(8, count).T.tobytes(), dtype=kind)


class Part:
    """The documents of one part and their grams: single words and pairs of words.

    ``word`` and ``pair`` hold, for each token, the place of its grams in ``grams``,
    which is sorted and starts with ``ANY``; ``before`` is the token before it. Each
    text with words ends with ``END``, which also stands before its first word.
    """

    def __init__(self, rows: pa.Table):
        wanted = rows.filter(rows["wanted"])["doc_id"].combine_chunks()
        docs = rows.filter(pc.invert(rows["wanted"]))
        self.ids = docs["doc_id"].combine_chunks()
        self.chosen = pc.is_in(self.ids, value_set=wanted).to_numpy(zero_copy_only=False).astype(np.int64)
        found = [word_hashes(t.as_py() or "", marks=True) for t in docs["text"]]
        found = [np.append(words & ~np.uint64(1), END) if len(words) else words for words in found]
        self.lengths = np.array([len(words) for words in found], dtype=np.int64)
        self.text = np.repeat(np.arange(len(found)), self.lengths)
        words = np.concatenate([*found, np.zeros(0, dtype=np.uint64)])
        self.before = np.arange(len(words)) - 1
        self.before[np.flatnonzero(np.diff(self.text, prepend=-1))] += self.lengths[self.lengths > 0]
        pairs = mixed(words[self.before] * np.uint64(0x9E3779B97F4A7C15) + words) | np.uint64(1)
        self.grams, place = np.unique(np.concatenate([[ANY], words, pairs]), return_inverse=True)
        self.word, self.pair = place[1:len(words) + 1], place[len(words) + 1:]

    def counts(self, chosen_only: bool) -> np.ndarray:
        """How often each gram occurs in the documents, or in the chosen ones."""
        tokens = self.chosen[self.text] > 0 if chosen_only else slice(None)
        word = self.word[tokens]
        count = np.bincount(np.concatenate([word, self.pair[tokens]]), minlength=len(self.grams))
        count[0] = len(word)
        return count

    def own_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each token's word and pair occur in its own text."""
        keys = np.concatenate([self.word, self.pair]) + np.tile(self.text * len(self.grams), 2)
        _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        return count[place[:len(self.word)]], count[place[len(self.word):]]

    def scores(self, target: np.ndarray, background: np.ndarray, vocabulary: int) -> np.ndarray:
        """Mean difference of both models' losses in each text, by the counts of all other texts.

        Background counts are scaled to the target's size. So neither model is the sharper
        one for having seen more text.
        """
        own_word, own_pair = self.own_counts()
        chosen, length = self.chosen[self.text], self.lengths[self.text]
        total = target[0] - length * chosen
        losses = []
        for counts, own, scale in ((background, 1, total / np.maximum(background[0] - length, 1)), (target, chosen, 1)):
            word, pair = (counts[self.word] - own_word * own) * scale, (counts[self.pair] - own_pair * own) * scale
            losses.append(-np.log(token_probability(word, total, pair, word[self.before], vocabulary)))
        return np.bincount(self.text, losses[0] - losses[1], len(self.lengths)) / np.maximum(self.lengths, 1)


def token_probability(word, total, pair, before, vocabulary):
    """A model's probability of a word after another; over the whole vocabulary it adds up to one.

    ``word`` is how often the word occurs among ``total`` ones, ``pair`` how often it
    follows the other, and ``before`` how often that one occurs.
    """
    return (pair + WORD_WEIGHT * (word + 1) / (total + vocabulary)) / (before + WORD_WEIGHT)


def send_counts(rows: pa.Table, places: int) -> pa.Table:
    """The counts of a part's grams, cut by the place that adds them up."""
    part = Part(rows)
    cuts = np.searchsorted(part.grams >> np.uint64(32), [(i << 32) // places for i in range(places + 1)])
    target, background = part.counts(True), part.counts(False)
    sent = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pa.table({
        "place": pa.array([i for i, _ in sent], pa.int32()),
        "part": pa.array([rows["part"][0].as_py()] * len(sent), pa.int32()),
        "size": pa.array([s.stop - s.start for _, s in sent], pa.int32()),
        "grams": pa.array([pack(part.grams[s]) for _, s in sent], pa.binary()),
        "target": pa.array([pack(target[s]) for _, s in sent], pa.binary()),
        "background": pa.array([pack(background[s]) for _, s in sent], pa.binary())})


def add_counts(rows: pa.Table) -> pa.Table:
    """For each part, the sums over all parts for the grams that it has sent."""
    sizes = rows["size"].to_pylist()

    def column(name, kind):
        return np.concatenate([unpack(x.as_py(), n, kind) for x, n in zip(rows[name], sizes)])

    grams, gram = np.unique(column("grams", np.uint64), return_inverse=True)
    words = int((grams[grams != ANY] & np.uint64(1) == 0).sum())
    sums = {}
    for name in ("target", "background"):
        total = np.zeros(gram.max() + 1, dtype=np.int64)
        np.add.at(total, gram, column(name, np.int64))
        sums[name] = pa.array([pack(x) for x in np.split(total[gram], np.cumsum(sizes)[:-1])], pa.binary())
    return pa.table({"part": rows["part"], "place": rows["place"], "size": rows["size"],
                     "words": pa.array([words] * len(rows), pa.int64()), **sums})


def score_part(rows: pa.Table, sums: pa.Table, vocabulary: int) -> pa.Table:
    """``(doc_id, n_tokens, score)`` of a part's documents."""
    part, sums = Part(rows), sums.sort_by("place")
    target, background = (
        np.concatenate([unpack(x.as_py(), n.as_py(), np.int64) for x, n in zip(sums[name], sums["size"])])
        for name in ("target", "background"))
    return pa.table({"doc_id": part.ids, "n_tokens": pa.array(part.lengths),
                     "score": pa.array(part.scores(target, background, vocabulary), mask=part.lengths == 0)})


def score_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mean loss per token under the background model less that under the target model, for every document.

    ``target`` holds the ids of the documents that are like what is wanted; all
    documents make up the background. A document's own words are left out of both
    models when it is scored, so that target documents have no advantage. Returns
    ``(doc_id, n_tokens, score)``, one row per input row: tokens are words,
    punctuation marks and the end of the text, case doesn't count, and a positive
    score means that the target model predicts the text better. Texts without words
    or marks, null ones included, have no tokens and a null score. Null and repeated
    ids in ``target`` change nothing.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    id_type = rows.schema["doc_id"].dataType
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(shuffle_partitions(spark), -(-size // PART_BYTES))
    wanted = target.select(F.col(id_col).cast(id_type).alias("doc_id"), F.lit(None).cast("string").alias("text"))
    # Rows without an id are dealt by their text.
    part = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(parts)).cast("int")
    dealt = rows.withColumn("wanted", F.lit(False)).union(
        wanted.where("doc_id is not null").withColumn("wanted", F.lit(True))).withColumn("part", part)

    places = parts // 2 + 1
    counts = "target binary, background binary"
    sent = dealt.groupBy("part").applyInArrow(
        lambda rows: send_counts(rows, places), f"place int, part int, size int, grams binary, {counts}")
    sums = keep(sent.groupBy("place").applyInArrow(
        add_counts, f"part int, place int, size int, words bigint, {counts}"), "gram-counts")
    by_place = sums.groupBy("place").agg(F.first("words").alias("words"))
    vocabulary = by_place.agg(F.sum("words")).first()[0] or 0
    return dealt.groupBy("part").cogroup(sums.groupBy("part")).applyInArrow(
        lambda rows, sums: score_part(rows, sums, vocabulary), f"doc_id {id_type.simpleString()}, n_tokens bigint, score double")


def document_domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more like the documents labelled good than like all documents each one is."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return score_documents(read_table(spark, tables_dir, "documents"), good)
