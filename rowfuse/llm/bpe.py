"""Byte-pair encoding as a deterministic automaton.

The automaton reads tokens and accepts exactly the sequences that BPE makes. It
starts with one arc for each single-byte token, all allowed everywhere. Then each
merge, in order, puts in a gadget: after the left token the right one is no longer
allowed; wherever the left one was allowed so is the merged one; and after the
merged one the same is allowed as after the right one. As the state after a token
depends on that token alone, the transition table holds pairs of tokens.

Every string has exactly one accepted sequence, so a word is encoded in one pass
over its bytes: a second table gives the tokens that end at each byte, and the
one with an arc from what precedes it is taken. Decoding writes out the labels
of the arcs.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import prepare_workers, read_table

WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# Bounds of what a worker keeps in its tables.
KNOWN_RUNS, KNOWN_ARCS = 250_000, 600_000
# Longer runs, such as encoded files, hardly come twice and are not kept.
LONGEST_KNOWN_RUN = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    symbols = {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(rest)}
    return [symbols[b] for b in range(256)]


def split_ending(label: str) -> list[str]:
    """A token's single-byte labels; the last one keeps the mark of a word's end."""
    if label.endswith(WORD_END) and label != WORD_END:
        label = label.removesuffix(WORD_END)
        return [*label[:-1], label[-1] + WORD_END]
    return list(label)


class MergeAutomaton:
    """The automaton of a list of merges; arcs are worked out when first needed."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        # For each token: the merge that makes it (-1: none), and its parts.
        self.made: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.gadgets: dict[tuple[int, int], int] = {}
        for gadget, (a, b) in enumerate(merges):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if whole in self.made:
                raise ValueError(f"merge {gadget} makes a token that an earlier merge made or used")
            for part in (left, right):
                self.made.setdefault(part, -1)
            self.made[whole] = gadget
            self.parts[whole] = left, right
            self.gadgets[left, right] = gadget
        self.arcs: dict[tuple[int, int], bool] = {}
        self._index_endings(vocabulary)

    def _allowed(self, token: int, after: int) -> bool:
        """Whether ``token`` may follow ``after`` once all gadgets are in."""
        before, made = len(self.gadgets), self.made
        while self.gadgets.get((after, token), before) >= before:
            one, other = made.get(after, -1), made.get(token, -1)
            if one < 0 and other < 0:
                return True
            if one > other:
                # The state after a merged token began as the one after its right part.
                after, before = self.parts[after][1], one
            else:
                # A merged token came in wherever its left part was allowed.
                token, before = self.parts[token][0], other + 1
        return False

    def _index_endings(self, vocabulary: dict[str, int]) -> None:
        """A trie over all tokens with links from each node to the longest proper suffix."""
        self.next: list[dict[str, int]] = [{}]
        token_at: dict[int, tuple[int, int]] = {}
        for label, token in vocabulary.items():
            node, symbols = 0, split_ending(label)
            for symbol in symbols:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                node = self.next[node][symbol]
            token_at[node] = token, len(symbols)
        self.suffix = [0] * len(self.next)
        # The tokens that end at a node, the longest first, with their lengths.
        self.endings: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        nodes = [0]
        for node in nodes:
            for symbol, child in self.next[node].items():
                if node:
                    self.suffix[child] = self.step(self.suffix[node], symbol)
                own = (token_at[child],) if child in token_at else ()
                self.endings[child] = own + self.endings[self.suffix[child]]
                nodes.append(child)

    def step(self, node: int, symbol: str) -> int:
        while node and symbol not in self.next[node]:
            node = self.suffix[node]
        return self.next[node].get(symbol, 0)

    def encode(self, symbols: list[str]) -> tuple[int, ...]:
        """Token ids of one word, given as its single-byte labels."""
        if len(self.arcs) > KNOWN_ARCS:
            self.arcs.clear()
        arcs, node, last = self.arcs, 0, [(-1, 0)]
        for place, symbol in enumerate(symbols, 1):
            table = self.next[node]
            if symbol not in table:
                table[symbol] = self.step(node, symbol)
            node = table[symbol]
            for ending in self.endings[node]:
                token, length = ending
                arc = last[place - length][0], token
                if arc not in arcs:
                    arcs[arc] = arc[0] < 0 or self._allowed(token, arc[0])
                if arcs[arc]:
                    last.append(ending)
                    break
        out, place = [], len(symbols)
        while place:
            token, length = last[place]
            out.append(token)
            place -= length
        return tuple(reversed(out))


class WordTokenizer:
    """Encoder and decoder for a word-level BPE vocabulary in ``tokenizers`` JSON format.

    Texts are put in NFC and lower case and cut into words by the file's pattern;
    white space is dropped. The file's special tokens are recognised in a text as it is.
    """

    def __init__(self, description: str):
        file = json.loads(description)
        model = file["model"]
        vocabulary = dict(model["vocab"])
        steps = [n["type"] for n in file["normalizer"]["normalizers"]]
        split = file["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or file["decoder"] \
                or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("not a word-level BPE file of the supported kind")
        self.specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.labels = {i: token for token, i in (vocabulary | self.specials).items()}
        self.automaton = MergeAutomaton(
            vocabulary, [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        self.inner = byte_symbols()
        self.last = [s + WORD_END for s in self.inner]
        self.find_words = regex.compile(split["pattern"]["Regex"]).findall
        self.cut_specials = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")").split
        self.known = _Known(self._encode_run)

    def _encode_run(self, run: str) -> tuple[int, ...]:
        """Ids of a run of characters without white space: one word or several."""
        words = self.find_words(run)
        if words == [run]:
            return self._encode_word(run)
        return tuple(chain.from_iterable(map(self.known.__getitem__, words)))

    def _encode_word(self, word: str) -> tuple[int, ...]:
        *inner, last = word.encode("utf-8", "surrogatepass")
        return self.automaton.encode([*map(self.inner.__getitem__, inner), self.last[last]])

    def _plain(self, text: str) -> list[int]:
        if not text.isascii():
            # Lower case by single characters: the final form of sigma is not used.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        # No word holds white space. Python also parts texts at four control characters that are none.
        text = text.lower()
        runs = self.find_words(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return list(chain.from_iterable(map(self.known.__getitem__, runs)))

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        pieces = self.cut_specials(text)
        return self._plain(text) if len(pieces) == 1 else [
            i for p in pieces for i in ([self.specials[p]] if p in self.specials else self._plain(p))]

    def decode(self, ids: list[int]) -> str:
        """The tokens' labels, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


class _Known(dict):
    """Encodings by run of characters, worked out when first asked for.

    At ``KNOWN_RUNS`` entries they become the old ones, from which those still
    in use come back; frequent words are so never worked out twice.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.old: dict[str, tuple[int, ...]] = {}

    def __missing__(self, run: str) -> tuple[int, ...]:
        if len(run) > LONGEST_KNOWN_RUN:
            return self.encode(run)
        if len(self) >= KNOWN_RUNS:
            self.old = dict(self)
            self.clear()
        ids = self.old.get(run) or self.encode(run)
        self[run] = ids
        return ids


@lru_cache(maxsize=2)
def load_tokenizer(description: str) -> WordTokenizer:
    """One tokenizer per worker process, kept from task to task."""
    return WordTokenizer(description)


def read_vocabulary(spark: SparkSession, folder: str | None = None, name: str = WORD_VOCABULARY):
    """The vocabulary file's text, broadcast; the folder may default to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     vocabulary_dir: str | None = None) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each whole text; none for null and empty texts."""
    prepare_workers(docs.sparkSession)
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_dir)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        tokenizer = load_tokenizer(vocabulary.value)
        for batch in batches:
            ids = pa.array([tokenizer.encode(t.as_py()) for t in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of each row's ``ids``, empty for null."""
    prepare_workers(encoded.sparkSession)
    vocabulary = read_vocabulary(encoded.sparkSession, vocabulary_dir)

    @F.pandas_udf("string")
    def decode(ids):
        tokenizer = load_tokenizer(vocabulary.value)
        return ids.map(lambda i: "" if i is None else tokenizer.decode(i))

    return encoded.withColumn("decoded", decode("ids"))


def token_digests(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Token count of each text, and digests of its ids and of what they decode to."""
    prepare_workers(docs.sparkSession)
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_dir)

    def run(batches):
        tokenizer = load_tokenizer(vocabulary.value)
        decimal = {i: str(i) for i in tokenizer.labels}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = tokenizer.encode(text.as_py())
                rows.append((len(ids), sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             sha256(tokenizer.decode(ids).encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in zip(*rows))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document."""
    return token_digests(read_table(spark, tables_dir, "documents"))
