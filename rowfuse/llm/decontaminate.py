"""Find passages of a benchmark inside documents, small edits included.

Texts are compared as word sequences. The CGK random walk turns a window of
words into a longer sequence in which a small edit distance becomes a small
Hamming distance: at each step the current word is written out, and a random
function of step and word decides whether to move on. Keys made of a few sampled
steps are then equal for similar windows with fair probability, and several
independent keys find nearly all of them. Every hit is verified by its exact
edit distance to the benchmark item. Items too short for a window are looked up whole
at every word.

Benchmark items are few: their keys are handed to all tasks in blocks of
bounded size, and the documents are scanned in place, without a shuffle.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .tables import keep, prepare_workers, read_table
from .words import word_hashes as long_hashes

# Documents have a window at every STRIDE-th word; items have one at every word.
STRIDE = 4
# Window sizes in words. An item uses the largest that fits it at any STRIDE offset. Few windows
# fit if it has less than the given number of words more; it then uses the next smaller size too.
WINDOWS = {5: 0, 10: 4, 20: 5, 40: 14}
SHORTEST_ITEM = min(WINDOWS) + STRIDE - 1
# Independent keys per window and sampled steps per key.
KEYS, STEPS_PER_KEY = 10, 4
ITEMS_PER_BLOCK = 5_000
WINDOWS_AT_ONCE = 16_384
FILTER_BITS = 20

_random = np.random.default_rng(20_240_601)
# The walk of a window of n words is followed for 3 n / 2 steps, when it is near the window's end.
WALK_STEPS = max(WINDOWS) * 3 // 2
_MOVES = _random.integers(0, 1 << 32, WALK_STEPS, dtype=np.uint32) | np.uint32(1)
_SAMPLES = {n: np.sort(np.array([_random.choice(n * 3 // 2, STEPS_PER_KEY, replace=False) for _ in range(KEYS)]))
            for n in WINDOWS}
_FACTORS = _random.integers(0, 1 << 63, (KEYS, STEPS_PER_KEY), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 32-bit hash, never zero, for each word of a lower-case UTF-8 text."""
    whole = long_hashes(text.decode("utf-8", "surrogatepass"))
    return (whole >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on, as far as there are so many."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = (out + words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def window_keys(words: np.ndarray, starts: np.ndarray, sizes: tuple[int, ...] = tuple(WINDOWS)) -> dict[int, np.ndarray]:
    """Keys of the windows at ``starts``, shape (KEYS, windows), for each window size.

    ``words`` must go on for ``max(sizes)`` words after the last start.
    """
    at = starts.astype(np.int64)
    steps = max(sizes) * 3 // 2
    written = np.empty((steps, len(at)), dtype=np.uint32)
    moved = np.empty((steps, len(at)), dtype=np.int64)
    for step in range(steps):
        np.take(words, at, out=written[step])
        moved[step] = at
        at = at + (written[step] * _MOVES[step] >> np.uint32(31))
    moved -= starts
    keys = {}
    for size in sizes:
        keys[size] = np.zeros((KEYS, len(starts)), dtype=np.uint64)
        for key, (samples, factors) in enumerate(zip(_SAMPLES[size], _FACTORS)):
            for step, factor in zip(samples, factors):
                # Past the window's end nothing is written.
                keys[size][key] += np.where(moved[step] < size, written[step], 0).astype(np.uint64) * factor
    return keys


def pattern_distance(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Least number of word edits that turn ``item`` into a part of ``words``, and that part's end."""
    ramp = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, i)
        new[1:] = np.minimum(new[1:], row[:-1] + (words != word))
        new[0] = i
        # Skipping words of the text costs one each: a running minimum along the row.
        row = np.minimum.accumulate(new - ramp) + ramp
    end = int(row.argmin())
    return int(row[end]), end


def _word_bits(words: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (words >> np.uint32(26)).astype(np.uint64)


class ItemIndex:
    """Keys of a block of benchmark items, and the search for them in a text."""

    def __init__(self, ids: list, texts: list[str], max_edits: float):
        self.ids, self.max_edits = ids, max_edits
        self.words = [word_hashes(t.lower().encode("utf-8", "surrogatepass")) for t in texts]
        self.distinct = [frozenset(w.tolist()) for w in self.words]
        parts: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {n: [] for n in WINDOWS}
        for i, words in enumerate(self.words):
            fitting = [n for n in WINDOWS if n + STRIDE - 1 <= len(words)]
            tight = fitting and len(words) - fitting[-1] < WINDOWS[fitting[-1]]
            for size in fitting[-2:] if tight else fitting[-1:]:
                starts = np.arange(len(words) - size + 1)
                padded = np.concatenate([words, np.zeros(size, dtype=np.uint32)])
                keys = window_keys(padded, starts, (size,))[size]
                parts[size].append((keys, np.full(len(starts), i), starts))
        # Items too short for a window, by their number of words.
        self.short: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in range(1, SHORTEST_ITEM):
            item = np.array([i for i, words in enumerate(self.words) if len(words) == size], dtype=np.int64)
            if len(item):
                known = np.concatenate([sequence_hashes(self.words[i], size) for i in item])
                order = np.argsort(known)
                present = np.zeros(1 << FILTER_BITS, dtype=bool)
                present[known >> np.uint64(64 - FILTER_BITS)] = True
                self.short[size] = known[order], item[order], present
        self.tables = {}
        for size, found in parts.items():
            if found:
                keys = np.concatenate([k for k, _, _ in found], axis=1)
                item = np.concatenate([i for _, i, _ in found])
                start = np.concatenate([s for _, _, s in found])
                order = np.argsort(keys, axis=1)
                present = np.zeros((KEYS, 1 << FILTER_BITS), dtype=bool)
                for key in range(KEYS):
                    present[key, keys[key] >> np.uint64(64 - FILTER_BITS)] = True
                self.tables[size] = (np.take_along_axis(keys, order, axis=1), item[order], start[order], present)

    def _hits(self, words: np.ndarray, starts: np.ndarray):
        """``(item, place)`` for each equal key: the place in ``words`` where the item would start."""
        for size, keys in window_keys(words, starts, tuple(self.tables)).items():
            known, item, offset, present = self.tables[size]
            for key in range(KEYS):
                maybe = np.flatnonzero(present[key][keys[key] >> np.uint64(64 - FILTER_BITS)])
                if len(maybe):
                    wanted = keys[key][maybe]
                    first = np.searchsorted(known[key], wanted, "left")
                    count = np.searchsorted(known[key], wanted, "right") - first
                    row = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                    yield item[key][row], np.repeat(starts[maybe], count) - offset[key][row]

    def _short_hits(self, words: np.ndarray):
        """``(item, place)`` for each copy of a short item."""
        for size, (known, item, present) in self.short.items():
            hashes = sequence_hashes(words, size)
            maybe = np.flatnonzero(present[hashes >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(known, hashes[maybe], "left")
            count = np.searchsorted(known, hashes[maybe], "right") - first
            row = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            yield item[row], np.repeat(maybe, count)

    def _plausible(self, words: np.ndarray, item: np.ndarray, place: np.ndarray) -> np.ndarray:
        """False where too many of the item's words can't be near the place.

        Words are told apart by one of 64 bits, so a bit that is missing there is a missing word.
        """
        size = np.array([len(w) for w in self.words])[item]
        allowed = (self.max_edits * size).astype(np.int64)
        low, high = np.maximum(place - allowed, 0), np.minimum(place + size + allowed, len(words))
        masks = np.array([np.bitwise_or.reduce(_word_bits(w)) if len(w) else 0 for w in self.words], dtype=np.uint64)[item]
        fits, width, near = np.zeros(len(item), dtype=bool), 1, _word_bits(words)
        # ``near`` has the bits of the ``width`` words from each word on.
        while width <= (high - low).max(initial=0):
            now = np.flatnonzero((high - low >= width) & (high - low < 2 * width))
            found = near[low[now]] | near[high[now] - width]
            fits[now] = np.bitwise_count(masks[now] & ~found) <= allowed[now]
            near, width = near[:-width] | near[width:], 2 * width
        return fits

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """``(text, item, edits)`` for each item found in each text, with its fewest edits."""
        if not self.tables and not self.short:
            return []
        split = [word_hashes(t) for t in texts]
        ends = np.cumsum([len(w) for w in split], dtype=np.int64)
        words = np.concatenate([*split, np.zeros(max(WINDOWS) * 2, dtype=np.uint32)])
        starts = np.concatenate([np.arange(end - len(w), end, STRIDE) for w, end in zip(split, ends)])
        hits = [h for i in range(0, len(starts) if self.tables else 0, WINDOWS_AT_ONCE)
                for h in self._hits(words, starts[i:i + WINDOWS_AT_ONCE])]
        hits.extend(self._short_hits(words))
        if not hits:
            return []
        item, place = (np.concatenate(x) for x in zip(*hits))
        candidates = np.unique(np.stack([item, place], axis=1), axis=0)
        best: dict[tuple[int, int], int] = {}
        for i, at in candidates[self._plausible(words, *candidates.T)].tolist():
            wanted = self.words[i]
            allowed = int(self.max_edits * len(wanted))
            text = int(np.searchsorted(ends, at + len(wanted) // 2, "right"))
            if text == len(split) or best.get((text, i)) == 0:
                continue
            low, high = int(ends[text]) - len(split[text]), int(ends[text])
            if np.array_equal(words[max(low, at):min(high, at + len(wanted))], wanted):
                best[text, i] = 0
                continue
            near = words[max(low, at - allowed):min(high, at + len(wanted) + allowed)]
            # Each word that is missing altogether takes an edit of its own.
            if len(self.distinct[i].difference(near.tolist())) <= allowed:
                edits = pattern_distance(wanted, near)[0]
                if edits <= min(allowed, best.get((text, i), allowed)):
                    best[text, i] = edits
        return [(text, i, edits) for (text, i), edits in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.1) -> DataFrame:
    """Benchmark items that occur in documents within a share of edited words.

    Returns ``(doc_id, item_id, edits, item_words)``: one row for each document
    and item that occurs in it with at most ``max_edits`` of its words inserted,
    deleted or replaced. Case, punctuation and white space don't count. In scripts
    written without spaces each character is a word.

    Null and empty documents hold nothing, and items without words are in none.
    Items of fewer than ``SHORTEST_ITEM`` words are found by exact copies. Repeated rows of either table give repeated or merged findings:
    one row per document row and item row. The search is made once for each
    block of ``ITEMS_PER_BLOCK`` items.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("item_id"),
                             F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("text"))
    id_type, item_type = (t.schema[0].dataType.simpleString() for t in (rows, items))
    schema = f"doc_id {id_type}, item_id {item_type}, edits int, item_words int"
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    if blocks > 1:
        items = keep(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "items")

    def scan(block: int) -> DataFrame:
        chosen = (items.where(F.col("block") == block) if blocks > 1 else items).select("item_id", "text").collect()
        index = spark.sparkContext.broadcast(
            ItemIndex([r[0] for r in chosen], [r[1] for r in chosen], max_edits))

        def run(batches):
            for batch in batches:
                known = index.value
                found = known.search([(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column(1)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([t for t, _, _ in found], pa.int64())),
                    pa.array([known.ids[i] for _, i, _ in found], item_arrow),
                    pa.array([e for _, _, e in found], pa.int32()),
                    pa.array([len(known.words[i]) for _, i, _ in found], pa.int32())],
                    names=["doc_id", "item_id", "edits", "item_words"])

        return rows.mapInArrow(run, schema)

    item_arrow = to_arrow_type(items.schema["item_id"].dataType)
    return reduce(DataFrame.union, map(scan, range(blocks)))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
