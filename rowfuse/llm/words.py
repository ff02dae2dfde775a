"""Words of a text as hashes, in any script."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

SPACE, MARK, LETTER, ALONE = range(4)
# Scripts written without spaces: each of their characters is a word.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3021, 0x30FF),
            (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
            (0x1B000, 0x1B16F), (0x20000, 0x3FFFF))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Whether each code point parts words, is a mark, belongs to a word or is a word alone."""
    kinds = np.full(0x110000, MARK, dtype=np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isspace():
            kinds[code] = SPACE
        elif char.isalnum() or unicodedata.category(char)[0] == "M":
            kinds[code] = LETTER
    for first, last in UNSPACED:
        part = kinds[first:last + 1]
        part[part == LETTER] = ALONE
    return kinds


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, count: int) -> np.ndarray:
    return _power_table(base, 1 << max(16, count.bit_length()))[:count]


def word_hashes(text: str, marks: bool = False) -> np.ndarray:
    """A 64-bit hash for each word of the text, and for each punctuation mark if ``marks``."""
    raw = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = character_kinds()[raw]
    letter = kinds == LETTER
    single = (kinds == ALONE) | (kinds == MARK) if marks else kinds == ALONE
    starts = np.flatnonzero(single[1:] | letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(single[:-1] | letter[:-1] & ~letter[1:])
    # A polynomial hash by differences of prefix sums, shifted to the word's start.
    sums = np.cumsum(raw * _powers(_BASE, len(raw)), dtype=np.uint64)
    return mixed((sums[ends] - sums[starts - 1]) * _powers(_BASE_INVERSE, len(raw))[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all bits spread over all others, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
