"""Words of many texts at once: numpy finds, hashes and windows them over whole Arrow batches.

A text is handled whole. Working memory is about 40 bytes for each byte of a block, and a
block holds either about a megabyte of texts or one text that is longer than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_500_000

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS: dict[int, np.ndarray] = {}


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A table of 256 flags: true for the bytes that belong to words."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(pattern_bytes, dtype=np.uint8)] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = byte_class(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D))
#: ASCII letters and digits, and every character beyond ASCII.
LETTERS_AND_DIGITS = byte_class(bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum()))


class Words(NamedTuple):
    """Words of a block of texts: text i has hashes[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; kept for the next call."""
    have = _POWERS.get(base, np.ones(1, dtype=np.uint64))
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
        _POWERS[base] = have
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hash of values[start:end] for each span: equal content gives equal hashes wherever it stands."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    inverse = powers(pow(base, -1, 2**64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into (first row, slice) of at most so many bytes, or one longer text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a large_string array without nulls, and where each text starts (and the last ends)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(offsets), dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A value for each byte, where words (longest runs of word_bytes) start and end, and each text's first word.

    lower folds A-Z into a-z. The last offset is the number of words.
    """
    data, at = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, dtype=np.int64)
    inside = word_bytes[data]
    fresh = np.ones(len(data) + 1, dtype=bool)
    fresh[1:] = ~inside
    fresh[at] = True  # a word never runs on into the next text
    starts = np.flatnonzero(inside & fresh[:-1])
    after = fresh[1:].copy()
    after[:-1] |= ~inside[1:]
    ends = np.flatnonzero(inside & after) + 1
    values = _BYTE_VALUES
    if lower:
        values = values.copy()
        values[65:91] = values[97:123]
    return values[data], starts, ends, np.searchsorted(starts, at)


def hash_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Hash each word of each text."""
    values, starts, ends, offsets = word_spans(texts, word_bytes, lower)
    return Words(span_hashes(values, starts, ends), offsets)


def window_starts(offsets: np.ndarray, size: int, short_whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all windows of so many words, and offsets of each text's windows.

    A text of fewer words, but not none, is one window if short_whole, else it has none.
    """
    words = np.diff(offsets)
    counts = np.maximum(words - size + 1, (words > 0) & short_whole)
    first = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(first[-1]) + np.repeat(offsets[:-1] - first[:-1], counts)
    return starts, np.minimum(starts + size, np.repeat(offsets[1:], counts)), first
