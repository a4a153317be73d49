"""Token ids of many texts at once, equal to what the tokenizers library gives for a whole text.

The library splits a text into pieces and tokenizes each piece on its own, so a piece that
occurs again has the same ids again. numpy finds the pieces of a block of texts, the
library's model tokenizes the pieces not seen before, and the rest are copied. Texts that hold
one of the tokenizer's special strings go through the library whole.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from eventflow.llm.words import mix, span_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Endings that both tokenizers split off after an apostrophe.
SHORT_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
MAX_REMEMBERED = 600_000


@cache
def _code_points() -> tuple[np.ndarray, np.ndarray]:
    """Class and hash value of every code point."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, every):
            first, last = ord(match[0][0]), ord(match[0][-1])
            kinds[first : last + 1] = kind
    kinds[0xD800:0xE000] = OTHER
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64)) | np.uint64(1)


class Pieces(NamedTuple):
    """Pieces of joined texts: code point spans, and the first piece of each text (and one past the last)."""

    joined: str
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _endings(codes: np.ndarray, starts: np.ndarray, last: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Piece starts that hold an apostrophe and one of the short endings, with the whole length."""
    quotes = np.flatnonzero(starts & (codes == ord("'")))
    found = []
    for ending in SHORT_ENDINGS:
        at = quotes[quotes + len(ending) < len(codes)]
        for k, letter in enumerate(ending, start=1):
            at = at[(codes[at + k] == ord(letter)) & ~last[at + k - 1]]
        found.append((at, len(ending) + 1))
    return found


def split_pieces(texts: list[str], keep_spaces: bool) -> Pieces:
    """Split texts as byte-level BPE does (keep_spaces: white space belongs to pieces) or as word BPE does."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    at = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    if not len(codes):
        return Pieces(joined, codes, at[:0], at[:0], np.zeros(len(at), dtype=np.int64))
    kinds = _code_points()[0][codes]
    first = np.zeros(len(codes) + 1, dtype=bool)
    first[at] = True
    starts = first[:-1].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    if keep_spaces:
        # The last white space before a word stands alone, or joins the word if it is a plain space.
        before = np.flatnonzero(starts & ~first[:-1] & (kinds != SPACE))
        before = before[kinds[before - 1] == SPACE]
        starts[before - 1] = True
        starts[before] = codes[before - 1] != ord(" ")
    else:
        starts |= kinds == NUMBER
    for found, length in _endings(codes, starts, first[1:]):
        for k in range(1, length):
            starts[found + k] = False
        after = found[found + length < len(codes)] + length
        starts[after] = True
    begins = np.flatnonzero(starts)
    ends = np.append(begins[1:], len(codes))
    if not keep_spaces:
        word = kinds[begins] != SPACE
        begins, ends = begins[word], ends[word]
    return Pieces(joined, codes, begins, ends, np.searchsorted(begins, at))


@cache
def byte_characters() -> dict[int, str]:
    """The printable character by which byte-level BPE writes each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(rest)}


class TextTokenizer:
    """Encodes blocks of texts with the tokenizer file at path (byte-level BPE, or word BPE in lower case)."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.specials = [token["content"] for token in settings["added_tokens"]]
        self.lower = settings["normalizer"] is not None
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in settings["model"]["merges"]]
        self.model = self.library.model
        self.known: dict[int, bytes] = {}

    def normalise(self, text: str) -> str:
        if not self.lower:
            return text
        if text.isascii():
            return text.lower()
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def piece_ids(self, piece: bytes) -> bytes:
        """Ids of one piece as little-endian 32-bit numbers."""
        symbols = piece.decode("latin-1").translate(byte_characters())
        return np.array([token.id for token in self.model.tokenize(symbols)], dtype=np.uint32).tobytes()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and offsets: text i has ids[offsets[i]:offsets[i + 1]]."""
        special = [i for i, text in enumerate(texts) if any(s in text for s in self.specials)]
        plain = [self.normalise(text) for text in texts]
        for i in special:
            plain[i] = ""
        ids, offsets = self._encode_plain(split_pieces(plain, keep_spaces=not self.lower))
        if not special:
            return ids, offsets
        parts = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        for i in special:
            parts[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, dtype=np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)

    def _encode_plain(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        if not len(pieces.starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(pieces.offsets), dtype=np.int64)
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        values = _code_points()[1][pieces.codes]
        which, distinct = pd.factorize(span_hashes(values, pieces.starts, pieces.ends))
        where = np.zeros(len(distinct), dtype=np.int64)
        where[which] = np.arange(len(which))
        keys = distinct.tolist()
        found = [self.known.get(key) for key in keys]
        for i in [i for i, ids in enumerate(found) if ids is None]:
            k = where[i]
            found[i] = self.known[keys[i]] = self.piece_ids(
                pieces.joined[pieces.starts[k] : pieces.ends[k]].encode()
            )
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        firsts = np.cumsum(lengths) - lengths
        ids = np.frombuffer(b"".join(found), dtype=np.uint32)
        counts = lengths[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids[np.repeat(firsts[which] - ends[:-1], counts) + np.arange(ends[-1])], ends[pieces.offsets]


@cache
def tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of this Python process for a file; tasks in the same process share what it remembers."""
    return TextTokenizer(path)


def text_list(texts: pa.Array) -> list[str]:
    """Texts as strings, null as the empty text."""
    return [text or "" for text in texts.to_pylist()]
