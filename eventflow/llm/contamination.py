"""Benchmark passages in training documents, found by a suffix automaton of all test items.

The automaton reads a document's words one after the other and always knows the longest run of
words, ending here, that also stands in some test item. The automaton goes to every task. Its size is bounded:
the items of a large benchmark are dealt to several automata, which read the corpus one after the
other and add to the same marks. Words that no item has lead to an automaton's start, so only runs of
known words, found by numpy, are read word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.columns import free_name, with_columns
from eventflow.llm.interim import written
from eventflow.llm.words import LETTERS_AND_DIGITS, blocks, hash_words, text_bytes

#: Bytes of items in one automaton, which takes about a hundred times as much memory, unless one item is longer.
ITEM_BYTES = 1_000_000


class SuffixAutomaton:
    """All runs of words of all items. A state stands for runs that end at the same places.

    longest[state] is its longest run, link[state] the state of the longest shorter ending that
    other places have too, and items[state] the items in which its runs stand.
    """

    def __init__(self, items: list[list[int]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        ends: list[set[int]] = [set()]
        for item, words in enumerate(items):
            last = 0
            for word in words:
                last = self._extend(last, word, ends)
                ends[last].add(item)
        order = sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True)
        for state in order:
            if self.longest[self.link[state]] >= 1:
                ends[self.link[state]] |= ends[state]
        # Whole items shorter than a window count where they end: a state knows those that end its runs.
        self.short: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        whole: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(items):
            if 0 < len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                whole.setdefault(state, []).append((len(words), item))
        for state in reversed(order):
            self.short[state] = (*self.short[self.link[state]], *whole.get(state, ()))
        self.items = [frozenset(x) if n >= window else frozenset() for x, n in zip(ends, self.longest, strict=True)]
        self.least = min([window, *(len(words) for words in items if words)], default=window)

    def _extend(self, last: int, word: int, ends: list[set[int]]) -> int:
        """Add a word after the runs of state last; the state in which they end then."""
        there = self.next[last].get(word)
        if there is not None and self.longest[there] == self.longest[last] + 1:
            return there
        if there is not None:
            return self._split(last, word, there, ends)
        new = self._add({}, self.longest[last] + 1, 0, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            there = self.next[last][word]
            exact = self.longest[there] == self.longest[last] + 1
            self.link[new] = there if exact else self._split(last, word, there, ends)
        return new

    def _add(self, after: dict[int, int], longest: int, link: int, ends: list[set[int]]) -> int:
        self.next.append(after)
        self.longest.append(longest)
        self.link.append(link)
        ends.append(set())
        return len(self.next) - 1

    def _split(self, last: int, word: int, there: int, ends: list[set[int]]) -> int:
        """Give the runs that come from last a state of their own."""
        own = self._add(dict(self.next[there]), self.longest[last] + 1, self.link[there], ends)
        self.link[there] = own
        while last >= 0 and self.next[last].get(word) == there:
            self.next[last][word] = own
            last = self.link[last]
        return own

    def read(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words (first, one past the last) that windows or whole short items cover, and the items."""
        state = length = 0
        spans, found = [], set()
        for at, word in enumerate(words, start=1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            if length >= self.window:
                spans.append((at - length, at))
                of = state
                while self.longest[self.link[of]] >= self.window:
                    of = self.link[of]
                found |= self.items[of]
            for size, item in self.short[state]:
                if size <= length:
                    spans.append((at - size, at))
                    found.add(item)
        return spans, found


def _item_words(items: DataFrame) -> tuple[list, list[list[int]]]:
    """Item ids and hashed words."""
    rows = items.collect()
    hashes, offsets = hash_words(pa.array([row[1] for row in rows], pa.large_string()), LETTERS_AND_DIGITS, lower=True)
    return [row[0] for row in rows], [hashes[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _long_runs(known: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of at least so many known words; runs end with their text."""
    edge = np.zeros(len(known) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(known & (edge[:-1] | ~np.append(False, known[:-1])))
    ends = np.flatnonzero(known & (edge[1:] | ~np.append(known[1:], False))) + 1
    long = ends - starts >= least
    return starts[long], ends[long]


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the words of each document that lie in a passage of window words of any test item.

    Both sides fold A-Z and keep letters, digits and all characters beyond ASCII as words. An item of
    fewer words counts as a whole. Returns docs' columns and n_words, n_hit (words inside such
    passages), items (ids of the items, as sorted strings) and clean_text (the text without the hit
    words and what lies between them; null if the text is null); columns of docs with these names
    are replaced. Null and empty texts and items have no words. An empty benchmark hits nothing.
    Items that share an id are named once. For each further megabyte of items, the documents are stored
    with their marks and read once more.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    groups = 1 + (items.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // ITEM_BYTES
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    own = docs.drop("n_words", "n_hit", "items", "clean_text")
    marks = free_name(own, "marks")
    marked, more = own, f"`{marks}` struct<items:array<string>,spans:array<array<int>>>"
    for number in range(groups - 1):
        find = _marker(marked, items.where(group == number), window, marks, last=False)
        marked = written(marked.mapInArrow(find, with_columns(own, more)), "marked")
    result = with_columns(own, "n_words long, n_hit long, items array<string>, clean_text string")
    return marked.mapInArrow(_marker(marked, items.where(group == groups - 1), window, marks, last=True), result)


def _marker(docs: DataFrame, items: DataFrame, window: int, marks: str, last: bool):
    """mapInArrow function: mark the passages of some items, besides those marked before; the last one sums up."""
    ids, words = _item_words(items)
    automaton = SuffixAutomaton(words, window)
    vocabulary = np.unique(np.array([word for item in words for word in item], dtype=np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast((automaton, vocabulary))
    names = [None if x is None else str(x) for x in ids]
    again = marks in docs.columns

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, vocabulary = shared.value
        vocabulary = pd.Index(vocabulary)
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                out = batch.slice(first, len(texts))
                hashes, offsets = hash_words(texts, LETTERS_AND_DIGITS, lower=True)
                hit = np.zeros(len(hashes) + 1, dtype=np.int64)
                found: dict[int, set[str]] = {}
                if again:
                    for text, before in enumerate(out[marks].to_pylist()):
                        if before["spans"]:
                            _add(hit, np.array(before["spans"]) + offsets[text])
                            found[text] = set(before["items"])
                    out = out.drop_columns([marks])
                for start, end in zip(*_long_runs(vocabulary.get_indexer(hashes) >= 0, offsets, automaton.least), strict=True):
                    spans, of = automaton.read(hashes[start:end].tolist())
                    if spans:
                        _add(hit, np.array(spans) + start)
                        text = int(np.searchsorted(offsets, start, side="right")) - 1
                        found.setdefault(text, set()).update(names[i] for i in of if names[i] is not None)
                hit = np.cumsum(hit[:-1]) > 0
                named = pa.array([sorted(found.get(k, ())) for k in range(len(texts))], pa.list_(pa.string()))
                if not last:
                    spans = [_runs(hit[offsets[k] : offsets[k + 1]]) if k in found else [] for k in range(len(texts))]
                    spans = pa.array(spans, pa.list_(pa.list_(pa.int32())))
                    more = {marks: pa.StructArray.from_arrays([named, spans], names=["items", "spans"])}
                else:
                    clean = out["text"]
                    if found:
                        clean = clean.to_pylist()
                        for text in found:
                            clean[text] = _without(texts.slice(text, 1), hit[offsets[text] : offsets[text + 1]])
                    more = {
                        "n_words": pa.array(np.diff(offsets), pa.int64()),
                        "n_hit": pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[offsets]), pa.int64()),
                        "items": named,
                        "clean_text": pa.array(clean, pa.string()),
                    }
                yield pa.RecordBatch.from_arrays([*out.columns, *more.values()], names=[*out.schema.names, *more])

    return mark


def _add(hit: np.ndarray, spans: np.ndarray) -> None:
    """Count spans (first, one past the last) up where they begin and down where they end."""
    np.add.at(hit, spans[:, 0], 1)
    np.subtract.at(hit, spans[:, 1], 1)


def _runs(hit: np.ndarray) -> list[list[int]]:
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return np.stack([np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)], axis=1).tolist()


def _without(text: pa.Array, hit: np.ndarray) -> str:
    """A text without its hit words and the characters between two of them."""
    data, _ = text_bytes(text)
    inside = LETTERS_AND_DIGITS[data]
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    drop = np.zeros(len(data) + 1, dtype=np.int64)
    drop[starts[np.flatnonzero(edges == 1)]] += 1
    drop[ends[np.flatnonzero(edges == -1) - 1]] -= 1
    return data[np.cumsum(drop[:-1]) == 0].tobytes().decode()
