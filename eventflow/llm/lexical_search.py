"""Ranked lexical search by sequential reads of lists sorted by impact (NRA, no random access).

Each task indexes its documents in parts: for every term of the searched items, the documents that hold it,
those with the greatest share of a score first. An item's lists are read from the top, all at the same
pace. What was read gives each document a lower bound, and the next unread entries say how much it can still
gain. Reading ends when every document that could be among the best has its final score. The best
scores so far are the bar for the next part.

The scores need the corpus's counts first, so documents are read twice. Items are searched in groups of a
bounded size, one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.words import LETTERS_AND_DIGITS, blocks, hash_words

#: Bytes of items that are searched at once; their terms go to every task.
ITEM_BYTES = 4_000_000
#: Entries of all lists of a part of the index, unless one block of texts has more.
PART_ENTRIES = 1_000_000
#: Entries that are read from each list at first; later reads are larger.
FIRST_READ = 128


class Query(NamedTuple):
    """An item's terms, as places in the sorted vocabulary, and how often it has each."""

    terms: np.ndarray
    times: np.ndarray


class Part(NamedTuple):
    """Lists of some documents: term k has entries[starts[k]:starts[k + 1]], greatest impact first."""

    ids: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray


def term_weights(n_docs: int, holders: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how rare each term is."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], dtype=np.int64)


def _entries(texts: pa.Array, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of each vocabulary term in each text, and the texts' numbers of terms."""
    hashes, offsets = hash_words(texts, LETTERS_AND_DIGITS, lower=True)
    term = vocabulary.get_indexer(hashes)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[term >= 0]
    pairs, counts = np.unique(text * len(vocabulary) + term[term >= 0], return_counts=True)
    return pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary)), counts, np.diff(offsets)


def _corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and for each vocabulary term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pd.Index(vocabulary)
        totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                _, terms, _, sizes = _entries(texts, known)
                totals[:-2] += np.bincount(terms, minlength=len(vocabulary))
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"term": pa.array(some), "n": pa.array(totals[some])})

    totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def best_documents(query: Query, part: Part, bar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and final scores of the part's documents that can be among the k best.

    bar holds the best scores of other parts, k at most; documents below the k-th best score are left out.
    """
    spans = [(part.starts[t], part.starts[t + 1]) for t in query.terms.tolist()]
    lists = [(part.docs[a:b], part.impacts[a:b] * times) for (a, b), times in zip(spans, query.times.tolist(), strict=True) if a < b]
    lower = np.zeros(len(part.ids), dtype=np.int64)
    unread = np.ones((len(lists), len(part.ids)), dtype=bool)
    at, size = 0, FIRST_READ
    while True:
        for number, (docs, impacts) in enumerate(lists):
            read = docs[at : at + size]
            lower[read] += impacts[at : at + size]
            unread[number, read] = False
        at, size = at + size, size * 4
        heads = np.array([impacts[at] if at < len(impacts) else 0 for _, impacts in lists], dtype=np.int64)
        open_lists = np.flatnonzero(heads)
        upper = lower + heads[open_lists] @ unread[open_lists] if len(open_lists) else lower
        scores = np.concatenate([lower, bar])
        least = max(1, int(np.partition(scores, -k)[-k])) if len(scores) >= k else 1
        able = np.flatnonzero(upper >= least)
        if (upper[able] == lower[able]).all():
            return able, lower[able]


def _search(queries: list[Query], vocabulary: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """mapInArrow function: documents to each item's k best ones in the task."""

    def index(ids: list, entries: list) -> Part:
        sizes = np.concatenate([sizes for _, _, _, sizes in entries])
        before = np.cumsum([0, *(len(sizes) for _, _, _, sizes in entries)])
        docs = np.concatenate([text + first for (text, _, _, _), first in zip(entries, before[:-1], strict=True)])
        terms = np.concatenate([term for _, term, _, _ in entries])
        counts = np.concatenate([count for _, _, count, _ in entries])
        length = 25 + (75 * sizes * n_docs) // max(1, n_terms)
        impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length[docs]))
        order = np.lexsort((-impacts, terms))
        starts = np.searchsorted(terms[order], np.arange(len(vocabulary) + 1))
        return Part(np.concatenate(ids), docs[order], impacts[order], starts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pd.Index(vocabulary)
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries]
        ids: list[np.ndarray] = []
        entries: list[tuple] = []

        def finish() -> None:
            part = index(ids, entries)
            for number, query in enumerate(queries):
                found, scores = best_documents(query, part, best[number][1], k)
                doc_ids = np.concatenate([best[number][0], part.ids[found]])
                scores = np.concatenate([best[number][1], scores])
                order = np.lexsort((doc_ids, -scores))[:k]
                best[number] = doc_ids[order], scores[order]
            ids.clear()
            entries.clear()

        for batch in batches:
            own = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            for first, texts in blocks(batch["text"]):
                ids.append(own[first : first + len(texts)])
                entries.append(_entries(texts, known))
                if sum(len(text) for text, _, _, _ in entries) >= PART_ENTRIES:
                    finish()
        if ids:
            finish()
        none = np.zeros(0, dtype=np.int64)
        numbers = np.repeat(np.arange(len(queries)), np.array([len(scores) for _, scores in best], dtype=np.int64))
        yield pa.RecordBatch.from_pydict(
            {
                "number": pa.array(numbers, pa.int64()),
                "doc_id": pa.array(np.concatenate([none, *(doc_ids for doc_ids, _ in best)]), pa.int64()),
                "score": pa.array(np.concatenate([none, *(scores for _, scores in best)]), pa.int64()),
            }
        )

    return search


def _search_group(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search one group of items, which is small enough for every task."""
    spark = docs.sparkSession
    rows = items.collect()
    hashes, offsets = hash_words(pa.array([row["text"] for row in rows], pa.large_string()), LETTERS_AND_DIGITS, lower=True)
    vocabulary, places = np.unique(hashes, return_inverse=True)
    queries = [Query(*np.unique(places[a:b], return_counts=True)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    n_docs, n_terms, holders = _corpus_counts(docs, vocabulary)
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    search = _search(queries, vocabulary, term_weights(n_docs, holders), n_docs, n_terms, k)
    found = named.mapInArrow(search, "number long, doc_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    numbered = spark.createDataFrame(
        [(number, row["item_id"]) for number, row in enumerate(rows)], f"number long, item_id {items.schema['item_id'].dataType.simpleString()}"
    )
    return ranked.join(numbered, "number").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each item: (item_id, rank, doc_id, score).

    docs needs an integer doc_id and text, items item_id and text; other columns are ignored. Terms are runs
    of letters, digits and characters beyond ASCII; A-Z are folded. A term adds its weight, the logarithm
    of how rare it is, times its count in the document, damped and set against the document's length; a term that
    the item repeats counts as often. Scores are whole numbers. Equal scores go by doc_id. Documents
    without any of the terms are not listed, so an item without terms has no rows. Null texts have no terms.
    Documents without an id count in the statistics but are never listed; repeated documents are
    listed each. Equal items are searched once; items that share only their id are ranked apart.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    groups = 1 + size // ITEM_BYTES
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    return reduce(DataFrame.union, [_search_group(docs, items.where(group == number), k) for number in range(groups)])
