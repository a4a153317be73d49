"""Removal of word sequences that stand earlier in the corpus, by recompression.

Recompression shortens texts in rounds: each round joins neighbouring symbols, and a joined symbol's
name depends on what it spells alone. Names are hashes of the content, so all executors give the
same name to the same words without a shared dictionary. A run of one word stays as it is.

Whether a seam between two symbols survives the rounds depends on the few words beside it. So all
copies of a window have the same seams inside, and the seam whose surrounding words have the
smallest name stands for the window. Every share of the documents sends the names of its seams
once; Spark counts them. Only windows around a seam that stands more than once can stand elsewhere
too. Of each of those a share sends its earliest place, and the least place of all wins.

A share holds a bounded number of bytes, so every shuffle grows with the text, and a passage that
very many documents share arrives once from each share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.columns import free_name, with_columns
from eventflow.llm.words import blocks, hash_words, mix, span_hashes

ROUNDS = 2
#: Words on each side of a seam that its name spells; they decide whether the seam exists.
REACH = 6
#: Bytes of text in a share of the documents, unless one text is longer.
SHARE_BYTES = 2 << 20
#: Bytes of text that a task works through at once; it takes about forty times as much memory.
BLOCK_BYTES = 500_000
SECOND_BASE = 0xD1342543DE82EF95
NO_SEAM = np.uint64(2**64 - 1)
PLACE = np.dtype([("doc", "<i8"), ("at", "<u4")])
WINDOW = np.dtype([("name", "<i8"), ("check", "<i4"), ("doc", "<i8"), ("at", "<i4")])


def recompress(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the symbols of all texts start after the rounds, with the number of words at the end.

    In each round a random half of the names can only be left parts and the other half only right
    parts, so pairs never overlap, and equal neighbours never join.
    """
    names, starts = hashes, np.append(np.arange(len(hashes)), len(hashes))
    first = np.zeros(len(hashes) + 1, dtype=bool)
    first[offsets] = True
    for turn in range(ROUNDS):
        left = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joins = np.append(left[:-1] & ~left[1:] & ~first[starts[1:-1]], False)[: len(names)]
        kept = np.ones(len(names), dtype=bool)
        kept[1:] = ~joins[:-1]
        pairs = mix(names[:-1] * np.uint64(3) + mix(names[1:]))
        names = np.where(joins, np.append(pairs, np.uint64(0))[: len(names)], names)[kept]
        starts = np.append(starts[:-1][kept], len(hashes))
    return starts


def _seams(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the seams that stand for windows, and the first and last window of each.

    Windows are numbered by their first word. A window without a seam stands for itself.
    """
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    ends = np.cumsum(counts)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    windows = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends + counts, counts)
    seams = recompress(hashes, offsets)
    seams = seams[(seams >= REACH) & (seams <= len(hashes) - REACH)]
    named = np.full(len(hashes) + 1, NO_SEAM)
    named[seams] = np.minimum(span_hashes(hashes, seams - REACH, seams + REACH), NO_SEAM - np.uint64(1))
    least, at = named[windows + REACH], windows + REACH
    for step in range(REACH + 1, size - REACH + 1):
        other = named[windows + step]
        smaller = other < least
        least = np.where(smaller, other, least)
        at = np.where(smaller, windows + step, at)
    alone = least == NO_SEAM
    least[alone] = span_hashes(hashes, windows[alone], windows[alone] + size)
    new = alone.copy()
    new[0] = True
    new[1:] |= alone[:-1] | (at[1:] != at[:-1])
    begins = np.flatnonzero(new)
    return least[begins], windows[begins], windows[np.append(begins[1:], len(windows)) - 1]


def _seam_names(share: str, size: int):
    """The names of a share's seams, each once; a negative share says that the name stands there more than once."""

    def find(key: tuple, docs: pa.Table) -> pa.Table:
        names = [np.zeros(0, dtype=np.uint64)]
        for batch in docs.filter(docs["doc_id"].is_valid()).select(["text"]).to_batches():
            for _, texts in blocks(batch["text"], BLOCK_BYTES):
                names.append(_seams(*hash_words(texts), size)[0])
        distinct, counts = np.unique(np.concatenate(names), return_counts=True)
        number = key[0].as_py()
        return pa.table({"name": distinct.view(np.int64), share: np.where(counts > 1, -1 - number, number).astype(np.int32)})

    return find


def _first_places(size: int):
    """The earliest place in a share of each window around a shared seam, and the window's other places there."""

    def find(docs: pa.Table, names: pa.Table) -> pa.Table:
        known = pd.Index(np.unique(names["name"].to_numpy()))
        parts = [np.zeros(0, dtype=WINDOW)]
        docs = docs.filter(docs["doc_id"].is_valid()).select(["doc_id", "text"])
        for batch in docs.to_batches() if len(known) else []:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            for row, texts in blocks(batch["text"], BLOCK_BYTES):
                hashes, offsets = hash_words(texts)
                seams, first, last = _seams(hashes, offsets, size)
                hot = known.get_indexer(seams.view(np.int64)) >= 0
                counts = (last - first + 1)[hot]
                ends = np.cumsum(counts)
                at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[hot] - ends + counts, counts)
                text = np.searchsorted(offsets, at, side="right") - 1
                found = np.empty(len(at), dtype=WINDOW)
                found["name"] = span_hashes(hashes, at, at + size).view(np.int64)
                found["check"] = (span_hashes(hashes, at, at + size, SECOND_BASE) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                found["doc"], found["at"] = ids[row + text], at - offsets[text]
                parts.append(found)
        found = np.concatenate(parts)
        found = found[np.lexsort((found["at"], found["doc"], found["check"], found["name"]))]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found["name"][1:] != found["name"][:-1]) | (found["check"][1:] != found["check"][:-1])
        begins = np.flatnonzero(new)
        places = np.empty(len(found), dtype=PLACE)
        places["doc"], places["at"] = found["doc"], found["at"]
        # Copies of one row have the same places; those are not repeats.
        others = [None] * len(begins)
        ends = np.append(begins[1:], len(found))
        for k in np.flatnonzero(ends - begins > 1).tolist():
            rest = places[begins[k] : ends[k]]
            others[k] = rest[rest != rest[0]].tobytes() or None
        found = found[begins]
        # The second hash and the place share a number, which makes the shuffled rows smaller.
        tail = (found["check"].astype(np.int64) << 32) | found["at"]
        columns = {"name": found["name"].copy(), "tail": tail, "doc": found["doc"].copy()}
        return pa.table({name: pa.array(column) for name, column in columns.items()} | {"others": pa.array(others, pa.binary())})

    return find


def _repeated_places(dealt: DataFrame, share: str, size: int, number: Column) -> DataFrame:
    """Places of windows that stand earlier in the corpus: (share, doc, at, others); doc is null if only others count."""
    names = dealt.groupBy(share).applyInArrow(_seam_names(share, size), f"name long, `{share}` int")
    times = F.sum(F.when(F.col(share) < 0, 2).otherwise(1)).over(Window.partitionBy("name"))
    own = F.when(F.col(share) < 0, -1 - F.col(share)).otherwise(F.col(share))
    shared = names.withColumn("times", times).where("times > 1").select(own.alias(share), "name")
    found = (
        dealt.groupBy(share)
        .cogroup(shared.groupBy(share))
        .applyInArrow(_first_places(size), "name long, tail long, doc long, others binary")
        .repartition("name")
        .select("name", F.shiftright("tail", 32).alias("check"), F.col("tail").bitwiseAND(2**32 - 1).alias("at"), "doc", "others")
    )
    order = F.row_number().over(Window.partitionBy("name", "check").orderBy("doc", "at"))
    placed = found.withColumn("nth", order).where("nth > 1 or others is not null")
    return placed.select(number.alias(share), F.expr("if(nth > 1, doc, null)").alias("doc"), "at", "others")


def _covered(at: np.ndarray, words: int, size: int) -> np.ndarray:
    """Which of a document's words lie in windows that start at the given words."""
    edges = np.zeros(words + 1, dtype=np.int64)
    np.add.at(edges, at, 1)
    np.subtract.at(edges, np.minimum(at + size, words), 1)
    return np.cumsum(edges[:-1]) > 0


def _share(shares: int) -> Column:
    """The share of a document; rows without an id are compared with nothing, so they are dealt evenly, even if equal."""
    place = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(_hashed("doc_id"))
    return F.pmod(place, F.lit(shares)).cast("int")


def _hashed(doc_id: str) -> Column:
    return F.xxhash64(F.col(doc_id).cast("long"))


def _removal(share: str, size: int):
    """Take the words of repeated windows out of a share's texts."""

    def keep(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        own = repeated.filter(repeated["doc"].is_valid())
        places = np.empty(own.num_rows, dtype=PLACE)
        places["doc"], places["at"] = own["doc"].to_numpy(), own["at"].to_numpy()
        others = np.frombuffer(b"".join(repeated["others"].drop_null().to_pylist()), dtype=PLACE)
        places = np.concatenate([places, others])
        places = places[np.argsort(places["doc"], kind="stable")]
        ids, firsts = np.unique(places["doc"], return_index=True)
        at = dict(zip(ids.tolist(), np.split(places["at"].astype(np.int64), firsts[1:]), strict=False))
        n_words, n_removed, kept = [], [], []
        for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"], strict=True):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if doc_id in at:
                gone = _covered(at[doc_id], len(words), size)
                words = [words[k] for k in np.flatnonzero(~gone).tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return (
            docs.drop_columns([share])
            .append_column("n_words", pa.array(n_words, pa.int64()))
            .append_column("n_removed", pa.array(n_removed, pa.int64()))
            .append_column("kept_text", pa.array(kept, pa.string()))
        )

    return keep


def remove_repeats(docs: DataFrame, size: int = 20, shares: int | None = None) -> DataFrame:
    """Remove each word that lies in a window of size words which also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start; windows are judged on the
    input. Words are parted by ASCII white space and compared unchanged. Returns docs' columns and
    n_words, n_removed and kept_text, the kept words joined by one space; columns of docs with these
    names are replaced. A null or empty text has no words and an empty kept_text. doc_id must be an
    integer: rows with equal ids must be copies and count as one document, and rows without an id are
    returned whole and not compared. The documents are dealt into shares of SHARE_BYTES, after one pass that
    adds up their lengths, unless the number of shares is given; size must be at least 12.
    """
    if size < 2 * REACH:
        raise ValueError(f"windows need at least {2 * REACH} words")
    own = docs.drop("n_words", "n_removed", "kept_text")
    if shares is None:
        shares = 8 + (own.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // SHARE_BYTES
    share = free_name(own, "share")
    dealt = own.withColumn(share, _share(shares))
    repeated = _repeated_places(dealt, share, size, F.pmod(_hashed("doc"), F.lit(shares)).cast("int"))
    result = with_columns(own, "n_words long, n_removed long, kept_text string")
    return dealt.groupBy(share).cogroup(repeated.groupBy(share)).applyInArrow(_removal(share, size), result)
