"""Toxic documents by a linear classifier that neutral mentions of groups don't sway.

Features are words and the beginnings of words. Training texts that name a group of people get a
twin in which another group's name stands instead; besides errors on the labels, training
penalises every difference between the scores of twins. So names of groups carry no weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.columns import with_columns
from eventflow.llm.words import LETTERS_AND_DIGITS, blocks, span_hashes, text_bytes, word_spans

FEATURE_BITS = 20
BEGINNINGS = (4, 5, 6, 7)
SAMPLE_ROWS = 12_000
#: Features whose shares in the two classes differ by chance alone this far, in standard deviations, are very few.
LEAST_DEVIATIONS = 5
#: Names of groups of people; a word is exchanged for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "autistic"),
    ("femmes", "hommes"),
    ("chrétiens", "musulmans", "juifs"),
    ("frauen", "männer"),
    ("christen", "muslime", "juden"),
    ("mujeres", "hombres"),
    ("cristianos", "musulmanes", "judíos"),
)
_NEXT = {term: line[(k + 1) % len(line)] for line in IDENTITY_TERMS for k, term in enumerate(line)}
_TERMS = regex.compile(r"\b(?:" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", regex.IGNORECASE)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def swap_identities(text: str) -> str | None:
    """The text with each group's name exchanged for another's; None if it names no group."""
    swapped, n = _TERMS.subn(lambda match: _NEXT[match[0].lower()], text)
    return swapped if n else None


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of all texts on end, and offsets: text i has found[offsets[i]:offsets[i + 1]]."""
    values, starts, ends, offsets = word_spans(texts, LETTERS_AND_DIGITS, lower=True)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keys = []
    for size in (*BEGINNINGS, None):
        some = slice(None) if size is None else np.flatnonzero(ends - starts > size)
        last = ends if size is None else starts + size
        hashes = span_hashes(values, starts[some], last[some]) if len(starts) else np.zeros(0, dtype=np.uint64)
        keys.append((text[some] << FEATURE_BITS) | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    found = np.unique(np.concatenate(keys))
    return found & ((1 << FEATURE_BITS) - 1), np.searchsorted(found >> FEATURE_BITS, np.arange(len(texts) + 1))


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> list[tuple]:
    """Labelled texts as packed features, of each class at most half as many as rows, picked by a hash of doc_id."""
    usable = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    order = F.xxhash64("doc_id")
    half = [usable.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(rows // 2) for k in (0, 1)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"], 1_000_000):
                found, at = features(texts)
                twins = [swap_identities(text) for text in texts.to_pylist()]
                swapped, to = features(pa.array([text or "" for text in twins], pa.large_string()))
                yield pa.RecordBatch.from_pydict(
                    {
                        "toxic": batch["toxic"].slice(first, len(texts)),
                        "found": pa.array([found[a:b].astype("<i4").tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]),
                        "twin": pa.array(
                            [
                                None if twin is None else swapped[a:b].astype("<i4").tobytes()
                                for twin, a, b in zip(twins, to[:-1], to[1:], strict=True)
                            ],
                            pa.binary(),
                        ),
                    }
                )

    # Two bounded samples of ids, so they may go to every task.
    picked = docs.select("doc_id", "text").join(F.broadcast(half[0].union(half[1])), "doc_id")
    return picked.select("toxic", "text").mapInArrow(pack, "toxic int, found binary, twin binary").collect()


class _Rows:
    """Sparse 0/1 rows over a small range of columns."""

    def __init__(self, packed: list[bytes], columns: np.ndarray):
        lists = [columns[np.frombuffer(row, dtype="<i4")] for row in packed]
        lists = [row[row >= 0] for row in lists]
        self.n = len(lists)
        self.row = np.repeat(np.arange(self.n), [len(row) for row in lists])
        self.column = np.concatenate([*lists, np.zeros(0, dtype=np.int64)])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=weights[self.column], minlength=self.n)

    def pull(self, errors: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.column, weights=errors[self.row], minlength=size)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, twin_weight: float = 10.0) -> Model:
    """Fit the classifier on at most sample_rows labelled documents, half of each class where there are enough.

    labels has doc_id and toxic (0 or 1); rows with a null are ignored. With one class alone, or none,
    every score is the share of toxic labels, and 0.5 without any label.
    """
    counts = dict(labels.where("toxic is not null").groupBy(F.col("toxic").cast("int")).count().collect())
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    rows = _sample(docs, labels, sample_rows)
    labelled = np.array([row[0] for row in rows], dtype=np.float64)
    if not 0 < labelled.sum() < len(labelled):
        return Model(weights, float(np.log(share / (1 - share))))
    seen = [np.zeros(len(weights)), np.zeros(len(weights))]
    for toxic, found, _ in rows:
        seen[toxic][np.frombuffer(found, dtype="<i4")] += 1
    n_toxic = labelled.sum()
    both = (seen[0] + seen[1]) / len(labelled)
    lead = seen[1] / n_toxic - seen[0] / (len(labelled) - n_toxic)
    noise = np.sqrt(both * (1 - both) * (1 / n_toxic + 1 / (len(labelled) - n_toxic)))
    kept = np.flatnonzero(np.abs(lead) > LEAST_DEVIATIONS * noise)
    columns = np.full(len(weights), -1)
    columns[kept] = np.arange(len(kept))
    texts = _Rows([row[1] for row in rows], columns)
    named = [row for row in rows if row[2] is not None]
    own, twins = _Rows([row[1] for row in named], columns), _Rows([row[2] for row in named], columns)
    fitted, bias = _fit(texts, labelled, own, twins, len(kept), twin_weight)
    weights[kept] = fitted
    balance = labelled.mean()
    return Model(weights, float(bias + np.log(share / (1 - share)) - np.log(balance / (1 - balance))))


def _fit(texts: _Rows, toxic: np.ndarray, own: _Rows, twins: _Rows, size: int, twin_weight: float) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient steps with a step size for each weight (Adam)."""
    weights, moved, spread = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, 151):
        scores = 1 / (1 + np.exp(-np.clip(texts.scores(weights) + weights[-1], -30, 30)))
        errors = (scores - toxic) / len(toxic)
        pull = np.append(texts.pull(errors, size), errors.sum())
        if own.n:
            gaps = twin_weight * (own.scores(weights) - twins.scores(weights)) / own.n
            pull[:-1] += own.pull(gaps, size) - twins.pull(gaps, size)
        pull[:-1] += 1e-4 * weights[:-1]
        moved = 0.9 * moved + 0.1 * pull
        spread = 0.99 * spread + 0.01 * pull**2
        weights -= 0.1 * (moved / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return weights[:-1], weights[-1]


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add toxicity, the probability that a text is toxic, to docs' columns (one of that name is replaced).

    Only the text counts, all of it. A null or empty text gets the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            scores = []
            for _, texts in blocks(batch["text"], 1_000_000):
                found, offsets = features(texts)
                total = np.concatenate([[0], np.cumsum(weights[found], dtype=np.float64)])
                scores.append(1 / (1 + np.exp(-np.clip(np.diff(total[offsets]) + bias, -30, 30))))
            scored = pa.array(np.concatenate([*scores, np.zeros(0)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, scored], names=[*batch.schema.names, "toxicity"])

    return own.mapInArrow(score, with_columns(own, "toxicity double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the ids, never used for training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
