"""Approximate nearest neighbours by a hash-prefix forest.

A tree is a sorted array of hash strings. Each character is the axis, after a random turn of the
space, to which a vector lies closest, so near vectors share longer prefixes. A query goes down
every tree to its longest match and then up in all trees at once, one character at a time, until the
rows with its prefixes are enough; these are compared exactly.

Rows are dealt into blocks of bounded size with a forest each, and the stated queries visit every
block. So recall doesn't fall as the table grows.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 56
DEPTH = 3
BLOCK_ROWS = 8192
QUERY_ROWS = 8192
#: Rows that a query's prefixes must reach over all trees of a block, counted with repeats.
CANDIDATES = 1600


@cache
def _turns(size: int) -> np.ndarray:
    """A random rotation for each character of each tree."""
    random = np.random.default_rng(size)
    return np.stack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(TREES * DEPTH)]).astype(np.float32)


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """The hash string of each vector in each tree, as a number with the first character on top."""
    size = vectors.shape[1]
    strings = np.zeros((TREES, len(vectors)), dtype=np.int64)
    for k, turn in enumerate(_turns(size)):
        turned = vectors @ turn
        axis = np.abs(turned).argmax(axis=1)
        side = np.take_along_axis(turned, axis[:, None], axis=1)[:, 0] > 0
        strings[k // DEPTH] = strings[k // DEPTH] * (2 * size) + 2 * axis + side
    return strings


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """The k nearest rows that the block's forest finds for each query: (query_id, vec_id, score)."""
    middle = vectors.mean(axis=0, dtype=np.float64)
    strings = hash_strings((vectors - middle).astype(np.float32))
    wanted = hash_strings((queries - middle).astype(np.float32))
    orders = np.argsort(strings, axis=1, kind="stable")
    sorted_strings = np.take_along_axis(strings, orders, axis=1)
    fanout = 2 * vectors.shape[1]
    low, high = (np.empty((DEPTH + 1, TREES, len(queries)), dtype=np.int64) for _ in range(2))
    for up in range(DEPTH + 1):
        first = wanted // fanout**up * fanout**up
        for tree in range(TREES):
            low[up, tree] = np.searchsorted(sorted_strings[tree], first[tree])
            high[up, tree] = np.searchsorted(sorted_strings[tree], first[tree] + fanout**up)
    enough = (high - low).sum(axis=1) >= CANDIDATES
    enough[-1] = True  # at the top every row has the empty prefix
    level = enough.argmax(axis=0)
    found = []
    for q, up in enumerate(level.tolist()):
        near = np.zeros(len(ids), dtype=bool)
        for tree in range(TREES if up < DEPTH else 1):
            near[orders[tree, low[up, tree, q] : high[up, tree, q]]] = True
        near = np.flatnonzero(near & (ids != query_ids[q]))
        gaps = vectors[near].astype(np.float64) - queries[q]
        scores = np.sqrt((gaps * gaps).sum(axis=1))
        best = np.lexsort((ids[near], scores))[:k]
        found += [(int(query_ids[q]), int(ids[near[i]]), float(scores[i])) for i in best]
    return found


def _usable(vector: str) -> Column:
    """A vector with finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows of vectors that the forest finds for each query row, by Euclidean distance.

    Both sides need vec_id, distinct integers, and embedding. A row is never its own neighbour; ties go to the
    smaller vec_id. Returns (query_id, rank, vec_id, score) with ranks from 1. Null vectors, zero vectors
    and those with null or non-finite components take no part, nor do rows without vec_id; vectors
    of different lengths never meet. Of equal vectors only the k + 1 smallest ids are indexed, as no other can be
    among the nearest. queries must be a stated share of the rows, as it visits every block.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    known = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    known = known.where(_usable("embedding") & F.col("vec_id").isNotNull())
    rows = known.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = asked.where(_usable("embedding") & F.col("vec_id").isNotNull())
    row_blocks = -(-rows.count() // BLOCK_ROWS) or 1
    query_blocks = -(-asked.count() // QUERY_ROWS) or 1
    deal = F.xxhash64("vec_id")
    size = F.size("embedding").alias("size")
    left = rows.select(
        "vec_id",
        "embedding",
        size,
        F.pmod(deal, F.lit(row_blocks)).cast("int").alias("row_block"),
        _every(query_blocks).alias("query_block"),
    )
    right = asked.select(
        "vec_id",
        "embedding",
        size,
        _every(row_blocks).alias("row_block"),
        F.pmod(deal, F.lit(query_blocks)).cast("int").alias("query_block"),
    )

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            found = search_block(*_arrays(rows), *_arrays(queries), k)
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))
        return pa.table({n: pa.array(c, t) for (n, t), c in zip(kinds, columns, strict=True)})

    keys = ["size", "row_block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _every(blocks: int) -> Column:
    """A row for each block."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1)
