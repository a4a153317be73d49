"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its SKETCH smallest hashes. Inverted
lists of the sketches' values bring documents together, the sketch of a pair's union estimates how much
the two share, and the full sets decide.

Documents with equal sets stand as one from the start. Sketches of two linked documents share at
least some values, so it is enough that each document enters the lists of its rarest values: then one
list holds both. That keeps common lines and boilerplate out of the lists. Long lists are not paired
off. First every member meets a few others, by which most of a group of near copies becomes
one component; then only members of different components still meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.interim import written
from eventflow.llm.words import blocks, hash_words, mix, span_hashes, window_starts

SKETCH = 64
#: Odds at which two linked documents may share fewer sketched values than expected of them.
MISS_ODDS = 2e-6
#: Below this percentage, linked documents may share no sketched value at all with greater odds.
LEAST_PERCENT = 20
#: How many standard deviations an estimate from two sketches may lie below the similarity.
DEVIATIONS = 5
SUBLIST = 64
#: Members of different components are compared by this many values; an estimate is then off by 0.025 or less for most.
WIDE_SKETCH = 256
WIDE_DEVIATIONS = 4.8
LIST_ROWS = 4096
WHOLE = np.iinfo(np.int64).max
BLOCK_MEMBERS = 8192
FILTER_BITS = 1 << 24


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, ascending."""
    hashes, offsets = hash_words(texts, lower=True)
    starts, ends, at = window_starts(offsets, words, short_whole=True)
    names = span_hashes(hashes, starts, ends).astype(np.int64)
    return [np.unique(names[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def _set_hash(values: np.ndarray) -> bytes:
    """A name of 128 bits for a whole set."""
    values = values.astype(np.uint64)
    return mix(values).sum(dtype=np.uint64).tobytes() + mix(values + np.uint64(7)).sum(dtype=np.uint64).tobytes()


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Every text's bottom-k sketch: (doc_id, n_shingles, set_hash, sketch), equal sets having equal set_hash."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                sets = _sets(texts, words)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(texts)).cast(pa.int64()),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_hash": pa.array([_set_hash(s) for s in sets], pa.binary()),
                        "sketch": pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                    }
                )

    schema = "doc_id long, n_shingles long, set_hash binary, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The whole sets of some documents: (node, shingles), packed 64-bit numbers.

    A bit for each hashed node, FILTER_BITS in all, tells the tasks that read the texts which ones to leave
    out, so texts aren't shuffled. The join after it sorts out nodes that share a bit.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    bits = nodes.select((place % 32).cast("int").alias("bit"), (place / 32).cast("int").alias("word"))
    marks = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    for word, mark in bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)"))).collect():
        marks[word] = mark
    shared = docs.sparkSession.sparkContext.broadcast(marks.astype(np.uint32))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["place"].to_numpy(zero_copy_only=False).astype(np.int64)
            wanted = (shared.value[place // 32] >> (place % 32).astype(np.uint32)) & 1
            batch = batch.filter(pa.array(wanted.astype(bool)))
            for first, texts in blocks(batch["text"]):
                sets = pa.array([s.tobytes() for s in _sets(texts, words)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["node"].slice(first, len(texts)), sets], ["node", "shingles"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("node"), "text")
    found = texts.withColumn("place", place).mapInArrow(pack, "node long, shingles binary")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def least_shared(similarity: float) -> int:
    """How many of SKETCH values linked documents share at least, but for MISS_ODDS: 35 at a similarity of 0.8."""
    odds = 0.0
    for shared in range(SKETCH + 1):
        odds += math.comb(SKETCH, shared) * similarity**shared * (1 - similarity) ** (SKETCH - shared)
        if odds >= MISS_ODDS:
            return shared
    return SKETCH


def least_estimate(similarity: float, values: int, deviations: float) -> float:
    """The lowest estimate from so many values that may still belong to linked documents."""
    return max(0.0, round(similarity - deviations * math.sqrt(similarity * (1 - similarity) / values), 6))


def _must_share(size: Column, similarity: float) -> Column:
    """How many sketched values a set of this size shares with each linked set's sketch, at least."""
    whole = F.ceil(size * similarity)
    cut_off = F.greatest(F.floor(size / similarity) - SKETCH, F.lit(0))
    least = F.lit(least_shared(similarity))
    return F.when(size >= SKETCH, least).otherwise(F.least(least, whole - cut_off))


def _lists(sets: DataFrame, similarity: float) -> DataFrame:
    """Inverted lists of the rarest sketched values: (node, n_shingles, value, of), of the number that have the value."""
    values = sets.select("node", "n_shingles", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("of")).where("of > 1")
    shared = (
        values.join(common, "value")
        .groupBy("node", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("of", "value"))).alias("shared"))
    )
    kept = F.least("n_shingles", F.lit(SKETCH))
    # Values that no other document has are the rarest, so they use up places without a list.
    single = kept - F.size("shared")
    places = kept - _must_share(F.col("n_shingles"), similarity) + 1 - single
    return (
        shared.withColumn("places", places.cast("int"))
        .where("places > 0")
        .select("node", "n_shingles", F.explode(F.slice("shared", F.lit(1), F.col("places"))).alias("entry"))
        .select("node", "n_shingles", "entry.value", "entry.of")
    )


def _near(a: str, b: str, similarity: float) -> Column:
    """Whether sets of these sizes can have the similarity at all."""
    return F.least(a, b) >= F.greatest(a, b) * similarity


def _estimate(a: str, b: str) -> Column:
    """Share of the union's smallest values that both sketches have."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def _likely(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose sizes and sketches allow the similarity, with the estimate."""
    own = sets.select("node", "n_shingles", "sketch")
    left = own.toDF("a", "size_a", "sketch_a")
    right = own.toDF("b", "size_b", "sketch_b")
    near = _near("size_a", "size_b", similarity)
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(near)
        .select("a", "b", _estimate("sketch_a", "sketch_b").alias("estimate"))
        .where(F.col("estimate") >= least_estimate(similarity, SKETCH, DEVIATIONS))
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets share at least percent of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left = np.frombuffer(left.as_buffer(), dtype=np.int64)
                right = np.frombuffer(right.as_buffer(), dtype=np.int64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.select("a", "b").join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return joined.mapInArrow(compare, "a long, b long")


def _meet(members: DataFrame, wide: DataFrame, buckets: int, similarity: float) -> DataFrame:
    """Likely pairs (a, b) of members of one list that lie in different components.

    A task compares the lists of a bucket and returns the likely pairs alone, each from the first list that
    both have entered. Longer lists are dealt into
    blocks of members, and every two blocks meet in a task.
    """
    blocks_of = F.greatest(F.lit(1), F.ceil(F.col("of") / BLOCK_MEMBERS)).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks_of).cast("int")
    met = (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_of - 1)))
        .withColumn("bucket", F.pmod(F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other")), F.lit(buckets)))
        .withColumn("list", F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other")))
        .select("bucket", "list", "value", "node", "component", "n_shingles")
        .join(wide, "node")
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("list")
        lists = rows["list"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1], [True]]))
        pairs = [
            _likely_members(rows.slice(first, last - first), similarity)
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)
        ]
        found = np.unique(np.concatenate(pairs), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return met.groupBy("bucket").applyInArrow(compare, "a long, b long").distinct()


def _likely_members(members: pa.Table, similarity: float) -> np.ndarray:
    """Pairs of one list's members in different components whose union sketches say that they may be linked.

    Members of the largest component need not start a comparison, as all others do.
    """
    nodes, component, sizes = (members[name].to_numpy() for name in ("node", "component", "n_shingles"))
    value, entered = members["value"][0].as_py(), [set(x) for x in members["entered"].to_pylist()]
    wide = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in members["wide"]]
    lengths = np.array([len(x) for x in wide])
    firsts = np.cumsum(lengths) - lengths
    flat = np.concatenate(wide)
    codes, distinct = pd.factorize(flat)
    # Below its last value a sketch lacks nothing; a whole set never does.
    complete = np.where(sizes > lengths, flat[firsts + lengths - 1], WHOLE)
    groups, sizes_of = np.unique(component, return_counts=True)
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    least_wide = least_estimate(similarity, WIDE_SKETCH, WIDE_DEVIATIONS)
    for i in np.flatnonzero(component != groups[sizes_of.argmax()]).tolist():
        mine = np.zeros(len(distinct), dtype=bool)
        mine[codes[firsts[i] : firsts[i] + lengths[i]]] = True
        both = np.add.reduceat(mine[codes], firsts, dtype=np.int64)
        theirs = np.where(complete > complete[i], np.add.reduceat(flat <= complete[i], firsts, dtype=np.int64), lengths)
        own = np.searchsorted(wide[i], np.minimum(complete, complete[i]), side="right")
        # Of two whole sets the estimate is the similarity itself.
        least = np.where(np.minimum(complete, complete[i]) == WHOLE, similarity - 1e-9, least_wide)
        near = both >= least * (own + theirs - both)
        near &= np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i])
        own_list = [k for k in np.flatnonzero(near & (component != component[i])) if min(entered[i] & entered[k]) == value]
        j = np.array(own_list, dtype=np.int64)
        pairs.append(np.stack([np.maximum(nodes[j], nodes[i]), np.minimum(nodes[j], nodes[i])], axis=1))
    return np.concatenate(pairs)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least percent of their union, directly or over others.

    Shingles are runs of words after folding A-Z; a shorter text is one shingle. Returns a row for each
    row of docs: (doc_id, n_shingles, component_id, kept). component_id is the smallest doc_id of the group, and
    kept marks that document. A text without words is linked with nothing. doc_id must be an integer;
    of rows with equal ids all are kept or none, and rows without an id are kept, in no group. percent must be
    at least 20, as sketches don't find documents that share less.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100")
    similarity = percent / 100
    every = written(sketches(docs, words), "sketches")
    some = every.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy("set_hash").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    sets = written(classes.select("node", "n_shingles", "sketch"), "distinct-sets")
    lists = written(_lists(sets, similarity), "inverted-lists")
    listed = lists.select("node").distinct()
    alive = written(sets.join(listed, "node", "left_semi"), "listed-sets")
    full = written(full_sets(docs, listed, words), "full-sets")

    # Every member of a list meets the smallest one of its part of the list.
    part = F.pmod(F.xxhash64("value", "node"), F.greatest(F.lit(1), F.ceil(F.col("of") / SUBLIST)))
    parted = lists.withColumn("part", part)
    heads = parted.groupBy("value", "part").agg(F.min("node").alias("b"))
    first = parted.join(heads, ["value", "part"]).where("node > b").select(F.col("node").alias("a"), "b").distinct()
    links = written(_linked(_best(_likely(first, alive, similarity)), full, percent), "links")
    found = connected_components(links)

    # Members of one list that are still apart.
    placed = lists.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    still_open = placed.join(mixed.select("value"), "value").select("value", "of", "node", "component", "n_shingles")
    entered = lists.groupBy("node").agg(F.collect_list("value").alias("entered"))
    wide = full.join(entered, "node").select(
        "node", "entered", F.substring("shingles", 1, 8 * WIDE_SKETCH).alias("wide")
    )
    more = _linked(_meet(still_open, wide, max(1, lists.count() // LIST_ROWS), similarity), full, percent)
    groups = connected_components(links.union(more))
    members = some.select("doc_id", "set_hash").join(some.groupBy("set_hash").agg(F.min("doc_id").alias("node")), "set_hash")
    component = (
        members.join(groups, "node", "left")
        .select("doc_id", F.coalesce("component", "node").alias("component_id"))
        .distinct()
    )
    return (
        every.select("doc_id", "n_shingles")
        .join(component, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _best(pairs: DataFrame, most: int = 3) -> DataFrame:
    """Each document's likeliest partners, of the few that it met; the others meet later if they are still apart."""
    ranked = pairs.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("estimate", "b")), asc=False).alias("met"))
    return ranked.select("a", F.explode(F.slice("met", 1, most)).alias("partner")).select("a", "partner.b")
