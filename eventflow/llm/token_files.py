"""Token ids of a corpus in compressed binary files, in the order of the documents.

The files are Parquet tables of independent blocks. A block holds whole documents: their ids coded
by a static rANS whose frequency table all blocks share, the lanes' checkpoints, and a checksum. The
frequency table, counted over the whole corpus, lies beside the blocks. Spark's writer commits
the files, so a lost executor's blocks are written again and never twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm import rans
from eventflow.llm.tokens import text_list, tokenizer
from eventflow.llm.words import blocks

TOKENS = "part int, number int, doc_ids array<long>, lengths array<int>, ids binary"
BLOCKS = (
    "part int, number int, doc_ids array<long>, lengths array<int>, "
    "n long, words binary, states binary, places array<long>, checksum long"
)


@lru_cache(maxsize=2)
def _table(counts: bytes) -> rans.Table:
    return rans.make_table(np.frombuffer(counts, dtype="<i8"))


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Ids of each block of documents, in ascending doc_id order over all parts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                ids, offsets = tokenizer(tokenizer_path).encode(text_list(texts))
                ids = np.insert(ids, offsets[1:], end_id)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "number": pa.array([number], pa.int32()),
                        "doc_ids": pa.array([batch["doc_id"].slice(first, len(texts)).to_pylist()], pa.list_(pa.int64())),
                        "lengths": pa.array([np.diff(offsets) + 1], pa.list_(pa.int32())),
                        "ids": pa.array([ids.astype("<u2" if ids.max(initial=0) < 2**16 else "<u4").tobytes()], pa.binary()),
                    }
                )
                number += 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(encode, TOKENS)


def _ids(row: dict) -> np.ndarray:
    width = len(row["ids"]) // max(1, sum(row["lengths"]))
    return np.frombuffer(row["ids"], dtype=f"<u{width or 4}")


def _count_ids(tokens: DataFrame, size: int) -> bytes:
    """How often each id occurs in the corpus; every task sends one sum for each id it has seen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                total += np.bincount(_ids(row), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(seen), "n": pa.array(total[seen])})

    counts = np.zeros(size, dtype="<i8")
    for row in tokens.select("lengths", "ids").mapInArrow(count, "id long, n long").groupBy("id").sum("n").collect():
        counts[row[0]] = row[1]
    return counts.tobytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of all documents, each followed by end_id, to new files under folder.

    docs needs doc_id and text; other columns are ignored. Documents go in ascending doc_id order,
    null ids first; repeated rows are all written. A null text counts as empty. Ids before coding lie
    in folder/tokens, two bytes each, so that every text is tokenized once.
    """
    spark = docs.sparkSession
    _tokenize(docs, tokenizer_path, end_id).write.parquet(f"{folder}/tokens")
    tokens = spark.read.schema(TOKENS).parquet(f"{folder}/tokens")
    counts = _count_ids(tokens, max(end_id + 1, tokenizer(tokenizer_path).library.get_vocab_size()))
    spark.createDataFrame([(counts,)], "counts binary").coalesce(1).write.parquet(f"{folder}/table")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _ids(row)
                block = rans.encode(ids, _table(counts))
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            **{name: row[name] for name in ("part", "number", "doc_ids", "lengths")},
                            **block._asdict(),
                            "checksum": crc32(ids.astype("<u4").tobytes()),
                        }
                    ],
                    schema=_BLOCK_SCHEMA,
                )

    tokens.mapInArrow(encode, BLOCKS).write.parquet(f"{folder}/blocks")


_BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("number", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("n", pa.int64()),
        ("words", pa.binary()),
        ("states", pa.binary()),
        ("places", pa.list_(pa.int64())),
        ("checksum", pa.int64()),
    ]
)


def _block_starts(stored: DataFrame) -> DataFrame:
    """Ids before each block: those of earlier parts, and of earlier blocks of its part."""
    sizes = stored.select("part", "number", "n")
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).withColumn("before_part", F.sum("n").over(earlier_parts))
    return (
        sizes.withColumn("before_block", F.sum("n").over(earlier_blocks))
        .join(parts.drop("n"), "part")
        .select("part", "number", (F.coalesce("before_part", F.lit(0)) + F.coalesce("before_block", F.lit(0))).alias("before"))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents back: (doc_id, start, n_tokens, ids_crc32), start counting all ids before the document.

    A block whose checksum differs from its ids' stops the read.
    """
    stored = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    counts = spark.read.parquet(f"{folder}/table").head()[0]
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = rans.Block(row["n"], row["words"], row["states"], row["places"])
                ids = rans.decode(block, _table(counts)).astype("<u4")
                if crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError(f"damaged block: part {row['part']}, number {row['number']}")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([row["part"]] * len(ends), pa.int32()),
                        "number": pa.array([row["number"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "at": pa.array(starts, pa.int64()),
                        "n_tokens": pa.array(ends - starts, pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    read = stored.mapInArrow(decode, "part int, number int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return read.join(_block_starts(stored), ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
