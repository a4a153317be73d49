"""Packing of tokenized documents into sequences of fixed length.

Documents are cut into pieces of at most one sequence. Pieces go to random groups of a few
thousand, and each group is packed on its own by first-fit decreasing: longest piece first,
into the first sequence that still has room. A tournament tree over the room left in the sequences
finds that one in logarithmic time. Only lengths and checksums are shuffled, never token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.tokens import text_list, tokenizer
from eventflow.llm.words import blocks

GROUP_PIECES = 4096

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECE}, sequence_id long, offset long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in it of each length; equal lengths keep their order.

    room is a complete binary tree: its leaves are the bins' free room, and each inner node holds
    the greater one of its two children, so the way down to the first bin that fits is short.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most capacity ids: (doc_id, start, length, ids_crc32, doc_tokens).

    Every document ends with end_id, so a null or empty text gives one piece of one id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                ids, offsets = tokenizer(tokenizer_path).encode(text_list(texts))
                sizes = np.diff(offsets) + 1
                rows = []
                for i, size in enumerate(sizes.tolist()):
                    own = np.append(ids[offsets[i] : offsets[i + 1]], end_id).astype("<u4")
                    for start in range(0, size, capacity):
                        part = own[start : start + capacity]
                        rows.append((i, start, len(part), crc32(part.tobytes())))
                which, starts, lengths, sums = (np.array(column, dtype=np.int64) for column in zip(*rows, strict=True))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(texts)).take(pa.array(which)),
                        "start": pa.array(starts),
                        "length": pa.array(lengths),
                        "ids_crc32": pa.array(sums),
                        "doc_tokens": pa.array(sizes[which]),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Pack all documents into sequences: a row for each piece, with its sequence_id and its offset there.

    docs needs doc_id and text; other columns are ignored, and repeated rows are packed each. A
    sequence's pieces lie end to end from offset 0. An empty table gives no rows. The pieces are
    written to the session's checkpoint folder once, as their number sets the number of groups.
    """
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity).checkpoint()
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], kind="stable", na_position="first")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["deal"] * 2**32 + bins, offset=offsets)[
            [*rows.columns.drop("deal"), "sequence_id", "offset"]
        ]

    deal = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("deal", deal).groupBy("deal").applyInPandas(pack_group, PACKED)
