"""Token counts by a finite-state transducer that is compiled from a byte-level BPE tokenizer.

After each byte of a piece, the BPE tokens of what has been read so far are those of a shorter
start of the piece and one more token. So a state needs only the places from which a token may
still grow: for each, the bytes since then, the token before it and the number of tokens up to
it. These are finitely many, as tokens have a greatest length. A transition says how much one
more byte changes the number of tokens. States and transitions are compiled when a text first
needs them.

A block of texts is cut into equal chunks that run side by side. A chunk's map from entry state to
exit state is constant from its first piece start on, so chunks compose in a scan: each
one's head, up to that start, runs from the exit state of the chunk before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventflow.llm.tokens import byte_characters, split_pieces, text_list, tokenizer
from eventflow.llm.words import blocks

CHUNKS = 4096
MAX_STATES = 120_000
MAX_LONGER = 25
NEVER = 2**31

State = tuple[tuple[bytes, int, int], ...]


class Transducer:
    """Transitions of a byte-level BPE tokenizer; step[state, byte] is -1 until it is compiled."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer(path)
        if self.tokenizer.lower:
            raise ValueError("the transducer needs a byte-level tokenizer without a normalizer")
        bytes_of = {c: b for b, c in byte_characters().items()}
        vocabulary = self.tokenizer.library.get_vocab(with_added_tokens=False)
        self.tokens = {
            bytes(bytes_of[c] for c in token): number
            for token, number in vocabulary.items()
            if token not in self.tokenizer.specials
        }
        self.text_of = {number: text for text, number in self.tokens.items()}
        self.longer: dict[bytes, list[int]] = {}
        for token, number in self.tokens.items():
            for k in range(1, len(token)):
                self.longer.setdefault(token[:k], []).append(number)
        self.ranks: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(self.tokenizer.merges):
            pair = vocabulary[left], vocabulary[right]
            self.ranks[pair] = rank
            self.made_of.setdefault(vocabulary[left + right], (rank, *pair))
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.alike: dict[tuple[bytes, tuple[int, ...]], int] = {}
        self.stand_ins: dict[tuple[bytes, int], int | None] = {}
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[State, int] = {}
        self.states: list[State] = []
        self.step = np.full((1024, 256), -1, dtype=np.int32)
        self.change = np.zeros((1024, 256), dtype=np.int16)
        self.number(((b"", -1, 0),))

    def number(self, state: State) -> int:
        """The number of a state, a new one if it hasn't any."""
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            if len(self.states) > len(self.step):
                self.step = np.concatenate([self.step, np.full_like(self.step, -1)])
                self.change = np.concatenate([self.change, np.zeros_like(self.change)])
        return self.numbers[state]

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of a token while BPE builds it, each with the rank of the merge that ends it."""
        if (token, side) not in self.edges:
            found, until = [(token, NEVER)], token
            while until in self.made_of:
                rank, *parts = self.made_of[until]
                until = parts[side]
                found.append((until, rank))
            self.edges[token, side] = found
        return self.edges[token, side]

    def follows(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens as they are when their texts stand together (-1: none before).

        It doesn't if a merge across the border comes while both of its parts stand there. Of
        two merges of one rank the left one comes first.
        """
        if (before, token) not in self.fits:
            if before < 0:
                ids = np.frombuffer(self.tokenizer.piece_ids(self.text_of[token]), dtype=np.uint32)
                fits = ids.tolist() == [token]
            else:
                fits = not any(
                    (rank := self.ranks.get((left, right))) is not None and rank < left_end and rank <= right_end
                    for left, left_end in self.edge(before, 1)
                    for right, right_end in self.edge(token, 0)
                )
            self.fits[before, token] = fits
        return self.fits[before, token]

    def stand_in(self, text: bytes, before: int) -> int | None:
        """A token that every longer token from text on tells as little from before; None if none can follow.

        It keeps states few. Where very many tokens begin with text, before stands for itself.
        """
        if len(self.longer[text]) > MAX_LONGER:
            return before
        if (text, before) not in self.stand_ins:
            can = tuple(token for token in self.longer[text] if self.follows(before, token))
            self.stand_ins[text, before] = self.alike.setdefault((text, can), before) if can else None
        return self.stand_ins[text, before]

    def compile(self, state: int, byte: int) -> None:
        """Fill in one transition."""
        grown = [(text + bytes([byte]), before, count) for text, before, count in self.states[state]]
        last, change = next(
            (self.tokens[text], count + 1)
            for text, before, count in grown
            if text in self.tokens and self.follows(before, self.tokens[text])
        )
        still_open = [
            (text, alike, count - change)
            for text, before, count in grown
            if text in self.longer and (alike := self.stand_in(text, before)) is not None
        ]
        after = self.number((*still_open, (b"", last, 0)))
        self.step[state, byte] = after
        self.change[state, byte] = change

    def advance(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one byte in each of many states: the new states and the changes of the token counts."""
        after = self.step[states, data]
        if (after < 0).any():
            for key in np.unique(states[after < 0].astype(np.int64) * 256 + data[after < 0]).tolist():
                self.compile(*divmod(key, 256))
            after = self.step[states, data]
        return after, self.change[states, data]

    def changes(self, data: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """The change of the token count at each byte; fresh marks the first byte of each piece."""
        if len(self.states) > MAX_STATES:
            self.clear()
        width = max(64, -(-len(data) // CHUNKS))
        rows = -(-len(data) // width)
        pad = rows * width - len(data)
        table = np.ascontiguousarray(np.pad(data, (0, pad)).reshape(rows, width).T)
        first = np.ascontiguousarray(np.pad(fresh, (0, pad), constant_values=True).reshape(rows, width).T)
        out = np.zeros((width, rows), dtype=np.int16)
        heads = np.where(first.any(axis=0), first.argmax(axis=0), width)
        states = np.zeros(rows, dtype=np.int32)
        for k in range(width):  # from each chunk's first piece start to its end
            live = slice(None) if k >= heads.max() else np.flatnonzero(heads <= k)
            entry = np.where(first[k, live], 0, states[live])
            states[live], out[k, live] = self.advance(entry, table[k, live])
        waiting = np.flatnonzero(heads > 0)
        while len(waiting):  # heads, from the exit of the chunk before; a chunk without a start waits for its own
            closed = heads[waiting - 1] < width
            now, waiting = waiting[closed], waiting[~closed]
            entry = states[now - 1]
            for k in range(int(heads[now].max())):
                live = heads[now] > k
                entry[live], out[k, now[live]] = self.advance(entry[live], table[k, now[live]])
            whole = heads[now] == width
            states[now[whole]] = entry[whole]
            heads[now] = 0
        return out.T.reshape(-1)[: len(data)]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        special = [i for i, text in enumerate(texts) if any(s in text for s in self.tokenizer.specials)]
        plain = list(texts)
        for i in special:
            plain[i] = ""
        pieces = split_pieces(plain, keep_spaces=True)
        counts = np.zeros(len(texts), dtype=np.int64)
        if len(pieces.starts):
            width = 1 + (pieces.codes >= 0x80) + (pieces.codes >= 0x800).astype(np.int64) + (pieces.codes >= 0x10000)
            at = np.concatenate([[0], np.cumsum(width)])
            data = np.frombuffer(pieces.joined.encode(), dtype=np.uint8)
            fresh = np.zeros(len(data), dtype=bool)
            fresh[at[pieces.starts]] = True
            total = np.concatenate([[0], np.cumsum(self.changes(data, fresh), dtype=np.int64)])
            edges = total[at[np.append(pieces.starts, len(pieces.codes))[pieces.offsets]]]
            counts = np.diff(edges)
        for i in special:
            counts[i] = len(self.tokenizer.library.encode(texts[i], add_special_tokens=False).ids)
        return counts


@cache
def transducer(path: str) -> Transducer:
    """The transducer of this Python process; its states serve all tasks that run in it."""
    return Transducer(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """Count the tokens of every text: (doc_id, n_bytes, n_tokens, over_limit).

    docs needs doc_id and text; other columns are ignored. A null text counts as empty, with 0
    bytes and 0 tokens. Repeated rows are counted each. over_limit says n_tokens > limit.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                texts = text_list(texts)
                counts = transducer(tokenizer_path).count(texts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(texts)),
                        "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
                        "n_tokens": pa.array(counts, pa.int64()),
                        "over_limit": pa.array(counts > limit),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
