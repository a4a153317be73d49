"""Range asymmetric numeral system with one frequency table for all blocks (static rANS).

A block's numbers are dealt to lanes that are coded side by side, so numpy works on a whole row of
lanes at once. Checkpoints hold the lanes' states and the place in the words every so many
rows: decoding can begin at each of them, and so in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANES = 1024
CHECKPOINT_ROWS = 256
SCALE_BITS = 22
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)


class Table(NamedTuple):
    """Shares of the symbols, out of 2**SCALE_BITS, and the sum of those before each."""

    shares: np.ndarray
    before: np.ndarray
    symbols: np.ndarray


def make_table(counts: np.ndarray) -> Table:
    """Scale counts so that each symbol has a share of at least one; absent symbols can be coded too."""
    total = 1 << SCALE_BITS
    if len(counts) > total // 2:
        raise ValueError(f"{len(counts)} symbols are too many for {SCALE_BITS} bits")
    spare = total - len(counts)
    shares = 1 + (counts.astype(np.float64) * (spare / max(1, counts.sum()))).astype(np.int64)
    shares[np.argmax(shares)] += total - shares.sum()
    before = np.concatenate([[0], np.cumsum(shares)[:-1]])
    symbols = np.repeat(np.arange(len(counts), dtype=np.uint32), shares)
    return Table(shares.astype(np.uint64), before.astype(np.uint64), symbols)


class Block(NamedTuple):
    """Coded numbers: 32-bit words in reading order, and for each checkpoint the lanes' states and the next word."""

    n: int
    words: bytes
    states: bytes
    places: list[int]


def encode(ids: np.ndarray, table: Table) -> Block:
    """Code ids; the last row is filled up with symbol 0."""
    rows = -(-len(ids) // LANES)
    grid = np.zeros(rows * LANES, dtype=np.int64)
    grid[: len(ids)] = ids
    grid = grid.reshape(rows, LANES)
    state = np.full(LANES, LOWEST, dtype=np.uint64)
    bits, words, states = np.uint64(SCALE_BITS), [], []
    for row in range(rows - 1, -1, -1):
        share, before = table.shares[grid[row]], table.before[grid[row]]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> WORD, state)
        quotient = state // share
        state = (quotient << bits) + (state - quotient * share) + before
        if row % CHECKPOINT_ROWS == 0:
            states.append(state)
    words.reverse()
    places = np.concatenate([[0], np.cumsum([len(w) for w in words])])[:-1][::CHECKPOINT_ROWS] if rows else []
    joined = np.concatenate(words) if words else np.zeros(0, dtype="<u4")
    kept = np.concatenate(states[::-1]) if states else np.zeros(0, dtype=np.uint64)
    return Block(len(ids), joined.tobytes(), kept.astype("<u8").tobytes(), [int(p) for p in places])


def decode_from(block: Block, table: Table, checkpoint: int) -> np.ndarray:
    """The numbers from one checkpoint up to the next."""
    states = np.frombuffer(block.states, dtype="<u8").reshape(-1, LANES)
    words = np.frombuffer(block.words, dtype="<u4")
    state, place = states[checkpoint].astype(np.uint64), block.places[checkpoint]
    first = checkpoint * CHECKPOINT_ROWS
    rows = min(CHECKPOINT_ROWS, -(-block.n // LANES) - first)
    out = np.empty((rows, LANES), dtype=np.uint32)
    bits, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for row in range(rows):
        slot = state & mask
        symbol = table.symbols[slot]
        out[row] = symbol
        state = table.shares[symbol] * (state >> bits) + slot - table.before[symbol]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << WORD) | words[place : place + len(low)]
        place += len(low)
    return out.reshape(-1)[: block.n - first * LANES]


def decode(block: Block, table: Table) -> np.ndarray:
    """All numbers of a block."""
    parts = [decode_from(block, table, k) for k in range(len(block.places))]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
