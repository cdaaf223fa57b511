"""Range asymmetric numeral coding of token ids with one static frequency table.

Ids are dealt round-robin to ``LANES`` coder states that share one stream of 32-bit words, so a step of
the coder is a few array operations on all lanes. A block is cut into segments; the checkpoint of each
(its place in the stream and the lanes' states) lets it be decoded without the others.
"""

from __future__ import annotations

import numpy as np

BITS = 20
LANES = 1024
SEGMENT = 256 * LANES
_LOW = np.uint64(1 << 31)
_WORD, _BITS = np.uint64(32), np.uint64(BITS)
_SLOTS = np.uint64((1 << BITS) - 1)


class FrequencyTable:
    """Shares of ``2 ** BITS`` slots in proportion to the ids' counts, at least one for each id counted."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = np.asarray(ids, np.int64)[order], np.asarray(counts, np.float64)[order]
        if len(self.ids) > 1 << BITS:
            raise ValueError("more distinct ids than slots")
        slots = np.ones(0, np.int64)
        if len(self.ids):
            spare = (1 << BITS) - len(self.ids)
            slots = 1 + np.floor(counts / counts.sum() * spare).astype(np.int64)
            slots[np.argmax(counts)] += (1 << BITS) - slots.sum()
        self.slots = slots.astype(np.uint64)
        self.starts = (np.cumsum(slots) - slots).astype(np.uint64)
        self.symbol_at = np.repeat(np.arange(len(slots), dtype=np.int32), slots)
        self.rank = np.zeros(int(self.ids.max(initial=-1)) + 1, np.int32)
        self.rank[self.ids] = np.arange(len(self.ids))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of one segment and the lanes' last states."""
        symbols, state, words = self.rank[ids], np.full(LANES, _LOW), []
        slots, starts = self.slots[symbols], self.starts[symbols]
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            share, begin = slots[at : at + LANES], starts[at : at + LANES]
            x = state[: len(share)]
            full = x >= share << np.uint64(63 - BITS)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
            over, rest = np.divmod(x, share)
            state[: len(share)] = (over << _BITS) + rest + begin
        return np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32), state

    def decode(self, count: int, words: np.ndarray, state: np.ndarray) -> np.ndarray:
        """The ``count`` ids of one segment."""
        state, read, symbols = state.copy(), 0, np.empty(count, np.int32)
        for at in range(0, count, LANES):
            x = state[: min(LANES, count - at)]
            slot = x & _SLOTS
            found = self.symbol_at[slot]
            symbols[at : at + LANES] = found
            x = self.slots[found] * (x >> _BITS) + slot - self.starts[found]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << _WORD) | words[read : read + len(short)]
            read += len(short)
            state[: len(x)] = x
        return self.ids[symbols].astype(np.int32)
