"""Vectorized words and word hashes of Arrow text columns, shared by the operators on word sequences.

A word is a maximal run of characters other than the ASCII blanks (space and ``\\t`` to ``\\r``).
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[_BLANK] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2^64; kept for the next call."""
    if len(_powers.get(base, ())) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Words of consecutive texts. Word ``w`` is ``data[starts[w]:ends[w]]``; text ``d`` has the words
    ``first[d]`` up to but excluding ``first[d + 1]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~_BLANK[data]
        inner = solid[1:-1]
        begins, stops = inner & ~solid[:-2], inner & ~solid[2:]
        filled = bounds[:-1][bounds[1:] > bounds[:-1]]
        begins[filled] = inner[filled]
        stops[filled[1:] - 1] = inner[filled[1:] - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data]
        values *= powers(_BASE, len(values))
        return mix(np.add.reduceat(values, self.starts) * powers(_INVERSE, len(values))[self.starts])


def window_hashes(words: np.ndarray, length: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes, texts' ends disregarded."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(np.uint64(base), len(words)), out=sums[1:])
    back = powers(np.uint64(pow(base, -1, 1 << 64)), len(words))
    return mix((sums[length:] - sums[:-length]) * back[: len(words) - length + 1])


def text_slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``most`` bytes (a longer text stands alone).

    Yields first row, end row, the run's UTF-8 bytes and its texts' bounds in them.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
