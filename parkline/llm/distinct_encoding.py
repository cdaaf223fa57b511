"""Encode texts by encoding each distinct piece once.

Byte-level vocabularies split a text before they merge, and some of the split points can be told from
the neighbouring bytes alone: where a blank follows a character that is not white space, and where an
ASCII punctuation mark follows an ASCII letter or digit. Texts are cut there, the distinct pieces are
encoded once, and the results are put together with array lookups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from parkline.llm.words import _BASE, _BLANK, _BYTE_VALUES, _INVERSE, mix, powers

PIECES_KEPT = 1_500_000
_ALL_VALUES = _BYTE_VALUES.copy()
_ALL_VALUES[_BLANK] = np.random.default_rng(5).integers(1, 2**63, int(_BLANK.sum()), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = True
_MARK &= ~_WORD
_WIDE_BLANKS = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WIDE_CODES = np.array(sorted(int.from_bytes(b, "big") for b in _WIDE_BLANKS), np.int64)


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the texts' pieces begin, ascending; together the pieces cover every byte."""
    begins = np.zeros(len(data), bool)
    before, after = data[:-1], data[1:]
    solid = ~_BLANK[before] & ((before < 28) | (before > 31))
    begins[1:] = (_BLANK[after] & solid) | (_MARK[after] & _WORD[before])
    wide = np.flatnonzero(begins[1:] & (before >= 128)) + 1
    if len(wide):
        last, second, third = (data[np.maximum(wide - k, 0)].astype(np.int64) for k in (1, 2, 3))
        two = (second << 8) | last
        begins[wide[np.isin(two, _WIDE_CODES) | np.isin((third << 16) | two, _WIDE_CODES)]] = False
    begins[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    return np.flatnonzero(begins)


class DistinctEncoder:
    """Encodes texts with ``encode``, which turns a list of distinct pieces into their ids, end to end,
    and the number of ids of each. At most ``kept`` pieces stay in memory between calls. ``cut`` finds
    where pieces begin, for vocabularies that are split by another rule."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kept: int = PIECES_KEPT,
                 cut: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_starts):
        self.encode, self.kept, self.cut = encode, kept, cut
        self._forget()

    def _forget(self) -> None:
        self.keys, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begins, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, counts = self.encode(pieces)
        codes = np.arange(len(self.begins) - 1, len(self.begins) - 1 + len(keys))
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.codes = np.insert(self.keys, at, keys), np.insert(self.codes, at, codes)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the bounds of each text in them."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        starts = self.cut(data, bounds)
        values = _ALL_VALUES[data]
        values *= powers(_BASE, len(data))
        keys = mix(np.add.reduceat(values, starts) * powers(_INVERSE, len(data))[starts])
        keys, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > self.kept:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            new = np.flatnonzero(~known)
            ends, raw = np.append(starts[1:], len(data)), data.tobytes()
            self._learn(keys[new], [raw[starts[i] : ends[i]].decode() for i in sample[new]])
            at = np.searchsorted(self.keys, keys)
        codes = self.codes[at][which]
        counts = self.begins[codes + 1] - self.begins[codes]
        sums = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(sums[-1]) + np.repeat(self.begins[codes] - sums[:-1], counts)]
        return ids, sums[np.searchsorted(starts, bounds)]
