"""Sketches whose coordinates agree as often as two sets overlap, filled in rounds of hashed bin placement.

Each round throws a set's members into the bins with a fresh hash, and a bin keeps the least value of the
first round that reaches it. Sets that still have an empty bin after as many rounds as bins send all
members to one bin a round, so every coordinate is filled.
"""

from __future__ import annotations

import numpy as np

from parkline.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def sketch_sets(members: np.ndarray, owner: np.ndarray, sets: int, bins: int) -> np.ndarray:
    """A row of ``bins`` coordinates for each of ``sets`` sets; member ``k`` belongs to the set ``owner[k]``.

    An empty set has the highest value in every coordinate.
    """
    out = np.full((sets, bins), np.uint64(2**64 - 1))
    flat, owner = out.reshape(-1), owner.astype(np.int64)
    for turn in range(2 * bins):
        if not len(members):
            break
        thrown = mix(members + np.uint64(int(_STEP) * (turn + 1) % 2**64))
        place = ((thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(flat, owner * bins + place, np.uint64(turn << 32) | (thrown & np.uint64(2**32 - 1)))
        open_sets = (out == np.uint64(2**64 - 1)).any(axis=1)
        left = open_sets[owner]
        members, owner = members[left], owner[left]
    return out


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each of ``bands`` groups of neighbouring coordinates; equal groups of equal place agree."""
    grouped = sketches.reshape(len(sketches), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), grouped.shape[:2]).copy()
    for column in range(grouped.shape[2]):
        keys = mix(keys * _STEP + grouped[:, :, column])
    return keys
