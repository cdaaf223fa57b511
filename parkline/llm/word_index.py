"""A full-text index of a sequence of word ids that is searched in both directions.

Words are positive numbers and 0 separates passages. The index keeps the word before each suffix, in the
suffixes' order. The occurrences of a phrase are an interval in that order, and another one in the order of
the reversed sequence; a word in front of the phrase moves the first and narrows the second without a look
at the text. A phrase that goes on to the right lies inside the first interval.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def words_before_suffixes(sequence: np.ndarray, depth: int) -> np.ndarray:
    """The word before each suffix, the suffixes in the order of their first ``depth`` words."""
    rank, width = sequence.astype(np.int64), 1
    while width < depth:
        beyond = np.zeros(len(rank), np.int64)
        beyond[:-width] = rank[width:]
        rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + beyond, return_inverse=True)[1]
        width *= 2
    return sequence[np.argsort(rank, kind="stable") - 1]


@dataclass
class Phrases:
    """Phrases of one length: their words, and their intervals in the order of suffixes and in that of the reverse."""

    words: np.ndarray
    low: np.ndarray
    reverse_low: np.ndarray
    count: np.ndarray


class WordIndex:
    """Index of ``sequence``, which begins and ends with 0, for phrases of up to ``depth`` words."""

    def __init__(self, sequence: np.ndarray, depth: int):
        self.before = words_before_suffixes(sequence, depth)
        self.size = len(sequence)
        # A word's suffixes follow those of all lower words, in the order of the suffixes that they come before.
        rows = np.argsort(self.before, kind="stable")
        self.steps = self.before[rows].astype(np.int64) * self.size + rows

    def words(self) -> Phrases:
        """Every word of the sequence as a phrase."""
        counts = np.bincount(self.before)
        found = np.flatnonzero(counts)[1:] if len(counts) and counts[0] else np.flatnonzero(counts)
        low = (np.cumsum(counts) - counts)[found]
        return Phrases(found[:, None], low, low, counts[found])

    def extended(self, phrases: Phrases) -> Phrases:
        """Every phrase that has one more word in front of one of ``phrases``."""
        if not len(phrases.low):
            return Phrases(np.zeros((0, phrases.words.shape[1] + 1), np.int64), *[np.zeros(0, np.int64)] * 3)
        number = np.repeat(np.arange(len(phrases.low)), phrases.count)
        begins = np.cumsum(phrases.count) - phrases.count
        rows = np.arange(len(number)) - begins[number] + phrases.low[number]
        width = int(self.before.max()) + 1
        pairs, first, count = np.unique(number * width + self.before[rows], return_index=True, return_counts=True)
        number, word = pairs // width, pairs % width
        # In the reverse order, a phrase's occurrences are sorted by the word in front of them.
        passed = np.cumsum(count) - count
        reverse_low = phrases.reverse_low[number] + passed - begins[number]
        low = np.searchsorted(self.steps, word * self.size + phrases.low[number])
        kept = word > 0
        return Phrases(np.column_stack([word, phrases.words[number]])[kept], low[kept], reverse_low[kept], count[kept])


def inside(longer: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Which of the intervals that begin at ``low``, and do not overlap, holds each interval of longer phrases."""
    order = np.argsort(low)
    return order[np.searchsorted(low[order], longer, "right") - 1]
