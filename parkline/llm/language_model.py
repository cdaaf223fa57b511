"""Stupid-backoff scores of documents under the word sequences of a whole collection.

Every run of up to ``order`` words is counted in the whole collection: tables of counts, partitioned by the
runs' hashes, are joined to the runs of each shard of documents, and the scores of a document's words are
summed up. A document is scored by what the others hold: its own occurrences are taken off every count.

A word scores ``c(context, word) / c(context)`` with the longest context of up to ``order - 1`` words after
which others have it; each word that the context is shortened by costs a factor of ``BACKOFF``. Without any
context a word scores its share of the others' words. A mark before the first word counts as a word there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkline.llm.shard_counts import compressed, expanded, with_totals
from parkline.llm.storing import stored
from parkline.llm.words import Words, mix, text_slices, window_hashes

BACKOFF = 0.4
ORDER = 3
SHARD_BYTES = 1 << 22
#: Of so many runs of words, one shares its count with another.
SHARED = 1 << 16
#: Bytes by which words are told apart.
WORD_BYTES = 6
START = np.uint64(0x2545F4914F6CDD1D)


def _shards(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Runs of documents: their keys, their numbers of words, and all words as numbers in a list of hashes."""
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column("text"), SHARD_BYTES):
                words = Words(data, bounds)
                distinct, ids, counts = np.unique(words.hashes(), return_inverse=True, return_counts=True)
                # Frequent words get low numbers, which compress best.
                order = np.argsort(-counts, kind="stable")
                ids = np.argsort(order)[ids]
                keys = pa.ListArray.from_arrays(pa.array([0, end - row], pa.int32()), batch.column("key")[row:end])
                yield pa.record_batch([batch.column("row")[row : row + 1], keys, pa.array([len(ids)], pa.int64()), pa.array([compressed(words.counts)], pa.binary()),
                                       pa.array([compressed(distinct[order] >> np.uint64(64 - 8 * WORD_BYTES), WORD_BYTES)], pa.binary()), pa.array([compressed(ids)], pa.binary())],
                                      ["shard", "keys", "n_words", "lengths", "words", "ids"])

    return stored(texts.mapInArrow(gather, f"shard long, keys array<{kind}>, n_words long, lengths binary, words binary, ids binary"), "word-shards")


class Runs:
    """The word sequences of a shard, each text's first word with a mark before it.

    ``at[k]`` holds, for every place, which of the distinct ``keys`` the run of ``k + 1`` words is that ends
    there; it is -1 where the text has not had so many words.
    """

    def __init__(self, shard: dict, order: int):
        self.lengths = expanded(shard["lengths"].as_py()).astype(np.int64)
        words = expanded(shard["words"].as_py(), WORD_BYTES)[expanded(shard["ids"].as_py()).astype(np.int64)]
        filled = np.flatnonzero(self.lengths)
        before = (np.cumsum(self.lengths) - self.lengths)[filled]
        self.words = np.insert(words, before, START)
        self.text = np.insert(np.repeat(np.arange(len(self.lengths)), self.lengths), before, filled)
        self.place = np.arange(len(self.words)) - np.repeat(before + np.arange(len(filled)), self.lengths[filled] + 1)
        hashes, where = [], []
        for k in range(order):
            ends = np.flatnonzero(self.place >= k)
            runs = mix(self.words) if k == 0 else window_hashes(self.words, k + 1)
            hashes.append(runs[ends - k])
            where.append(ends)
        self.keys, which, self.counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        self.at = np.full((order, len(self.words)), -1)
        for at, ends, part in zip(self.at, where, np.split(which, np.cumsum([*map(len, where)])[:-1])):
            at[ends] = part

    def own(self, k: int) -> np.ndarray:
        """How often the run that ends at each place occurs in its own text."""
        cell = self.text * (len(self.keys) + 1) + self.at[k] + 1
        _, which, times = np.unique(cell, return_inverse=True, return_counts=True)
        return times[which]

    def scores(self, totals: np.ndarray, n_words: int) -> np.ndarray:
        """Each text's sum of the logarithms of its words' scores; ``totals`` belong to ``keys``."""
        if not len(self.words):
            return np.zeros(len(self.lengths))
        others = [np.where(at >= 0, totals[at] - self.own(k), 0) for k, at in enumerate(self.at)]
        scored = np.flatnonzero(self.place > 0)
        rest = np.maximum(n_words - self.lengths[self.text[scored]], 1)
        score = np.log(np.maximum(others[0][scored], 0.5) / rest)
        for k in range(1, len(self.at)):
            seen, context = others[k][scored], others[k - 1][scored - 1]
            longer = self.at[k][scored] >= 0
            score = np.where(seen > 0, np.log(np.maximum(seen, 1) / np.maximum(context, 1)), score + np.where(longer, np.log(BACKOFF), 0))
        return np.bincount(self.text[scored], score, len(self.lengths))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """``(key, n_words, log_score, mean_log_score)`` of every row of ``docs``.

    ``log_score`` sums the natural logarithms of the words' scores; a word that no other document holds
    counts as half an occurrence. Null texts and texts without words have the sum 0 and a null mean.
    Repeated rows count as documents of their own. ``order`` is the longest run of words that is counted.
    """
    shards = _shards(docs, key, text)
    total = shards.agg(F.sum("n_words")).first()[0] or 0

    def keys_of(shard: dict) -> tuple[np.ndarray, np.ndarray]:
        runs = Runs(shard, order)
        return runs.keys, runs.counts

    n_keys = max(total * order, 1)
    answered, totals = with_totals(shards, keys_of, n_keys, min(64, (n_keys * SHARED).bit_length()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                runs = Runs(shard, order)
                yield pa.record_batch([shard["keys"].values, pa.array(runs.lengths), pa.array(runs.scores(totals(runs.keys, shard["answers"])[0], total).astype(float))],
                                      ["key", "n_words", "log_score"])

    scored = answered.mapInArrow(score, f"key {docs.schema[key].dataType.simpleString()}, n_words long, log_score double")
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.select(F.col("key").alias(key), "n_words", "log_score", mean.alias("mean_log_score"))
