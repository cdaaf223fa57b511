"""A factorisation machine that scores texts by hashed words, figures of their structure and metadata.

Every feature has a weight and a short vector; each pair of features adds the product of its vectors. By
the identity ``sum of products over pairs = (square of the sum - sum of the squares) / 2`` a text is
scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkline.llm.words import Words, text_slices, window_hashes

BUCKETS = 1 << 14
FACTORS = 8
FIGURES = 9
SAMPLE = 10_000
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3


def features(data: np.ndarray, bounds: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, number and value of every feature, ascending by text.

    Hashed words have the share of the text's words as value, scaled to length one; figures are ratios and
    logarithms. ``length`` is the metadata: the stored number of characters, or a number that is not one.
    """
    texts, words = len(bounds) - 1, Words(data, bounds)
    hashes, owner = words.hashes(), np.repeat(np.arange(len(bounds) - 1), words.counts)
    cells, counts = np.unique(owner * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    text = cells // BUCKETS
    value = counts / np.sqrt(np.bincount(text, counts.astype(float) ** 2, texts))[text]
    size = np.maximum(np.diff(bounds), 1)
    kinds = np.bincount(np.repeat(np.arange(texts), np.diff(bounds)) * 4 + _KINDS[data], minlength=texts * 4).reshape(texts, 4) / size[:, None]
    n = np.maximum(words.counts, 1)
    windows = window_hashes(hashes, 3)
    windows = (windows ^ (owner[: len(windows)].astype(np.uint64) << np.uint64(40)))[owner[: len(windows)] == owner[2:]] if len(windows) else windows
    distinct_windows = np.bincount(owner[:-2][owner[:-2] == owner[2:]][np.unique(windows, return_index=True)[1]], minlength=texts)
    figures = np.stack([
        np.log1p(words.counts), np.bincount(owner, words.ends - words.starts, texts) / n / 10, kinds[:, 1], kinds[:, 2], kinds[:, 3],
        np.bincount(text, minlength=texts) / n, distinct_windows / np.maximum(words.counts - 2, 1), np.log1p(np.nan_to_num(np.maximum(length, 0))), np.isnan(length),
    ], axis=1)
    text = np.concatenate([text, np.repeat(np.arange(texts), FIGURES)])
    number = np.concatenate([cells % BUCKETS, np.tile(np.arange(FIGURES) + BUCKETS, texts)])
    value = np.concatenate([value, figures.reshape(-1)])
    order = np.argsort(text, kind="stable")
    return text[order], number[order], value[order]


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    middle: np.ndarray
    spread: np.ndarray

    @classmethod
    def new(cls, seed: int = 0) -> FactorisationMachine:
        return cls(0.0, np.zeros(BUCKETS + FIGURES), np.random.default_rng(seed).normal(0, 0.01, (BUCKETS + FIGURES, FACTORS)), np.zeros(FIGURES), np.ones(FIGURES))

    def scaled(self, number: np.ndarray, value: np.ndarray) -> np.ndarray:
        figure = np.maximum(number - BUCKETS, 0)
        return np.where(number >= BUCKETS, np.clip((value - self.middle[figure]) / self.spread[figure], -5, 5), value)

    def margins(self, text: np.ndarray, number: np.ndarray, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text and its summed vectors; every text has features, in ascending order."""
        begins = np.searchsorted(text, np.arange(texts))
        parts = self.factors[number] * value[:, None]
        sums = np.add.reduceat(parts, begins)
        pairs = 0.5 * (sums**2 - np.add.reduceat(parts**2, begins)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[number] * value, begins) + pairs, sums

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 12, rate: float = 0.05, decay: float = 1e-4, seed: int = 0) -> None:
        """Learn from (numbers, values) of each text by gradient steps over small groups of texts."""
        figures = np.stack([value[-FIGURES:] for _, value in rows])
        self.middle, self.spread = figures.mean(axis=0), figures.std(axis=0) + 1e-6
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        random = np.random.default_rng(seed)
        steps = np.full(len(self.weights), 1e-6), np.full(self.factors.shape, 1e-6)
        for _ in range(passes):
            for some in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
                number = np.concatenate([rows[i][0] for i in some])
                text = np.repeat(np.arange(len(some)), [len(rows[i][0]) for i in some])
                value = self.scaled(number, np.concatenate([rows[i][1] for i in some]))
                margin, sums = self.margins(text, number, value, len(some))
                error = (1 / (1 + np.exp(-margin)) - labels[some]) / len(some)
                self.bias -= rate * error.sum()
                used, at = np.unique(number, return_inverse=True)
                weights = np.bincount(at, error[text] * value) + decay * self.weights[used]
                slopes = (error[text] * value)[:, None] * (sums[text] - self.factors[number] * value[:, None])
                factors = np.stack([np.bincount(at, slope) for slope in slopes.T], axis=1) + decay * self.factors[used]
                for parameters, gradient, past in ((self.weights, weights, steps[0]), (self.factors, factors, steps[1])):
                    past[used] += gradient**2
                    parameters[used] -= rate * gradient / np.sqrt(past[used])


def _featured(docs: DataFrame) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column("text")):
                text, number, value = features(data, bounds, batch.column("length")[row:end].to_numpy(zero_copy_only=False).astype(float))
                cuts = pa.array(np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32))
                yield pa.record_batch([batch.column("label")[row:end], pa.ListArray.from_arrays(cuts, pa.array(number.astype(np.int32))), pa.ListArray.from_arrays(cuts, pa.array(value.astype(np.float32)))],
                                      ["label", "numbers", "values"])

    return docs.select("label", "text", "length").mapInArrow(extract, "label int, numbers array<int>, values array<float>")


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", length: str = "n_chars", sample: int = SAMPLE, seed: int = 0) -> FactorisationMachine:
    """Learn from at most ``sample`` of ``labels(key, label)``, picked by a seeded hash; 1 is good, 0 is not.

    Labels that are null or name no document are left out. Without labels every text scores one half.
    """
    picked = labels.where("label IS NOT NULL").orderBy(F.xxhash64(F.lit(seed), key), key, "label").limit(sample)
    rows = _featured(docs.join(F.broadcast(picked), key).select("label", F.col(text).alias("text"), F.col(length).cast("double").alias("length"))).toArrow().to_pandas()
    model = FactorisationMachine.new(seed)
    if len(rows):
        model.fit(list(zip(rows["numbers"], rows["values"].map(lambda v: v.astype(float)))), rows["label"].to_numpy(float), seed=seed)
    return model


def score(docs: DataFrame, model: FactorisationMachine, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text is a good one. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [name for name in docs.columns if name not in (text, "score")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column("_text")):
                found, number, value = features(data, bounds, batch.column("_length")[row:end].to_numpy(zero_copy_only=False).astype(float))
                margin, _ = shared.value.margins(found, number, shared.value.scaled(number, value), end - row)
                yield pa.RecordBatch.from_arrays([batch.column(name)[row:end] for name in names] + [pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))], [*names, "score"])

    schema = ", ".join([*(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in names), "score double"])
    return docs.select(*names, F.col(text).alias("_text"), F.col(length).cast("double").alias("_length")).mapInArrow(rate, schema)
