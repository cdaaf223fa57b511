"""Removal of word passages that occur more than once in a collection.

Short windows, the anchors, are hashed only where a word's place modulo ``PERIOD`` lies in a difference
cover: for any two places some offset below the period puts both into the cover, so two equal passages of
``window`` words always share an anchor. Only around anchors found again are the full windows hashed and
compared, so that every match is extended to its exact ends. Equal hashes of 96 bits count as equal words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkline.llm.words import Words, mix, text_slices, window_hashes

PERIOD = 21
COVER = np.isin(np.arange(PERIOD), (0, 1, 4, 14, 16))
_SECOND_BASE = 0xA0761D6478BD642F
#: Anchors only choose what is compared in full, so 48 bits of their hashes do: of 10^12 anchors one in 300 is chosen in vain.
_ANCHOR_BITS = np.uint64(2**64 - 2**16)


def _places(words: Words) -> np.ndarray:
    return np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts)


def _rows(batch: pa.RecordBatch, row: int, text: np.ndarray, place: np.ndarray, hashes: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    """A row for each window. Of windows that are equal within the slice, one goes on to be compared with
    others; the rest get hashes of their own, so that no hash has many rows. A row's ``spot`` holds 32 more
    bits of the hash, the place, and in its last bit whether the window is already known to be repeated."""
    order = np.lexsort((more, hashes))
    same = (hashes[order][1:] == hashes[order][:-1]) & (more[order][1:] == more[order][:-1])
    known, spare = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    known[order[1:][same]] = known[order[:-1][same]] = True
    spare[order[1:][same]] = True
    hashes = np.where(spare, mix(hashes + np.uint64(0x9E3779B97F4A7C15) * (np.arange(len(hashes), dtype=np.uint64) + np.uint64(row + 1))), hashes)
    spot = (more << np.uint64(32)) | (place.astype(np.uint64) << np.uint64(1)) | known.astype(np.uint64)
    return pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(spot.view(np.int64)), batch.column("_id").take(pa.array(text + row))], ["hash", "spot", "_id"])


def _found_again(df: DataFrame, windows: Callable, name: str) -> DataFrame:
    """``(_id, name)``: by text, the places of the windows that occur again anywhere."""
    rows = df.mapInArrow(windows, "hash long, spot long, _id long")
    # Sorted by spot, windows that agree in all bits of their hashes are neighbours.
    order = Window.partitionBy("hash").orderBy("spot")
    rows = rows.withColumns({"_before": F.lag("spot").over(order), "_after": F.lead("spot").over(order)})
    again = "spot & 1 = 1 OR shiftright(spot, 32) = shiftright(_before, 32) OR shiftright(spot, 32) = shiftright(_after, 32)"
    return rows.where(again).groupBy("_id").agg(F.collect_list(F.expr("int(shiftright(spot & 4294967295, 1))")).alias(name))


def _marked(lists: pa.Array, row: int, end: int, words: Words) -> np.ndarray:
    """Which of the slice's words stand at a listed place of their text."""
    part = lists[row:end]
    marks = np.zeros(len(words.starts) + 1, bool)
    counts = np.array([len(p) if p.is_valid else 0 for p in part])
    marks[np.repeat(words.first[:-1], counts) + part.flatten().to_numpy(zero_copy_only=False)] = True
    return marks[:-1]


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by single spaces.

    Every word in a run of ``window`` words that also starts anywhere else, in the same text too, is
    removed. Null texts have no words; rows that are equal in ``key`` and text repeat each other. The new
    columns replace those of the same names; all others stay.
    """
    docs = docs.drop(*{"n_words", "n_removed", "kept_text"} - {text, key})
    short, names = window - PERIOD + 1, docs.columns
    if short < 1:
        raise ValueError(f"a window has at least {PERIOD} words")
    # A whole number that tells the rows apart is the shortest name for a text.
    whole = docs.schema[key].dataType.simpleString() in ("bigint", "int") and docs.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty()
    keyed = docs.withColumn("_id", F.col(key).cast("long") if whole else F.xxhash64(key, text)).where("_id IS NOT NULL")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column("_text")):
                words = Words(data, bounds)
                place, number = _places(words), np.repeat(np.arange(end - row), words.counts)
                hashes = window_hashes(words.hashes(), short) & _ANCHOR_BITS
                taken = np.flatnonzero(COVER[place[: len(hashes)] % PERIOD] & (place[: len(hashes)] + short <= words.counts[number[: len(hashes)]]) & (words.counts[number[: len(hashes)]] >= window))
                yield _rows(batch, row, number[taken], place[taken], hashes[taken], np.zeros(len(taken), np.uint64))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column(text)):
                words = Words(data, bounds)
                place, number = _places(words), np.repeat(np.arange(end - row), words.counts)
                # A window holds the anchors that start in its first PERIOD words.
                seen = np.concatenate([[0], np.cumsum(_marked(batch.column("anchors"), row, end, words))])
                hashes = words.hashes()
                full = window_hashes(hashes, window)
                begin = np.arange(len(full))
                taken = np.flatnonzero((seen[begin + PERIOD] > seen[begin]) & (place[begin] + window <= words.counts[number[begin]]))
                yield _rows(batch, row, number[taken], place[taken], full[taken], window_hashes(hashes, window, _SECOND_BASE)[taken])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_columns = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n in names]
            for row, end, data, bounds in text_slices(batch.column(text)):
                words = Words(data, bounds)
                cover = np.zeros(len(words.starts) + 1, np.int64)
                begin = np.flatnonzero(_marked(batch.column("repeated"), row, end, words))
                cover[begin] += 1
                cover[begin + window] -= 1
                kept = np.cumsum(cover[:-1]) == 0
                raw, texts = data.tobytes(), []
                for t in range(end - row):
                    split, mask = raw[bounds[t] : bounds[t + 1]].split(), kept[words.first[t] : words.first[t + 1]]
                    texts.append(b" ".join(split if mask.all() else compress(split, mask)))
                left = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
                yield pa.RecordBatch.from_arrays([c[row:end] for _, c in kept_columns] + [pa.array(words.counts), pa.array(words.counts - left), pa.array(texts, pa.binary()).cast(pa.string())],
                                                 [n for n, _ in kept_columns] + ["n_words", "n_removed", "kept_text"])

    anchored = _found_again(keyed.select("_id", F.col(text).alias("_text")), anchors, "anchors")
    # Both joins with the texts read the same shuffled rows: without the filter on _id, which is never null,
    # Spark would add one to the first join alone and shuffle the texts twice.
    repeated = _found_again(keyed.join(anchored, "_id", "left").where("anchors IS NOT NULL"), around, "repeated")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return keyed.join(repeated, "_id", "left").mapInArrow(remove, f"{schema}, n_words long, n_removed long, kept_text string")
