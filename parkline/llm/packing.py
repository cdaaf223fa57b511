"""Packing of tokenized documents into sequences of a fixed size.

Only how many pieces there are of each length matters, and there are no more lengths than a sequence has
places. From these counts a plan is made: the longest piece left opens a sequence, and what is missing is
looked up among the sums of one, two and three lengths still to be had, so that sequences fill exactly.
While no such sum fits, the longest piece that does is added. A combination is used as often as its lengths
allow. Pieces are numbered within their length and take the places that the plan has for them.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkline.llm.storing import stored
from parkline.llm.token_files import _tokenizer_encoder
from parkline.llm.words import text_slices

#: Tables of up to so many rows of three numbers are sent to every executor; larger ones are joined by a shuffle.
MOST_BROADCAST = 1_000_000


class Lengths:
    """How many pieces of each length are left, and which sums one, two and three of them give."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, np.int64)
        #: By number of pieces and sum, how many combinations of lengths there are.
        self.sums = np.zeros((4, size + 1), np.int64)
        self.sums[0, 0] = 1
        for length, count in counts.items():
            self.left[length] = count
            for k in (1, 2, 3):
                self.sums[k, length:] += self.sums[k - 1, : size + 1 - length]

    def take(self, length: int, count: int = 1) -> None:
        self.left[length] -= count
        if not self.left[length]:
            for k in (3, 2, 1):
                self.sums[k, length:] -= self.sums[k - 1, : len(self.left) - length]

    def longest(self, most: int) -> int:
        """The greatest length left of at most ``most``, or 0."""
        found = np.flatnonzero(self.left[: most + 1])
        return int(found[-1]) if len(found) else 0

    def exactly(self, total: int, pieces: int) -> list[int] | None:
        """So many pieces of the given total length, the longest possible first."""
        if not pieces:
            return None if total else []
        if total < pieces or not self.sums[pieces, total]:
            return None
        for length in np.flatnonzero((self.left[: total + 1] > 0) & (self.sums[pieces - 1, total::-1] > 0))[::-1].tolist():
            self.left[length] -= 1  # a length counts as often as there are pieces
            rest = self.exactly(total - length, pieces - 1)
            self.left[length] += 1
            if rest is not None:
                return [length, *rest]
        return None


def packing_plan(counts: dict[int, int], size: int) -> tuple[pd.DataFrame, int]:
    """Where pieces go, by length and number within the length, and how many sequences there are.

    Pieces of ``length`` from number ``first`` on take ``each`` places a sequence, from ``offset`` on, in
    the sequences from ``sequence`` on.
    """
    lengths, used, rows, sequences = Lengths(counts, size), Counter(), [], 0
    while longest := lengths.longest(size):
        held, gap = [], size
        while gap and longest:
            held.append(longest)
            lengths.take(longest)
            gap -= longest
            rest = next((found for pieces in (1, 2, 3) if (found := lengths.exactly(gap, pieces))), None) if gap else None
            if rest:
                for length in rest:
                    lengths.take(length)
                held += rest
                break
            longest = lengths.longest(gap)
        each, offset = Counter(held), 0
        times = 1 + min(int(lengths.left[length]) // count for length, count in each.items())
        for length, count in each.items():
            if times > 1:
                lengths.take(length, count * (times - 1))
            rows.append((length, used[length], count, sequences, offset))
            used[length] += count * times
            offset += length * count
        sequences += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"], dtype=np.int64).sort_values(["length", "first"]), sequences


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int, text: str = "text", columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of ``docs`` with ``piece``, ``start``, ``length`` and ``tokens`` of every piece of at most
    ``size`` ids; ``part`` and ``nth`` number the pieces of a length. The table is written, so that they stay."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    kept = docs.select(F.col(text).alias("_text"), F.struct(*columns).alias("named"))
    named = kept.schema["named"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = _tokenizer_encoder(name), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column("_text")):
                ids, cuts = encoder(data, bounds)
                ids, cuts = np.insert(ids, cuts[1:], end_id), cuts + np.arange(len(cuts))
                pieces = -(-np.diff(cuts) // size)
                owner = np.repeat(np.arange(end - row), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begins = np.append(cuts[owner] + piece * size, len(ids))
                length = np.diff(begins)
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                nth = np.empty(len(order), np.int64)
                nth[order] = np.arange(len(order)) - first
                nth += seen[length]
                seen += np.bincount(length, minlength=size + 1)
                tokens = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(begins * 4), pa.py_buffer(ids.astype("<i4"))])
                yield pa.record_batch([batch.column("named")[row:end].take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(piece * size), pa.array(length),
                                       tokens.cast(pa.binary()), pa.array(np.full(len(owner), part)), pa.array(nth)], ["named", "piece", "start", "length", "tokens", "part", "nth"])

    made = kept.mapInArrow(cut, f"named {named}, piece int, start long, length long, tokens binary, part long, nth long")
    return stored(made.select("named.*", "piece", "start", "length", "tokens", "part", "nth"), "pieces")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, text: str = "text", columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` with every piece's ``piece``, ``start``, ``length``, ``tokens``, ``sequence_id`` and ``offset``.

    A document is its ids and ``end_id``; a null text counts as empty. Documents longer than ``size`` are
    cut into pieces of that size, the last of which may be shorter. Pieces fill a sequence from offset 0 on
    without gaps. Repeated rows are packed each for itself.
    """
    spark = docs.sparkSession
    pieces = cut_documents(docs, tokenizer, size, end_id, text, columns)
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("count"))
    ahead = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ahead = stored(by_part.select("part", "length", "count", ahead.alias("ahead")), "piece-counts")
    counts = {row["length"]: row["count"] for row in ahead.groupBy("length").agg(F.sum("count").alias("count")).collect()}  # at most ``size`` rows
    plan = spark.sparkContext.broadcast({name: column.to_numpy() for name, column in packing_plan(counts, size)[0].items()})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        p = plan.value
        key = lambda length, number: (length << 48) | number
        at = np.searchsorted(key(p["length"], p["first"]), key(length.to_numpy(), number.to_numpy()), "right") - 1
        beyond = number.to_numpy() - p["first"][at]
        return pd.DataFrame({"sequence_id": p["sequence"][at] + beyond // p["each"][at], "offset": p["offset"][at] + beyond % p["each"][at] * p["length"][at]})

    ahead = ahead.drop("count")
    if ahead.count() <= MOST_BROADCAST:
        ahead = F.broadcast(ahead)
    placed = pieces.join(ahead, ["part", "length"]).withColumn("_place", place("length", F.col("ahead") + F.col("nth")))
    return placed.select(*columns, "piece", "start", "length", "tokens", "_place.sequence_id", "_place.offset")
