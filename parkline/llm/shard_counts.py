"""How often keys occur in a whole collection, told to every shard that holds them.

A shard is a row with the words of a run of texts. Rows with one key each would outweigh the texts many
times, so a shard sends its distinct keys in blocks, one for each part of the key space. A part sums up
what all shards have sent and answers each with the totals of its keys, in the order in which it sent them.
For every key it names one of the shards that hold it, the lowest, which may speak for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_KEYS = 2_000_000
_WIDE = 8


def compressed(numbers: np.ndarray, width: int = 4) -> bytes:
    """Whole numbers below ``256 ** width``. Bytes of equal weight stand together, where they compress well."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(numbers).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def expanded(data: bytes, width: int = 4) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    out = np.zeros((count, 8), np.uint8)
    if count:
        out[:, :width] = np.frombuffer(pa.decompress(data[8:], count * width, "zstd", asbytes=True), np.uint8).reshape(width, count).T
    return out.view("<u8").ravel()


def _in_parts(keys: np.ndarray, parts: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which keys are sent, and, in that order, their parts and what is compared of them."""
    keys = keys >> np.uint64(64 - bits)
    part, rest = keys % np.uint64(parts), keys // np.uint64(parts)
    order = np.lexsort((rest, part))
    return order, part[order].astype(np.int64), rest[order]


def with_totals(shards: DataFrame, keys_of: Callable[[dict], tuple[np.ndarray, np.ndarray]], n_keys: int, bits: int = 64) -> tuple[DataFrame, Callable]:
    """``shards`` with ``answers``, and a function that reads them.

    ``keys_of`` gives a shard's distinct keys, unsigned 64-bit hashes, and their counts there; ``shards``
    has a number ``shard`` of its own for each row. ``totals(keys, answers)`` gives the keys' totals over all
    shards, and whether this shard is the lowest that holds each. ``n_keys`` is about how many keys all shards hold; there are as many parts as keep each in memory. Only the first ``bits`` of keys are compared: of ``n``
    keys, one in ``2 ** bits / n`` shares its total with another.
    """
    spark = shards.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_keys // PART_KEYS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                keys, counts = keys_of(shard)
                order, part, rest = _in_parts(keys, parts, bits)
                counts = counts[order]
                begins = np.flatnonzero(np.diff(part, prepend=-1))
                spans = list(zip(begins.tolist(), [*begins[1:].tolist(), len(part)]))
                yield pa.record_batch([pa.array(part[begins]), pa.array([shard["shard"].as_py()] * len(spans), pa.int64()),
                                       # Ascending keys are told by their distances, which are small.
                                       pa.array([compressed(np.diff(rest[a:b], prepend=np.uint64(0)), _WIDE) for a, b in spans], pa.binary()),
                                       pa.array([compressed(counts[a:b]) for a, b in spans], pa.binary())], ["part", "shard", "keys", "counts"])

    def answer(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("shard")
        keys = [np.cumsum(expanded(value.as_py(), _WIDE), dtype=np.uint64) for value in blocks["keys"]]
        _, lowest, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        sums = np.zeros(int(which.max()) + 1, np.int64)
        np.add.at(sums, which, np.concatenate([expanded(value.as_py()) for value in blocks["counts"]]).astype(np.int64))
        cuts, answers = np.cumsum([0, *map(len, keys)]).tolist(), 2 * sums[which]
        answers[lowest] += 1
        totals = [compressed(answers[a:b], _WIDE) for a, b in zip(cuts, cuts[1:])]
        return pa.table([blocks["shard"], blocks["part"], pa.array(totals, pa.binary())], ["shard", "part", "totals"])

    def totals(keys: np.ndarray, answers: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        order, _, _ = _in_parts(keys, parts, bits)
        out = np.zeros(len(keys), np.int64)
        if len(keys):
            blocks = sorted(answers.as_py(), key=lambda block: block["part"])
            out[order] = np.concatenate([expanded(block["totals"], _WIDE) for block in blocks]).astype(np.int64)
        return out >> 1, (out & 1) == 1

    sent = shards.mapInArrow(send, "part long, shard long, keys binary, counts binary")
    answered = sent.groupBy("part").applyInArrow(answer, "shard long, part long, totals binary")
    answers = answered.groupBy("shard").agg(F.collect_list(F.struct("part", "totals")).alias("answers"))
    return shards.join(answers, "shard", "left"), totals
