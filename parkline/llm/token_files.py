"""Token ids of a whole collection, entropy-coded into files that are read block by block.

The files are Parquet, so Spark writes them to any store and commits them whole. A row is a block of
consecutive documents: their ids and lengths, the coded tokens, a checkpoint for each segment and a
checksum. Blocks are coded on their own with a frequency table that all share and that lies beside them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkline.llm.distinct_encoding import DistinctEncoder
from parkline.llm.entropy_coding import LANES, SEGMENT, FrequencyTable
from parkline.llm.words import text_slices

BLOCK_TOKENS = 4 * SEGMENT
_encoders: dict[str, DistinctEncoder] = {}


def _tokenizer_encoder(name: str) -> DistinctEncoder:
    """Encodes with a tokenizer file that Spark has brought to this machine, read once by each worker."""
    if name not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(name))
        tokenizer.encode_special_tokens = True  # a text that spells out an end mark does not end there

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

        _encoders[name] = DistinctEncoder(encode)
    return _encoders[name]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(place, before, key, n_tokens, tokens)`` of every document in ascending order of ``key``, nulls first.

    ``tokens`` holds little-endian 32-bit ids, ``end_id`` last; ``place`` grows with the order and
    ``before`` counts the ids in front of it in its range of keys, which one task encodes. Documents of equal key are ordered by their texts' hashes. A null text counts as empty.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _tokenizer_encoder(name), 0
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column("text")):
                ids, cuts = encoder(data, bounds)
                ids, cuts = np.insert(ids, cuts[1:], end_id), cuts + np.arange(len(cuts))
                packed = pa.Array.from_buffers(pa.large_binary(), end - row, [None, pa.py_buffer(cuts * 4), pa.py_buffer(ids.astype("<i4"))])
                yield pa.record_batch([batch.column("place")[row:end], pa.array(before + cuts[:-1]), batch.column("key")[row:end], pa.array(np.diff(cuts)), packed.cast(pa.binary())],
                                      ["place", "before", "key", "n_tokens", "tokens"])
                before += int(cuts[-1])

    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .repartitionByRange(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
               .sortWithinPartitions("key", F.xxhash64("text")).withColumn("place", F.monotonically_increasing_id()))
    kind = docs.schema[key].dataType.simpleString()
    return ordered.mapInArrow(encode, f"place long, before long, key {kind}, n_tokens long, tokens binary")


def token_counts(tokens: DataFrame) -> DataFrame:
    """``(id, count)`` of every id in ``tokens``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column("tokens"):
                seen = np.bincount(np.frombuffer(value.as_buffer(), "<i4"), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    return tokens.select("tokens").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def _frequency_table(spark: SparkSession, path: str) -> FrequencyTable:
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()  # as many rows as the vocabulary has ids
    return FrequencyTable(rows["id"].to_numpy(), rows["count"].to_numpy())


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (as :func:`tokenize` gives them) to the new folder ``path``."""
    spark = tokens.sparkSession
    token_counts(tokens).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(_frequency_table(spark, path))

    def block(places: list, before: int, keys: list, lengths: list, ids: np.ndarray) -> dict:
        parts = [shared.value.encode(ids[at : at + SEGMENT]) for at in range(0, len(ids), SEGMENT)]
        return {"place": places[0], "before": before, "keys": keys, "lengths": lengths, "n_tokens": len(ids),
                "words": b"".join(w.astype("<u4").tobytes() for w, _ in parts), "checkpoints": np.cumsum([0, *(len(w) for w, _ in parts)])[:-1].tolist(),
                "states": b"".join(s.astype("<u8").tobytes() for _, s in parts), "checksum": zlib.crc32(ids.astype("<i4").tobytes())}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("place", pa.int64()), ("before", pa.int64()), ("keys", pa.list_(key_type)), ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
                            ("words", pa.binary()), ("checkpoints", pa.list_(pa.int64())), ("states", pa.binary()), ("checksum", pa.int64())])
        places, keys, lengths, parts = [], [], [], []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pylist([block(places, first, keys, lengths, np.concatenate(parts))], schema)
            for gathered in (places, keys, lengths, parts):
                gathered.clear()
            return out

        held = first = 0
        for batch in batches:
            for place, before, key, n, value in zip(batch.column("place").to_pylist(), batch.column("before").to_pylist(), batch.column("key").to_pylist(), batch.column("n_tokens").to_pylist(), batch.column("tokens")):
                if places and (held + n > BLOCK_TOKENS or place != places[-1] + 1):
                    yield flush()
                    held = 0
                first = first if places else before
                places.append(place)
                keys.append(key)
                lengths.append(n)
                parts.append(np.frombuffer(value.as_buffer(), "<i4").copy())
                held += n
        if places:
            yield flush()

    kind = tokens.schema["key"].dataType.simpleString()
    key_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    tokens.mapInArrow(encode, f"place long, before long, keys array<{kind}>, lengths array<long>, n_tokens long, words binary, checkpoints array<long>, "
                              "states binary, checksum long").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(key, start, n_tokens, tokens)`` of every document in the files; ``start`` counts the ids before it.

    Raises an error for a block whose ids do not match its checksum.
    """
    shared = spark.sparkContext.broadcast(_frequency_table(spark, path))
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row] for name in batch.schema.names}
                words = np.frombuffer(r["words"].as_buffer(), "<u4")
                states = np.frombuffer(r["states"].as_buffer(), "<u8").reshape(-1, LANES)
                n = r["n_tokens"].as_py()
                ids = np.concatenate([shared.value.decode(min(SEGMENT, n - k * SEGMENT), words[at:], states[k]) for k, at in enumerate(r["checkpoints"].as_py())])
                if zlib.crc32(ids.astype("<i4").tobytes()) != r["checksum"].as_py():
                    raise ValueError(f"block {r['place']} does not match its checksum")
                cuts = np.concatenate([[0], np.cumsum(r["lengths"].values.to_numpy())])
                packed = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts * 4), pa.py_buffer(ids.astype("<i4"))])
                yield pa.record_batch([pa.array([r["place"].as_py() >> 33] * (len(cuts) - 1), pa.int64()), r["keys"].values, pa.array(r["before"].as_py() + cuts[:-1]), pa.array(np.diff(cuts)), packed.cast(pa.binary())],
                                      ["range", "key", "inside", "n_tokens", "tokens"])

    # A place's upper bits number its range of keys; there are as many ranges as the writer had partitions.
    sizes = blocks.groupBy(F.shiftright("place", 33).alias("range")).agg(F.sum("n_tokens").alias("total"))
    ranges = sizes.select("range", (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("ahead"))
    docs = blocks.mapInArrow(decode, f"range long, key {kind}, inside long, n_tokens long, tokens binary")
    return docs.join(F.broadcast(ranges), "range").select("key", (F.col("ahead") + F.col("inside")).alias("start"), "n_tokens", "tokens")
