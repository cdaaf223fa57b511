"""Byte-pair encoding of texts by a file of ranks, and its inverse, with DuckDB queries inside each task.

Spark deals out the texts; within a task the distinct words of a batch become token-position rows, and a
recursive query joins neighbouring tokens with the merge table and contracts each word's pairs of least
rank, from the left, until no pair is left to merge. Decoding joins ids with their bytes and
concatenates them in order. The words' results are kept for the task's next batches.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parkline.llm.distinct_encoding import DistinctEncoder
from parkline.llm.words import text_slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_AT_ONCE = 10_000
#: Encoded pieces of text that each worker keeps, and bytes of ids decoded at once: these bound its memory.
PIECES_KEPT = 400_000
DECODED_AT_ONCE = 1 << 19

CONTRACT = """
WITH RECURSIVE token(place, id) USING KEY (place) AS (
  SELECT place, id FROM start
  UNION ALL (
    WITH paired AS (
      SELECT place, id, lead(id) OVER w AS next_id, lead(place) OVER w AS next_place
      FROM recurring.token WHERE id >= 0 AND place >> 32 IN (SELECT place >> 32 FROM token)
      WINDOW w AS (ORDER BY place)),
    ranked AS (
      SELECT place, next_place, id = next_id AS twin, place >> 32 AS word, merged
      FROM paired JOIN merges ON id = first_id AND next_id = second_id
      WHERE place >> 32 = next_place >> 32),
    least AS (SELECT word, min(merged) AS merged FROM ranked GROUP BY word),
    best AS (SELECT place, next_place, merged, twin FROM ranked JOIN least USING (word, merged)),
    -- Pairs of equal tokens can overlap: of a run of them, every other one is contracted.
    runs AS (SELECT *, lag(next_place) OVER (ORDER BY place) IS DISTINCT FROM place AS opens FROM best WHERE twin),
    numbered AS (SELECT *, sum(opens::INT) OVER (ORDER BY place ROWS UNBOUNDED PRECEDING) AS run FROM runs),
    odd AS (SELECT *, row_number() OVER (PARTITION BY run ORDER BY place) % 2 = 1 AS taken FROM numbered),
    chosen AS (
      SELECT place, next_place, merged FROM best WHERE NOT twin
      UNION ALL SELECT place, next_place, merged FROM odd WHERE taken)
    SELECT unnest([place, next_place]), unnest([merged, -1]) FROM chosen))
SELECT (place >> 32)::INT AS word, id FROM token WHERE id >= 0 ORDER BY place
"""

DECODE = """
SELECT text, unhex(string_agg(bytes, '')) AS bytes
FROM (SELECT text, bytes FROM tokens JOIN vocabulary USING (id) ORDER BY place) GROUP BY text
"""


class Vocabulary:
    """A rank file's vocabulary, its merge table and the queries over them."""

    def __init__(self, path: str, pattern: str = SPLIT):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split = regex.compile(pattern)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self.db.register("given", pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "bytes": [t.hex() for t in self.ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS FROM given")
        self.encode = DistinctEncoder(self._encode_pieces, PIECES_KEPT)
        self.has_merges = False

    def _add_merges(self) -> None:
        """The merge table: every pair of tokens that together are a token. Decoding does without it."""
        merges = [(left, right, rank) for token, rank in self.ranks.items() for cut in range(1, len(token))
                  if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None]
        table = pa.table(dict(zip(("first_id", "second_id", "merged"), map(pa.array, np.array(merges, np.int32).reshape(-1, 3).T))))
        self.db.register("given", table)
        self.db.execute("CREATE TABLE merges AS FROM given")
        self.has_merges = True

    def _contract(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, end to end, and how many each word has."""
        if not self.has_merges:
            self._add_merges()
        lengths = np.array([len(word) for word in words])
        place = np.arange(lengths.sum()) + np.repeat((np.arange(len(words)) << 32) - np.cumsum(lengths) + lengths, lengths)
        self.db.register("start", pa.table({"place": place, "id": self.bytes[np.frombuffer(b"".join(words), np.uint8)]}))
        found = self.db.execute(CONTRACT).fetchnumpy()
        return found["id"], np.bincount(found["word"], minlength=len(words))

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words: dict[str, int] = {}
        numbers, counts = [], []
        for piece in pieces:
            parts = self.split.findall(piece)
            counts.append(len(parts))
            numbers += [words.setdefault(part, len(words)) for part in parts]
        known: dict[int, int] = {}
        raw = [word.encode() for word in words]
        for number, word in enumerate(raw):
            if (rank := self.ranks.get(word)) is not None:
                known[number] = rank
        ids, lengths = [np.fromiter(known.values(), np.int32, len(known))], [np.ones(len(known), np.int64)]
        order = list(known)
        rest = [number for number in range(len(raw)) if number not in known]
        for at in range(0, len(rest), WORDS_AT_ONCE):
            some = rest[at : at + WORDS_AT_ONCE]
            got = self._contract([raw[number] for number in some])
            order += some
            ids.append(got[0])
            lengths.append(got[1])
        flat, lengths = np.concatenate(ids), np.concatenate(lengths)
        begins, sizes = np.zeros(len(raw), np.int64), np.zeros(len(raw), np.int64)
        begins[order], sizes[order] = np.cumsum(lengths) - lengths, lengths
        numbers, counts = np.array(numbers, np.int64), np.array(counts, np.int64)
        taken = sizes[numbers]
        sums = np.concatenate([[0], np.cumsum(taken)])
        ids = flat[np.arange(sums[-1]) + np.repeat(begins[numbers] - sums[:-1], taken)]
        return ids, np.diff(sums[np.concatenate([[0], np.cumsum(counts)])])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        texts = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        self.db.register("tokens", pa.table({"text": texts, "place": np.arange(len(ids), dtype=np.int32), "id": ids}))
        found = self.db.sql(DECODE).to_arrow_table()
        out = [b""] * (len(bounds) - 1)
        for text, value in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            out[text] = value
        return out


_loaded: dict[tuple[str, str], Vocabulary] = {}


def _vocabulary(name: str, pattern: str) -> Vocabulary:
    """The vocabulary of a file that Spark has brought to this machine, read once by each worker."""
    if (name, pattern) not in _loaded:
        _loaded[name, pattern] = Vocabulary(SparkFiles.get(name), pattern)
    return _loaded[name, pattern]


def _ship(df: DataFrame, path: str) -> str:
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def _with(batch: pa.RecordBatch, rows: slice, **columns: pa.Array) -> pa.RecordBatch:
    part = batch.slice(rows.start, rows.stop - rows.start)
    kept = [(name, column) for name, column in zip(part.schema.names, part.columns) if name not in columns]
    return pa.RecordBatch.from_arrays([c for _, c in kept] + list(columns.values()), [n for n, _ in kept] + list(columns))


def _schema(df: DataFrame, **added: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name not in added] + [T.StructField(n, t) for n, t in added.items()])


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_slices(batch.column(text)):
            ids, cuts = vocabulary.encode(data, bounds)
            packed = pa.Array.from_buffers(pa.large_binary(), end - row, [None, pa.py_buffer(cuts * 4), pa.py_buffer(ids.astype("<i4"))])
            yield _with(batch, slice(row, end), n_tokens=pa.array(np.diff(cuts)), token_ids=packed.cast(pa.binary()))


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("token_ids").cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        ids = np.frombuffer(column.buffers()[2] or b"", "<i4", count=int(offsets[-1]) // 4) if len(column) else np.zeros(0, np.int32)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + DECODED_AT_ONCE, "right")) - 1)
            cuts = offsets[row : end + 1] // 4
            texts = vocabulary.decode(ids[cuts[0] : cuts[-1]], cuts - cuts[0])
            yield _with(batch, slice(row, end), decoded=pa.array(texts, pa.binary()))
            row = end


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", pattern: str = SPLIT) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids``, the ids of the whole text as little-endian 32-bit integers.

    ``ranks`` is a file of base64 tokens and ranks; words are the matches of ``pattern``. Special tokens
    are ordinary text. A null or empty text has no ids; columns of those two names are replaced.
    """
    name = _ship(docs, ranks)
    return docs.mapInArrow(lambda batches: _encoded(batches, _vocabulary(name, pattern), text),
                           _schema(docs, n_tokens=T.LongType(), token_ids=T.BinaryType()))


def decode_tokens(encoded: DataFrame, ranks: str, pattern: str = SPLIT) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``token_ids`` stand for; null ids stand for none."""
    name = _ship(encoded, ranks)
    return encoded.mapInArrow(lambda batches: _decoded(batches, _vocabulary(name, pattern)), _schema(encoded, decoded=T.BinaryType()))


def encode_and_decode(docs: DataFrame, ranks: str, text: str = "text", pattern: str = SPLIT) -> DataFrame:
    """What :func:`decode_tokens` gives of :func:`encode_texts`, in one pass: a task needs one worker and one vocabulary."""
    name = _ship(docs, ranks)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name, pattern)
        return _decoded(_encoded(batches, vocabulary, text), vocabulary)

    return docs.mapInArrow(both, _schema(docs, n_tokens=T.LongType(), token_ids=T.BinaryType(), decoded=T.BinaryType()))
