"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers encode every text with a space in front of it. Where tokens of both end at the same byte
and both go on with a token that begins with a space, the text is cut into windows. A window's alignment
depends on its ids alone, so it is worked out once for both sides' ids and then looked up. Within a window, tokens that
end together are linked, and the tokens up to a link form a group.

Texts that are null or empty, and texts whose tokens do not spell them out (a tokenizer may replace
characters), have no tokens here.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkline.llm.distinct_encoding import DistinctEncoder
from parkline.llm.storing import stored
from parkline.llm.words import mix, powers, text_slices

ALIGNMENTS_KEPT = 300_000
PIECES_KEPT = 600_000
#: Texts and ids are worked on in runs of about so many bytes, whose arrays take a few dozen times as much memory.
TEXT_BYTES, IDS_BYTES = 1 << 18, 1 << 20
#: Id pairs that make up this share of all links are looked up in a table of at most ``1 / LEAST_SHARE`` rows.
LEAST_SHARE = 1e-6
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
_SPACE, _NEWLINE = 32, 10
_vocabularies: dict[str, Vocabulary] = {}


class Shapes:
    """How many bytes each of a tokenizer's ids stands for, and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.size = len(tokens)
        #: How ids are stored: in 16 bits each where all of them fit.
        self.kind = "<u2" if self.size <= 1 << 16 else "<i4"
        self.lengths = np.array([*map(len, tokens), 0])
        self.spaced = np.array([*(t[:1] == b" " for t in tokens), False])


class Vocabulary:
    """A tokenizer's ids: the bytes of each, and an encoder for texts that begin with a space.

    ``encode`` gives the id ``size``, which has no bytes, for pieces that their tokens do not spell out.
    """

    def __init__(self, tokens: list[bytes], encode_pieces, cut=None):
        self.size, self.shapes = len(tokens), Shapes(tokens)

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [ids if b"".join([tokens[i] for i in ids]) == piece.encode() else [self.size] for piece, ids in zip(pieces, encode_pieces(pieces))]
            return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

        self.encode = DistinctEncoder(encode, PIECES_KEPT, **({"cut": cut} if cut else {}))


def _byte_level_bytes() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the
    others for the characters from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def byte_level_vocabulary(path: str) -> Vocabulary:
    """The byte-level vocabulary of a ``tokenizers`` file; its special tokens' strings are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    byte = _byte_level_bytes()
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    tokens = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]
    return Vocabulary(tokens, lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])


def piece_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a ``sentencepiece`` file that puts a space before a text and spells unknown characters in bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    space = model.piece_to_id("▁")
    # No token goes on past a space, and where none holds a line break, none goes on past that either.
    by_line = not any(b"\n" in token for i, token in enumerate(tokens) if not model.is_byte(i))
    if any(b" " in token.lstrip(b" ") for token in tokens):
        raise ValueError("this vocabulary has tokens of several words")

    def cut(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        begins = np.zeros(len(data), bool)
        begins[1:] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        if by_line:
            begins |= data == _NEWLINE
        begins[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
        return np.flatnonzero(begins)

    def encode(pieces: list[str]) -> list[list[int]]:
        # The model adds the first space itself; a piece that begins with a line break does not have it.
        found = model.encode([piece[1:] if piece[0] == " " else piece for piece in pieces], num_threads=1)
        return [([space] if piece == " " else ids) if piece[0] == " " else ids[1:] for piece, ids in zip(pieces, found)]

    return Vocabulary(tokens, encode, cut)


def read_vocabulary(path: str) -> Vocabulary:
    return byte_level_vocabulary(path) if path.endswith(".json") else piece_vocabulary(path)


def _vocabulary(name: str) -> Vocabulary:
    """The vocabulary in a file that Spark has brought to this machine, read once by each worker."""
    if name not in _vocabularies:
        _vocabularies[name] = read_vocabulary(SparkFiles.get(name))
    return _vocabularies[name]


def _forget_vocabularies() -> None:
    """Free what this worker keeps for encoding; the work that follows needs only the ids' shapes."""
    _vocabularies.clear()


def _packed(ids: np.ndarray, cuts: np.ndarray, kind: str) -> pa.Array:
    """One binary value for each text: its ids, little-endian, as ``Shapes.kind`` says."""
    ids = ids.astype(kind)
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts * ids.itemsize), pa.py_buffer(ids)]).cast(pa.binary())


def _unpacked(values: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    width = np.dtype(kind).itemsize
    return np.frombuffer(data or b"", kind)[offsets[0] // width : offsets[-1] // width], (offsets - offsets[0]) // width


def _only(ids: np.ndarray, cuts: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the good texts, and the bounds of all texts in them."""
    counts = np.diff(cuts)
    return ids[np.repeat(good, counts)], np.concatenate([[0], np.cumsum(counts * good)])


def encode_twice(docs: DataFrame, first: str, second: str, text: str = "text", columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of ``docs`` with ``row``, a number of its own for each row, and ``first_ids`` and
    ``second_ids``, both tokenizers' ids in 16 or 32 bits each (``Shapes.kind``). The table is written, so that its numbers stay.

    ``first`` and ``second`` are tokenizer files: byte-level ``.json`` or ``sentencepiece`` ``.model``.
    """
    context = docs.sparkSession.sparkContext
    for path in (first, second):
        context.addFile(path)
    names = [os.path.basename(first), os.path.basename(second)]
    kept = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("_text"), F.struct(*columns).alias("named"))
    named = kept.schema["named"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [_vocabulary(name) for name in names]
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column("_text"), TEXT_BYTES):
                good = np.diff(bounds) > 0
                data, bounds = np.insert(data, bounds[:-1], _SPACE), bounds + np.arange(len(bounds))
                found = [side.encode(data, bounds) for side in sides]
                for side, (ids, cuts) in zip(sides, found):
                    good[np.searchsorted(cuts, np.flatnonzero(ids == side.size), "right") - 1] = False
                yield pa.record_batch([batch.column("row")[row:end], batch.column("named")[row:end], *(_packed(*_only(*f, good), side.shapes.kind) for side, f in zip(sides, found))],
                                      ["row", "named", "first_ids", "second_ids"])

    encoded = kept.mapInArrow(encode, f"row long, named {named}, first_ids binary, second_ids binary")
    return stored(encoded.select("row", "named.*", "first_ids", "second_ids"), "two-encodings")


class Links:
    """Tokens of both sides that end at the same byte, in a run of texts that all tokens spell out."""

    def __init__(self, sides: tuple[Shapes, Shapes], batch: pa.RecordBatch):
        (self.a, self.cuts_a), (self.b, self.cuts_b) = (_unpacked(batch.column(name), side.kind) for name, side in zip(("first_ids", "second_ids"), sides))
        ends = [np.cumsum(side.lengths[ids]) for side, ids in zip(sides, (self.a, self.b))]
        marks = [np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, bool) for _ in ends]
        for mark, end in zip(marks, ends):
            mark[end] = True
        #: The linked tokens' places among all tokens of either side.
        self.at_a, self.at_b = np.flatnonzero(marks[1][ends[0]]), np.flatnonzero(marks[0][ends[1]])
        self.cuts = np.searchsorted(self.at_a, self.cuts_a)
        after = [np.append(side.spaced[ids], True)[at + 1] for side, ids, at in zip(sides, (self.a, self.b), (self.at_a, self.at_b))]
        #: The links that end a window.
        self.anchors = np.flatnonzero(after[0] & after[1])


def _window_keys(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    values = (mix(ids.astype(np.uint64) + np.uint64(1)) | np.uint64(1)) * powers(_BASE, len(ids))
    return np.add.reduceat(values, starts) * powers(_INVERSE, len(ids))[starts]


class Alignments:
    """The groups of the windows seen so far, as ``a1,a2|b1;a3|b2,b3``, by a hash of both sides' ids."""

    def __init__(self):
        self.keys, self.groups = np.zeros(0, np.uint64), np.zeros(0, object)

    def of(self, links: Links) -> list[bytes]:
        """Each text's groups."""
        if not len(links.anchors):
            return [b""] * (len(links.cuts) - 1)
        last = links.at_a[links.anchors], links.at_b[links.anchors]
        begin = [np.append(0, side[:-1] + 1) for side in last]
        keys, sample, which = np.unique(mix(_window_keys(links.a, begin[0])) + _window_keys(links.b, begin[1]), return_index=True, return_inverse=True)
        if len(self.keys) > ALIGNMENTS_KEPT:
            self.__init__()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            first = np.append(0, links.anchors[:-1] + 1)
            groups = np.empty(len(new), object)
            groups[:] = self._work_out(links, *(part[sample[new]].tolist() for part in (begin[0], begin[1], first, links.anchors)))
            self.keys, self.groups = np.insert(self.keys, at[new], keys[new]), np.insert(self.groups, at[new], groups)
        # Every text ends with an anchor, since the next one begins with a space.
        cuts = np.searchsorted(links.anchors, links.cuts).tolist()
        groups = self.groups[np.searchsorted(self.keys, keys)][which].tolist()
        return [b";".join(groups[a:b]) for a, b in zip(cuts, cuts[1:])]

    @staticmethod
    def _work_out(links: Links, begin_a: list[int], begin_b: list[int], first: list[int], last: list[int]) -> list[bytes]:
        out, at_a, at_b = [], links.at_a.tolist(), links.at_b.tolist()
        a, b = ([str(i) for i in ids.tolist()] for ids in (links.a, links.b))
        for from_a, from_b, link, anchor in zip(begin_a, begin_b, first, last):
            groups = []
            for k in range(link, anchor + 1):
                groups.append(",".join(a[from_a : at_a[k] + 1]) + "|" + ",".join(b[from_b : at_b[k] + 1]))
                from_a, from_b = at_a[k] + 1, at_b[k] + 1
            out.append(";".join(groups).encode())
        return out


def align(encoded: DataFrame, first: str, second: str) -> DataFrame:
    """Every row that :func:`encode_twice` gives, with ``n_a``, ``n_b``, ``n_groups`` and ``groups`` in place of the ids.

    ``groups`` lists the ids of either side, group by group, as ``a1,a2|b1;a3|b2,b3``; it is empty for a
    row without tokens.
    """
    sides = read_vocabulary(first).shapes, read_vocabulary(second).shapes
    kept = [field for field in encoded.schema if field.name not in ("first_ids", "second_ids")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_vocabularies()
        known = Alignments()
        for batch in _small(batches, IDS_BYTES // 2):
            links = Links(sides, batch)
            yield pa.record_batch([*(batch.column(field.name) for field in kept), *(pa.array(np.diff(cuts)) for cuts in (links.cuts_a, links.cuts_b, links.cuts)),
                                   pa.array(known.of(links), pa.binary()).cast(pa.string())], [*(field.name for field in kept), "n_a", "n_b", "n_groups", "groups"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return encoded.mapInArrow(work, f"{schema}, n_a long, n_b long, n_groups long, groups string")


def _small(batches: Iterator[pa.RecordBatch], most: int = IDS_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of ids; a longer row stands alone."""
    for batch in batches:
        ends = np.cumsum([len(value.as_buffer()) if value.is_valid else 0 for value in batch.column("first_ids")])
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + most, "right")))
            yield batch.slice(row, end - row)
            row = end


def _pairs(links: Links, width: int) -> np.ndarray:
    """Each link as one number: the first side's id times ``width``, and the second side's."""
    return links.a[links.at_a].astype(np.int64) * width + links.b[links.at_b]


def count_links(encoded: DataFrame, first: str, second: str, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(row, n_links, n_best, count_sum)`` of every row that :func:`encode_twice` gives.

    An id pair's count is the number of links that hold it in all rows. ``count_sum`` sums the counts of a
    row's links; ``n_best`` is how many of them have the highest count that any pair with their second id
    has. ``least_share`` moves work between lookups and a join and changes no result.
    """
    spark = encoded.sparkSession
    sides = read_vocabulary(first).shapes, read_vocabulary(second).shapes
    ids = encoded.select("row", "first_ids", "second_ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_vocabularies()
        held, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _small(batches):
            pairs, times = np.unique(_pairs(Links(sides, batch), sides[1].size), return_counts=True)
            held, which = np.unique(np.concatenate([held, pairs]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, times]), len(held)).astype(np.int64)
            if len(held) > 2_000_000:
                yield pa.record_batch([pa.array(held), pa.array(counts), pa.array(held % sides[1].size)], ["pair", "count", "second"])
                held, counts = held[:0], counts[:0]
        if len(held):
            yield pa.record_batch([pa.array(held), pa.array(counts), pa.array(held % sides[1].size)], ["pair", "count", "second"])

    counts = ids.mapInArrow(count, "pair long, count long, second long").groupBy("pair", "second").agg(F.sum("count").alias("count"))
    best = F.max("count").over(Window.partitionBy("second"))
    counts = stored(counts.select("pair", "count", (F.col("count") == best).alias("best")), "link-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    least = max(1.0, least_share * total)
    rows = counts.where(F.col("count") >= least).toPandas().sort_values("pair")  # at most 1 / least_share rows
    frequent = spark.sparkContext.broadcast((rows["pair"].to_numpy(np.int64), rows["count"].to_numpy(np.int64), rows["best"].to_numpy(bool)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers, highest = frequent.value
        for batch in _small(batches):
            links = Links(sides, batch)
            pairs, n = _pairs(links, sides[1].size), batch.num_rows
            owner = np.repeat(np.arange(n), np.diff(links.cuts))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums, bests = np.zeros(n + 1, np.int64), np.bincount(owner[found][highest[at[found]]], minlength=n)
            running = np.concatenate([[0], np.cumsum(np.where(found, numbers[at], 0) if len(known) else np.zeros(len(pairs), np.int64))])
            sums = running[links.cuts[1:]] - running[links.cuts[:-1]]
            # One row sums up the pairs known here; each of the others has a row of its own, to be joined.
            yield pa.record_batch([batch.column("row"), pa.nulls(n, pa.int64()), pa.array(np.diff(links.cuts)), pa.array(bests.astype(np.int64)), pa.array(sums)],
                                  ["row", "pair", "n_links", "n_best", "count_sum"])
            rare = np.flatnonzero(~found)
            if len(rare):
                none = pa.array(np.zeros(len(rare), np.int64))
                yield pa.record_batch([batch.column("row").take(pa.array(owner[rare])), pa.array(pairs[rare]), none, none, none], ["row", "pair", "n_links", "n_best", "count_sum"])

    looked_up = ids.mapInArrow(look_up, "row long, pair long, n_links long, n_best long, count_sum long")
    joined = looked_up.join(counts.where(F.col("count") < least), "pair", "left")
    return joined.groupBy("row").agg(
        F.sum("n_links").alias("n_links"), F.sum(F.col("n_best") + F.coalesce(F.col("best").cast("long"), F.lit(0))).alias("n_best"),
        F.sum(F.col("count_sum") + F.coalesce("count", F.lit(0))).alias("count_sum"))
