"""Phrases whose words occur together far more often than apart, by language.

Texts are kept in shards, each with its words as numbers. Only where two neighbouring words occur together
often enough in the whole collection can a frequent phrase go on, so all other places end a passage. What is
left is indexed shard by shard; the index lists the phrases of each length with their counts and with those
that continue them to the left and to the right. Counts are summed up over all shards, and one shard writes
out each phrase that is frequent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkline.llm.shard_counts import compressed, expanded, with_totals
from parkline.llm.storing import stored
from parkline.llm.word_index import Phrases, WordIndex, inside
from parkline.llm.words import Words, mix, text_slices

SHARD_BYTES = 1 << 23
#: Characters that end a passage: ``.,;:!?`` and the line breaks from ``\\n`` to ``\\r``.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])


def _passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The texts' words in lower case as numbers from 1, with a 0 around every passage, and what they stand for."""
    broken = BREAKS[data]
    data = np.where(broken, np.uint8(10), data)
    words = Words(data, bounds)
    if not len(words.starts):
        return np.zeros(0, np.int64), []
    _, sample, ids = np.unique(words.hashes(fold_case=True), return_index=True, return_inverse=True)
    raw = data.tobytes()
    names = [raw[a:b].lower() for a, b in zip(words.starts[sample].tolist(), words.ends[sample].tolist())]
    passed = np.cumsum(broken)
    begins = np.ones(len(ids), bool)
    begins[1:] = passed[words.starts[1:]] != passed[words.ends[:-1] - 1]
    begins[words.first[:-1][words.counts > 0]] = True
    return np.append(np.insert(ids + 1, np.flatnonzero(begins), 0), 0), names


def _shards(docs: DataFrame, text: str, language: str) -> DataFrame:
    """Runs of texts of one language: their passages, their distinct words and how often each occurs."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text <> ''")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                for row, _, data, bounds in text_slices(own.column("text"), SHARD_BYTES):
                    ids, names = _passages(data, bounds)
                    if names:
                        yield pa.record_batch([own.column("row")[row : row + 1], pa.array([lang.as_py()]), pa.array([compressed(ids)], pa.binary()),
                                               pa.array([[name.decode() for name in names]]), pa.array([np.bincount(ids)[1:]])], ["shard", "lang", "ids", "words", "counts"])

    return stored(texts.mapInArrow(gather, "shard long, lang string, ids binary, words array<string>, counts array<long>"), "phrase-shards")


def _word_hashes(shard: dict) -> np.ndarray:
    """A hash for each of a shard's word numbers that depends on the word and the language."""
    _, offsets, data = shard["words"].values.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(shard["words"].values) + 1]
    hashes = Words(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]).hashes()
    return np.append(np.uint64(0), mix(hashes + np.uint64(zlib.crc32(shard["lang"].as_py().encode()))))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9FB21C651E98DF25) + right)


def _pairs(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's ids, the places where a pair of words begins, the pairs' distinct keys and which of them stands at each place."""
    ids, hashes = expanded(shard["ids"].as_py()).astype(np.int64), _word_hashes(shard)
    places = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    return ids, places, *np.unique(_joined(hashes[ids[places]], hashes[ids[places + 1]]), return_inverse=True)


def _frequent_passages(shards: DataFrame, n_words: int, least: int) -> DataFrame:
    """``shards`` with all passages cut between words that occur together fewer than ``least`` times."""

    def keys_of(shard: dict) -> tuple[np.ndarray, np.ndarray]:
        *_, keys, which = _pairs(shard)
        return keys, np.bincount(which, minlength=len(keys))

    # A pair that is taken for another only leaves more to index.
    answered, totals = with_totals(shards, keys_of, n_words, min(64, (max(n_words, 1) << 14).bit_length()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                ids, places, keys, which = _pairs(shard)
                frequent = np.zeros(len(ids), bool)
                frequent[places[(totals(keys, shard["answers"])[0] >= least)[which]]] = True
                stays = frequent.copy()
                stays[1:] |= frequent[:-1]
                if stays.any():
                    ids = np.insert(np.where(stays, ids, 0), np.flatnonzero(stays & ~frequent) + 1, 0)
                    ids = ids[np.append(True, (ids[1:] > 0) | (ids[:-1] > 0))]
                    used, ids = np.unique(np.concatenate([[0], ids, [0]]), return_inverse=True)
                    words = shard["words"].values.take(pa.array(used[1:] - 1))
                    yield pa.record_batch([batch.column("shard")[row : row + 1], batch.column("lang")[row : row + 1], pa.array([compressed(ids)], pa.binary()),
                                           pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)], ["shard", "lang", "ids", "words"])

    return stored(answered.where("answers IS NOT NULL").mapInArrow(cut, "shard long, lang string, ids binary, words array<string>"), "frequent-passages")


def _all_phrases(shard: dict, most_words: int) -> tuple[list[Phrases], np.ndarray]:
    """A shard's phrases of one word, of two words, and so on, and the keys of all of two words and more."""
    index, hashes = WordIndex(expanded(shard["ids"].as_py()).astype(np.int64), most_words), _word_hashes(shard)
    found, keys = [index.words()], []
    while len(found) < most_words:
        found.append(index.extended(found[-1]))
        key = hashes[found[-1].words[:, 0]]
        for column in found[-1].words.T[1:]:
            key = _joined(key, hashes[column])
        keys.append(key)
    return found, np.concatenate(keys)


def count_phrases(docs: DataFrame, least: int = 100, most_words: int = 5, text: str = "text", language: str = "lang") -> tuple[DataFrame, DataFrame]:
    """``(lang, word, count)`` of every word, and ``(lang, phrase, n_words, count, extended)`` of every phrase
    of two to ``most_words`` words that occurs ``least`` times or more within passages.

    ``extended`` is true if a phrase of at most ``most_words`` words that holds this one is as frequent.
    Texts of no language count as of the language ``und``; null and empty texts have no words.
    """
    shards = _shards(docs, text, language)
    words = shards.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("count"))
    total = shards.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    passages = _frequent_passages(shards.select("shard", "lang", "ids", "words"), total, least)

    def keys_of(shard: dict) -> tuple[np.ndarray, np.ndarray]:
        found, keys = _all_phrases(shard, most_words)
        return keys, np.concatenate([phrases.count for phrases in found[1:]])

    answered, totals = with_totals(passages, keys_of, total)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                found, keys = _all_phrases(shard, most_words)
                cuts = np.cumsum([len(phrases.count) for phrases in found[1:]])[:-1]
                counts, speaks = (np.split(part, cuts) for part in totals(keys, shard["answers"]))
                names = np.array(["", *shard["words"].as_py()], object)
                for k, phrases in enumerate(found[1:]):
                    extended = np.zeros(len(phrases.count), bool)
                    if k + 1 < len(counts):
                        longer = found[k + 2]
                        # Where a longer phrase is as frequent, every shard that holds the shorter one holds both.
                        for whole, low in ((longer.low, phrases.low), (longer.reverse_low, phrases.reverse_low)):
                            part = inside(whole, low)
                            extended[part[counts[k + 1] == counts[k][part]]] = True
                    told = np.flatnonzero(speaks[k] & (counts[k] >= least))
                    texts = [" ".join(line) for line in names[phrases.words[told]].tolist()]
                    yield pa.record_batch([pa.array([shard["lang"].as_py()] * len(told), pa.string()), pa.array(texts, pa.string()), pa.array(np.full(len(told), k + 2, np.int32)),
                                           pa.array(counts[k][told]), pa.array(extended[told])], ["lang", "phrase", "n_words", "count", "extended"])

    return words, stored(answered.mapInArrow(write, "lang string, phrase string, n_words int, count long, extended boolean"), "phrases")


def rank_phrases(words: DataFrame, phrases: DataFrame, most: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's first ``most`` phrases that no longer phrase replaces.

    A phrase that occurs ``a`` times is cut in two; parts that occur ``l`` and ``r`` times among ``n`` words
    give the score ``1000 * a * n / (l * r)``, rounded down. The lowest-scoring cut counts, the first of equal ones.
    """
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    least = phrases.agg(F.min("count")).scalar()  # parts are as frequent as the whole
    parts = words.where(F.col("count") >= least).select("lang", F.col("word").alias("part"), "count").union(phrases.select("lang", "phrase", "count"))
    cut = phrases.where("NOT extended").select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("_w"), F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("_w", 1, F.col("k")), " ").alias("_left"), F.array_join(F.expr("slice(_w, k + 1, size(_w))"), " ").alias("_right"))
    for side, count in (("_left", "l"), ("_right", "r")):
        cut = cut.join(parts.select("lang", F.col("part").alias(side), F.col("count").alias(count)), ["lang", side])
    score = F.expr("(CAST(1000 * a AS DECIMAL(19,0)) * CAST(n AS DECIMAL(19,0))) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    scored = cut.join(sizes, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
