"""Groups of documents that share most of their word shingles.

Documents with equal shingle sets form one class. Classes are sketched, and classes whose sketches agree
in a band meet in a bucket. Each bucket's members are first compared with its least one; only members
that are not yet connected are then compared among themselves, in pairs of blocks, where sizes and sketches
rule most pairs out. Every link is confirmed on the full sets, and no pair leaves a task but links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkline.llm.components import connected_components
from parkline.llm.similarity_sketch import band_keys, sketch_sets
from parkline.llm.storing import stored
from parkline.llm.words import Words, mix, text_slices, window_hashes

BANDS, BAND_WIDTH = 24, 4
BLOCK = 500


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of consecutive texts, ascending within each, and the number of the text of each.

    A text of fewer words than a shingle has them all as its one shingle; one without words has none.
    """
    found = Words(data, bounds)
    hashes, text = found.hashes(fold_case=True), np.repeat(np.arange(len(bounds) - 1), found.counts)
    shingles = window_hashes(hashes, words)
    inside = text[: len(shingles)] == text[words - 1 :] if len(shingles) else np.zeros(0, bool)
    short = np.flatnonzero((found.counts > 0) & (found.counts < words))
    whole = np.array([window_hashes(hashes[found.first[t] : found.first[t + 1]], found.counts[t])[0] for t in short], np.uint64)
    shingles, text = np.concatenate([shingles[inside], whole]), np.concatenate([text[: len(inside)][inside], short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new]


def _sketched(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    kind = docs.schema[key].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column("text")):
                sets = end - row
                shingles, owner = shingle_sets(data, bounds, words)
                sketches = sketch_sets(shingles, owner, sets, BANDS * BAND_WIDTH)
                sums = [np.zeros(sets, np.uint64), np.zeros(sets, np.uint64)]
                for k, total in enumerate(sums):
                    np.add.at(total, owner, mix(shingles + np.uint64(k + 1)))
                bands = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(sketches, BANDS).view(np.int64).reshape(-1)), BANDS)
                marks = mix(sketches).astype(np.uint8)
                yield pa.record_batch(
                    [batch.column("key")[row:end], batch.column("text_hash")[row:end], pa.array(np.bincount(owner, minlength=sets)),
                     *(pa.array(total.view(np.int64)) for total in sums), bands.cast(pa.list_(pa.int64())), pa.array([m.tobytes() for m in marks], pa.binary())],
                    ["key", "text_hash", "n_shingles", "set_a", "set_b", "bands", "marks"])

    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).mapInArrow(
        sketch, f"key {kind}, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>, marks binary")


def _with_sets(sampled: DataFrame, words: int) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column("text")):
                shingles, owner = shingle_sets(data, bounds, words)
                shingles = shingles[np.lexsort((shingles.view(np.int64), owner))]
                cuts = np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32)
                yield pa.record_batch([batch.column("node")[row:end], pa.ListArray.from_arrays(pa.array(cuts), pa.array(shingles.view(np.int64)))], ["node", "shingles"])

    return sampled.select("node", "text").mapInArrow(shingle, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """The pairs whose sets' intersection is at least ``share`` percent of their union."""
    a, b = (sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}")) for name in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(100 * common >= share * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _links_between(members: pd.DataFrame, share: int) -> pd.DataFrame:
    """Links that join the components of one pair of blocks, enough to connect all that links connect.

    Sizes and sketches tell which pairs can be linked; these are compared on their full sets, in the first
    bucket in which they meet.
    """
    first, second = members[members["side"] == 0], members[members["side"] == 1]
    if not len(second):
        second = first
    marks = np.frombuffer(b"".join(second["marks"]), np.uint8).reshape(len(second), -1)
    nodes, sets, bands = second["node"].to_numpy(), second["shingles"].to_list(), np.stack(second["bands"].to_list())
    band = int(np.flatnonzero(bands[0] == members["bucket"].iloc[0])[0])
    names, parts = np.unique(np.concatenate([second["component"], first["component"]]), return_inverse=True)
    parts, own_parts = parts[: len(second)].copy(), parts[len(second) :].copy()
    sizes = np.array([len(s) for s in sets])
    # A linked pair's sketches agree in fewer places than this about once in a million times.
    least = marks.shape[1] * share / 100 - 4.8 * (marks.shape[1] * share / 100 * (1 - share / 100)) ** 0.5
    out = []
    for k, (node, own, own_marks, own_bands) in enumerate(zip(first["node"], first["shingles"], first["marks"], first["bands"])):
        fits = np.flatnonzero((parts != own_parts[k]) & (100 * np.minimum(sizes, len(own)) >= share * np.maximum(sizes, len(own))))
        fits = fits[(marks[fits] == np.frombuffer(own_marks, np.uint8)).sum(axis=1) >= least]
        fits = fits[(bands[fits] == own_bands).argmax(axis=1) == band]
        for other in fits.tolist():
            if parts[other] != own_parts[k]:
                at = np.minimum(np.searchsorted(own, sets[other]), len(own) - 1)
                common = int((own[at] == sets[other]).sum())
                if 100 * common >= share * (len(own) + sizes[other] - common):
                    out.append((min(node, nodes[other]), max(node, nodes[other])))
                    old, new = parts[other], own_parts[k]
                    parts[parts == old] = new
                    own_parts[own_parts == old] = new
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, share: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` of every row of ``docs``.

    Two texts are linked if the sets of their shingles of ``words`` words, A-Z taken as a-z, have
    ``share`` percent of their union in common; ``component_id`` is the least key that links lead to, and
    the row with that key is kept. Null texts and texts without words are linked with nothing.
    A link on the very threshold is missed about three times in a million.
    """
    sketched = stored(_sketched(docs, key, text, words), "sketches")
    classes = stored(sketched.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("key").alias("least_key"), F.min(F.struct("key", "text_hash", "n_shingles", "bands", "marks")).alias("sample"))
               .select("set_a", "set_b", "least_key", "sample.*").withColumn("node", F.monotonically_increasing_id()), "classes")

    banded = classes.select("node", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("members")).where("members > 1")
    met = stored(banded.join(buckets, "bucket"), "buckets")
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    sampled = classes.join(met.select("node").distinct(), "node", "left_semi").select("node", F.col("key").alias("k"), F.col("text_hash").alias("h"))
    sampled = texts.join(sampled, (F.col("text_hash") == F.col("h")) & F.col("key").eqNullSafe(F.col("k")))
    sets = stored(_with_sets(sampled, words).dropDuplicates(["node"]), "shingles")

    links = stored(_confirmed(met.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct(), sets, share), "links")
    found = connected_components(links)
    placed = met.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    torn = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    rest = placed.where("members > 2").join(torn, "bucket").join(classes.select("node", "marks", "bands"), "node").join(sets, "node")
    more = _block_pairs(rest).groupBy("bucket", "one", "other").applyInPandas(lambda members: _links_between(members, share), "a long, b long")
    found = connected_components(links.union(more))

    named = classes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least_key").alias("component_id"))
    named = named.join(least, "component").select("set_a", "set_b", "component_id")
    return (sketched.select("key", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .select(F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deal each bucket's members to blocks and repeat them for every pair of blocks, on the side they take."""
    blocks: Column = F.ceil(F.col("members") / BLOCK)
    block = F.pmod(F.xxhash64("node"), blocks)
    others = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda o: F.struct(
        F.least(o, block).alias("one"), F.greatest(o, block).alias("other"), (block > o).cast("int").alias("side")))
    return members.withColumn("_pair", F.explode(others)).select("bucket", "_pair.*", "node", "component", "shingles", "marks", "bands")
