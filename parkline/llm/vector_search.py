"""Exact search for the vectors of highest inner product, with blocks that are skipped by their bounds.

Vectors are cut into blocks by ranges of their ids. A block keeps its vectors (its forward index) and the
largest and least value of each component, from which follows the highest score that a query can reach in
it. A query visits blocks from the highest bound down and stops once no bound reaches its k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
BLOCKS_TOGETHER = 64
QUERIES_TOGETHER = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of neighbouring ids: ``(block, ids, vectors, high, low)``."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at : at + BLOCK]
                values = np.stack(part["vector"].to_list()).astype(np.float64)
                yield pd.DataFrame({"ids": [part["id"].to_numpy()], "vectors": [values.tobytes()], "high": [values.max(axis=0)], "low": [values.min(axis=0)]})

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = vectors.repartitionByRange(parts, "id").sortWithinPartitions("id")
    return ranged.mapInPandas(cut, "ids array<long>, vectors binary, high array<double>, low array<double>")


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """Of rows (query, score, id), the ``k`` best of each query: by score, then by the smaller id."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    first = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - first < k]


def search_blocks(ids: np.ndarray, queries: np.ndarray, blocks: pd.DataFrame, k: int) -> np.ndarray:
    """Rows (place of the query, score, id) of the ``k`` best vectors in the blocks for each query."""
    high, low = np.stack(blocks["high"].to_list()), np.stack(blocks["low"].to_list())
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    members = [(np.asarray(i), np.frombuffer(v).reshape(len(i), -1)) for i, v in zip(blocks["ids"], blocks["vectors"])]
    worst, best = np.full(len(queries), -np.inf), np.zeros((3, 0), np.int64)
    for turn in range(len(blocks)):
        block = order[:, turn]
        # Equal scores can still win by a smaller id, so only lower bounds end a search.
        active = np.flatnonzero(bounds[np.arange(len(queries)), block] >= worst)
        if not len(active):
            break
        found = [best]
        for b in np.unique(block[active]):
            asking = active[block[active] == b]
            scores = queries[asking] @ members[b][1].T
            row, column = np.nonzero((scores >= worst[asking][:, None]) & (members[b][0] != ids[asking][:, None]))
            found.append(np.stack([asking[row], scores[row, column].astype(np.int64), members[b][0][column]]))
        best = _best(found, k)
        counts = np.bincount(best[0], minlength=len(queries))
        full = np.flatnonzero(counts == k)
        worst[full] = best[1][np.cumsum(counts)[full] - 1]
    return best


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``k`` vectors of highest inner product.

    Both tables have ``id`` and ``vector``, an array of whole numbers of one length; a query is not matched
    with a vector of its own id, and ties go to the smaller id. A task holds a bounded number of queries
    and of blocks; each group of queries meets each group of blocks once.
    """
    blocks = _blocks(vectors).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(max(1, math.ceil(vectors.count() / BLOCK / BLOCKS_TOGETHER)))))
    groups = max(1, math.ceil(queries.count() / QUERIES_TOGETHER))
    parts = max(1, math.ceil(vectors.count() / BLOCK / BLOCKS_TOGETHER))
    asked = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    stored = blocks.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def search(asked: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(blocks):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        ids = asked["id"].to_numpy()
        best = search_blocks(ids, np.stack(asked["vector"].to_list()).astype(np.float64), blocks, k)
        return pd.DataFrame({"query_id": ids[best[0]], "id": best[2], "score": best[1]})

    found = asked.groupBy("part", "group").cogroup(stored.groupBy("part", "group")).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
