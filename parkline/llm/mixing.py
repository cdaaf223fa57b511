"""Mixing of sources in given shares, where a document may belong to several sources and may be repeated.

Documents are summed up by the set of sources they belong to. A minimum-cost flow then sends words from
these few sets to the sources' targets; each further repetition of a set costs more than the one before,
so nothing is repeated while unused documents can fill a target. Documents are picked by a seeded hash.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkline.llm.storing import sent_if_small, stored
from parkline.operators.ordering import rank_rows

#: A set's documents are dealt to so many hash values, and picked by value.
SHARES = 1 << 16
MOST_SETS = 100_000


def target_sizes(sizes: dict[str | None, int], total: int, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> dict[str | None, float]:
    """Each source's share of ``total`` by weight, at most ``most_repeats`` times its size.

    Weights repeat over the sources in code point order, null last. What a full source leaves over is
    shared by weight among the others.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[k % len(weights)] for k, source in enumerate(order)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(order):
        rest = [source for source in order if source not in targets]
        left, shares = total - sum(targets.values()), sum(weight[source] for source in rest)
        full = [source for source in rest if left * weight[source] / shares > most_repeats * sizes[source]]
        targets |= {source: float(most_repeats * sizes[source]) for source in full} if full else {source: left * weight[source] / shares for source in rest}
    return targets


def route(sets: list[tuple[tuple, int]], targets: dict[str | None, int], most_repeats: int = 3) -> list[int]:
    """How many words each ``(sources, size)`` gives, by a flow of least cost from sets to targets.

    A path's cost is that of the repetition it begins with, so the cheapest flow fills the targets as far as
    it can with first uses, then, keeping those, with second ones, and so on.
    """
    given, left = [0] * len(sets), list(targets.values())
    number = {source: k for k, source in enumerate(targets)}
    members = [[number[source] for source in sources] for sources, _ in sets]
    flow: list[dict[int, int]] = [{} for _ in targets]  # by source, the words from each set
    for repeat in range(1, most_repeats + 1):
        for begin, (_, size) in enumerate(sets):
            while given[begin] < repeat * size:
                # Breadth-first search for a target with room, perhaps by moving other sets' words elsewhere.
                came = {source: (begin, -1) for source in members[begin]}
                queue, goal = deque(came), -1
                while queue and goal < 0:
                    source = queue.popleft()
                    if left[source] > 0:
                        goal = source
                    else:
                        for mover in [mover for mover, words in flow[source].items() if words]:
                            fresh = [other for other in members[mover] if other not in came]
                            came |= {other: (mover, source) for other in fresh}
                            queue.extend(fresh)
                if goal < 0:
                    break
                path = [(goal, *came[goal])]
                while path[-1][2] >= 0:
                    path.append((path[-1][2], *came[path[-1][2]]))
                amount = min(repeat * size - given[begin], left[goal], *(flow[before][mover] for _, mover, before in path[:-1]))
                for source, mover, before in path:
                    flow[source][mover] = flow[source].get(mover, 0) + amount
                    if before >= 0:
                        flow[before][mover] -= amount
                left[goal] -= amount
                given[begin] += amount
    return given


def _pick(shares: pd.DataFrame) -> pd.DataFrame:
    """The shares of one set that are used once more: all up to a limit, and later ones that still fit."""
    shares = shares.sort_values("_share")
    room = int(shares["more"].iloc[0])
    fits = (shares["words"].cumsum() <= room).to_numpy() & (room > 0)
    limit = int(shares["_share"][fits].max()) if fits.any() else -1
    room -= int(shares["words"][fits].sum())
    extra = []
    for share, words in zip(shares["_share"][~fits].tolist(), shares["words"][~fits].tolist()):
        if 0 < words <= room:
            room -= words
            extra.append(share)
    return pd.DataFrame({"_sources": [shares["_sources"].iloc[0]], "_whole": [shares["whole"].iloc[0]], "_limit": [limit], "_extra": [extra]})


def source_targets(sizes: DataFrame, total: int, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)``: :func:`target_sizes` for any number of sources.

    ``sizes`` is ``(source, source_size)``. Below a common level each source gets the level times its weight,
    and no more than ``most_repeats`` times its size; the level rises until all targets add up to ``total``.
    """
    ranked = rank_rows(sizes, [F.col("source").isNull(), F.col("source")], "_rank")
    weighted = stored(ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))), "sources")
    most, level, full_before = most_repeats * F.col("source_size"), 0.0, -1
    while True:
        full = level * F.col("_weight") > most
        row = weighted.agg(F.count_if(full).alias("full"), F.sum(F.when(full, most).otherwise(0)).alias("taken"), F.sum(F.when(~full, F.col("_weight"))).alias("rest")).first()
        if row["full"] == full_before or not row["rest"]:
            break
        level, full_before = (total - row["taken"]) / row["rest"], row["full"]
    return weighted.select("source", "source_size", F.least(level * F.col("_weight"), most.cast("double")).alias("target"))


def _routed(sets: DataFrame, quotas: DataFrame, most_repeats: int) -> list[tuple[str, int]]:
    """The words that each set gives if it shares a source with a set of several sources."""
    shared = sets.where("n_names > 1").select(F.explode("names").alias("name")).distinct()
    members = sets.select("_sources", "names", "words", F.explode("names").alias("name"))
    touched = members.join(shared, members["name"].eqNullSafe(shared["name"]), "left_semi").select("_sources", "names", "words").distinct()
    rows = touched.orderBy("_sources").limit(MOST_SETS + 1).collect()
    if len(rows) > MOST_SETS:
        raise ValueError(f"more than {MOST_SETS} different sets of sources overlap")
    if not rows:
        return []
    targets = quotas.join(members.join(touched.select("_sources"), "_sources", "left_semi").select("name").distinct(), F.col("source").eqNullSafe(F.col("name"))).collect()
    order = sorted(targets, key=lambda row: (row["source"] is None, row["source"] or ""))
    given = route([(tuple(row["names"]), row["words"]) for row in rows], {row["source"]: round(row["target"]) for row in order}, most_repeats)
    return [(row["_sources"], words) for row, words in zip(rows, given)]


def mix_sources(docs: DataFrame, sources: Column, size: Column, identity: Column, weights: Sequence[float] = (5, 2, 1),
                most_repeats: int = 3, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``size`` and ``repeats`` (how often the mix holds each), and ``(source, source_size, target)``.

    ``sources`` is an array of the names a document belongs to; null is a source, and a document with no
    source is not taken. ``size`` and ``repeats`` replace columns of the same names. Documents equal in
    ``identity`` are taken alike. The mix is as large as ``docs``. A source whose documents belong to it
    alone gives its target; only sets of sources that overlap are routed, with one row each on the driver,
    where more than ``MOST_SETS`` of them raise an error.
    """
    spark = docs.sparkSession
    names = F.array_sort(F.array_distinct(sources))
    sized = docs.withColumns({"size": size.cast("long"), "_sources": F.to_json(names), "_share": F.pmod(F.xxhash64(F.lit(seed), identity), F.lit(SHARES)).cast("int")})
    shares = stored(sized.groupBy("_sources", "_share").agg(F.sum("size").alias("words")), "shares")
    sets = shares.where("_sources IS NOT NULL").groupBy("_sources").agg(F.sum("words").alias("words"))
    sets = stored(sets.withColumn("names", F.from_json("_sources", "array<string>")).withColumn("n_names", F.size("names")).where("n_names > 0"), "source-sets")
    sizes = sets.select(F.explode("names").alias("source"), "words").groupBy("source").agg(F.sum("words").alias("source_size"))
    quotas = stored(source_targets(sizes, sets.agg(F.sum("words")).first()[0] or 0, weights, most_repeats), "quotas")

    routed = spark.createDataFrame(_routed(sets, quotas, most_repeats), "_sources string, _routed long")
    alone = sets.where("n_names = 1").select("_sources", F.get("names", F.lit(0)).alias("_name"))
    alone = alone.join(quotas, F.col("_name").eqNullSafe(F.col("source"))).select("_sources", F.round("target").cast("long").alias("_alone"))
    given = sets.join(routed, "_sources", "left").join(alone, "_sources", "left").select(
        "_sources", F.coalesce("_routed", "_alone", F.lit(0)).alias("_given"), F.greatest("words", F.lit(1)).alias("_all"))
    # A set is used whole as often as it fits; hash values up to a limit are used once more.
    plan = given.select("_sources", F.expr("_given DIV _all").alias("whole"), (F.col("_given") % F.col("_all")).alias("more"))
    # A set's group has at most SHARES rows.
    picked = shares.join(plan, "_sources").groupBy("_sources").applyInPandas(_pick, "_sources string, _whole long, _limit int, _extra array<int>")
    picked = stored(picked, "picked")
    once_more = (F.col("_share") <= F.col("_limit")) | F.array_contains("_extra", F.col("_share"))
    mixed = sized.join(sent_if_small(picked, 1000), "_sources", "left").withColumn("repeats", F.coalesce(F.col("_whole") + once_more.cast("long"), F.lit(0)))
    return mixed.select(*[name for name in docs.columns if name not in ("size", "repeats")], "size", "repeats"), quotas
