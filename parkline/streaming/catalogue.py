"""Keeping the catalogue current while admin forms stream in.

Attraction and session forms arrive as two file streams, unioned into one
stream of a common shape.  Each micro-batch is replayed with
:func:`parkline.operators.replay.apply_admin_forms` against the tables the
previous batch committed, and writes its own versions of the tables and
its outcomes to a fresh folder committed to an append-only log
(:mod:`parkline.streaming.commits`).  A replayed batch writes the same rows
to a new folder, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkline.operators.replay import apply_admin_forms
from parkline.streaming import commits
from parkline.streaming.sources import run_available

ATTRACTION_FIELDS = ["name", "description", "availability", "max_seats"]
SESSION_FIELDS = ["attraction_ref", "start_time", "duration", "available_spots"]


def unified_forms(attraction_forms: DataFrame, session_forms: DataFrame) -> DataFrame:
    """Both form streams in one shape: ``source``, ``request_id``, ``ts``,
    ``action``, ``target_id`` and every raw text field (null where absent)."""
    def nulls(names):
        return [F.lit(None).cast("string").alias(n) for n in names]
    a = attraction_forms.select(F.lit("attraction_forms").alias("source"), "request_id", "ts", "action",
                                F.col("attraction_id").alias("target_id"), *ATTRACTION_FIELDS,
                                *nulls(SESSION_FIELDS))
    s = session_forms.select(F.lit("session_forms").alias("source"), "request_id", "ts", "action",
                             F.col("session_id").alias("target_id"), *nulls(ATTRACTION_FIELDS),
                             F.col("attraction_id").alias("attraction_ref"), "start_time", "duration",
                             "available_spots")
    return a.unionByName(s)


def split_forms(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The attraction and session forms of a unified batch, in their own shapes."""
    a = batch.where(F.col("source") == "attraction_forms").select(
        "request_id", "ts", "action", F.col("target_id").alias("attraction_id"), *ATTRACTION_FIELDS)
    s = batch.where(F.col("source") == "session_forms").select(
        "request_id", "ts", "action", F.col("target_id").alias("session_id"),
        F.col("attraction_ref").alias("attraction_id"), "start_time", "duration", "available_spots")
    return a, s


def _tables(spark: SparkSession, prev: str | None, start: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    if prev is None:
        return start["attractions"], start["sessions"]
    return spark.read.parquet(f"{prev}/attractions"), spark.read.parquet(f"{prev}/sessions")


def catalogue_query(spark: SparkSession, forms: DataFrame, root: str, start: dict[str, DataFrame]):
    """A ``DataStreamWriter`` replaying each batch of unified ``forms``.

    ``start`` holds the starting ``attractions`` and ``sessions`` and the
    fixed ``bookings``.
    """
    chain = commits.Chain(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        attraction_forms, session_forms = split_forms(batch)
        prev = chain.previous(batch_id)
        attractions, sessions = _tables(spark, prev, start)
        outcomes, new_a, new_s = apply_admin_forms(attraction_forms, session_forms, attractions, sessions,
                                                   start["bookings"])
        out = commits.attempt_folder(root, batch_id)
        new_a.write.parquet(f"{out}/attractions")
        new_s.write.parquet(f"{out}/sessions")
        outcomes.write.parquet(f"{out}/outcomes")
        chain.commit(batch_id, out)

    return forms.writeStream.foreachBatch(apply)


def current_tables(spark: SparkSession, root: str, start: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The attractions and sessions after the last committed batch."""
    return _tables(spark, commits.last_folder(spark, root, f"{root}/checkpoint"), start)


def run_catalogue(spark: SparkSession, forms: DataFrame, root: str, start: dict[str, DataFrame]) -> DataFrame:
    """Replay everything available now; return the outcomes of every form so far."""
    run_available(catalogue_query(spark, forms, root, start), f"{root}/checkpoint")
    return spark.read.parquet(*[f"{f}/outcomes" for f in commits.committed(spark, root, f"{root}/checkpoint").values()])
