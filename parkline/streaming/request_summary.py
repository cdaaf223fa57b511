"""The load-test summary kept current while request-log rows stream in.

A global streaming aggregate: Spark's state store holds one row of counts
and latency sums, updated from per-task partial aggregates of every
micro-batch, and checkpointed with the stream's offsets, so a restart counts
each row exactly once.  After each batch the full summary is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkline.operators.request_log import hourly_request_stats, summary_columns
from parkline.streaming import commits
from parkline.streaming.sources import run_available


def summary_query(spark: SparkSession, log_stream: DataFrame, out: str):
    """A ``DataStreamWriter`` that writes the running summary below ``out`` after each batch."""
    summary = log_stream.agg(*summary_columns())

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = commits.attempt_folder(out, batch_id)
        batch.select("total", "answered", "mean_latency_s", "slow").write.parquet(folder)
        commits.commit(spark, out, batch_id, folder)

    return summary.writeStream.outputMode("complete").foreachBatch(write)


def run_summary(spark: SparkSession, log_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process everything available now; return the summary of the last batch."""
    run_available(summary_query(spark, log_stream, out), checkpoint)
    return spark.read.parquet(commits.last_folder(spark, out, checkpoint))


HOURLY_SCHEMA = "hour timestamp_ntz, total bigint, answered bigint, slow bigint, mean_latency_s double"


def hourly_query(spark: SparkSession, log_stream: DataFrame, out: str):
    """A ``DataStreamWriter`` keeping per-hour statistics current below ``out``.

    The aggregate is keyed by hour with no watermark, so a row of any
    lateness still counts; the state is one row per hour seen.  In update
    mode each batch emits only the hours it changed, which are merged into
    the previous batch's table and written as a new committed version.
    """
    hourly = hourly_request_stats(log_stream)
    chain = commits.Chain(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        prev = chain.previous(batch_id)
        changed = batch.select("hour", "total", "answered", "slow", "mean_latency_s")
        table = changed
        if prev is not None:
            kept = spark.read.schema(HOURLY_SCHEMA).parquet(prev).join(changed.select("hour"), "hour", "left_anti")
            table = kept.unionByName(changed)
        folder = commits.attempt_folder(out, batch_id)
        table.write.parquet(folder)
        chain.commit(batch_id, folder)

    return hourly.writeStream.outputMode("update").foreachBatch(write)


def run_hourly(spark: SparkSession, log_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process everything available now; return the per-hour table of the last batch."""
    run_available(hourly_query(spark, log_stream, out), checkpoint)
    return spark.read.schema(HOURLY_SCHEMA).parquet(commits.last_folder(spark, out, checkpoint))
