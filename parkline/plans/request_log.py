"""Request-log jobs over a deployment's stored ``request_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkline.operators import request_log as rl
from parkline.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_log")


def request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, answered calls, mean latency and slow calls of the whole log."""
    return rl.request_summary(_log(spark, folder))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width latency bins."""
    return rl.latency_histogram(_log(spark, folder))


def latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th, 95th and 99th latency percentiles."""
    return rl.latency_quantiles(_log(spark, folder))


def distinct_query_terms_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct search terms, and the number of log rows."""
    return rl.distinct_query_terms(_log(spark, folder))


def hourly_request_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The request summary per hour."""
    return rl.hourly_request_stats(_log(spark, folder))
