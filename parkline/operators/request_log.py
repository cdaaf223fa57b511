"""Statistics of the search request log of a load test.

The log has one row per search call: ``request_id, ts, query, latency_s,
answered``.  A failed call has a null latency and counts only in totals.
Every statistic is a single aggregate with a map-side partial step, so the
log is read once and only one small row per task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkline.functions.text import normalize_word, words

# A call is slow when its latency is strictly above this many seconds.
SLOW_SECONDS = 2.0
HISTOGRAM_BINS = 30
QUANTILES = (0.5, 0.9, 0.95, 0.99)


def summary_columns(latency: str = "latency_s", answered: str = "answered") -> list[Column]:
    """``total, answered, mean_latency_s, slow`` as aggregate expressions."""
    lat = F.col(latency)
    return [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col(answered)).alias("answered"),
            F.avg(lat).alias("mean_latency_s"),
            F.count_if(lat > SLOW_SECONDS).alias("slow")]


def request_summary(log: DataFrame) -> DataFrame:
    """One row: total calls, answered calls, mean latency and slow calls."""
    return log.agg(*summary_columns())


def hourly_request_stats(log: DataFrame) -> DataFrame:
    """The summary per hour of ``ts`` (truncated), one row per hour with calls.

    The hour is rebuilt from the wall-clock fields of ``ts``, so it stays a
    time without zone whatever the session's time zone.
    """
    ts = F.col("ts")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    hourly = log.groupBy(hour.alias("hour")).agg(*summary_columns())
    return hourly.select("hour", "total", "answered", "slow", "mean_latency_s")


def latency_histogram(log: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``bins`` equal-width bins from the least to the greatest latency.

    Bin ``b`` covers ``[lo + (b-1)w, lo + bw)``; the last bin also holds the
    maximum.  When all latencies are equal the range is widened by half a
    second each way.  Empty bins have count 0; no latencies give no rows.
    The range is one global aggregate used as a scalar subquery, the bin
    counts a second aggregate, and the two meet in a join of ``bins`` rows.
    """
    spark = log.sparkSession
    lat = log.select(F.col("latency_s").alias("x")).where(F.col("x").isNotNull())
    stats = lat.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    widened = stats.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        "n")
    lo = widened.select("lo").scalar()
    hi = widened.select("hi").scalar()
    n = widened.select("n").scalar()
    width = (hi - lo) / F.lit(bins)
    bucket = F.least(F.width_bucket(F.col("x"), lo, hi, F.lit(bins)), F.lit(bins)).cast("int")
    counts = lat.groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where(n > 0)
    edges = edges.select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                         (lo + F.col("bin") * width).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def latency_quantiles(log: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                      accuracy: int = 10000) -> DataFrame:
    """Approximate latency quantiles, one row per ``q``.

    Each value is a measured latency whose rank is within ``n / accuracy``
    of ``q * n``; the sketch is merged from per-task partial sketches, so the
    memory it needs does not grow with the log.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    approx = log.agg(F.percentile_approx("latency_s", qs, accuracy).alias("v"))
    values = F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("double"), len(quantiles)))
    return approx.select(F.inline(F.arrays_zip(qs.alias("q"), values.alias("value")))).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"))


def distinct_query_terms(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalized query tokens (HyperLogLog++), and the exact row count."""
    terms = log.select(F.explode(words("query")).alias("w")).select(normalize_word("w").alias("t"))
    est = terms.agg(F.approx_count_distinct("t", rsd).alias("terms")).scalar()
    return log.agg(F.count(F.lit(1)).alias("queries")).select(
        est.cast("bigint").alias("terms"), F.col("queries").cast("bigint"))
