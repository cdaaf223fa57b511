"""Ordered operations that must not funnel a whole table into one task.

``rank_rows`` numbers every row of a total order 1, 2, 3... the way
``row_number()`` over an unpartitioned window would, but with the work
spread: a range-partitioned sort, per-partition counts and a small table of
partition offsets.  ``running_sum`` is a two-level prefix sum: totals per
(group, range chunk), a prefix over chunks, then a window inside each chunk,
so a group holding a third of the rows is still cut into many tasks.
``last_before`` looks up the latest earlier value in the same two levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkline.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def rank_rows(df: DataFrame, order: list, rank_col: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key).  The sorted
    rows are checkpointed to the shared checkpoint folder so that the counts
    and the numbering see the same partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the table is as small as the partition count.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    ranked = sorted_df.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
    ).drop("_mid", "_part", "_offset")


def running_sum(df: DataFrame, group: list[str], order: list, value: Column,
                out: str = "running", partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` within ``group`` in ``order``.

    ``order`` must be a total order within a group (end it with a unique
    key).  The rows are range-partitioned on ``group`` and ``order``, so a
    group holding a third of all rows is cut into many ranges instead of
    landing in one task.  Each range is a chunk: a window sums inside each
    (group, chunk), and a prefix over the per-chunk totals (a table of at
    most groups x partitions rows) adds what came before.  The chunked rows
    are checkpointed so both passes see the same chunks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    chunked = (df.withColumn("_v", value).repartitionByRange(n, *keys, *order)
               .withColumn("_chunk", F.spark_partition_id()))
    chunked = chunked.checkpoint(eager=True)
    totals = chunked.groupBy(*group, "_chunk").agg(F.sum("_v").alias("_total"))
    w_chunks = Window.partitionBy(*group).orderBy("_chunk")
    before = totals.select(*group, "_chunk",
                           (F.sum("_total").over(w_chunks) - F.col("_total")).alias("_before"))
    w_in = (Window.partitionBy(*group, "_chunk").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = chunked.withColumn("_inner", F.sum("_v").over(w_in))
    return (inner.join(before, [*group, "_chunk"])
            .withColumn(out, F.col("_before") + F.col("_inner"))
            .drop("_chunk", "_v", "_inner", "_before"))


def last_before(df: DataFrame, group: list[str], order: list, value: str, out: str,
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``out``: the last ``value`` that is not null in the rows before each row.

    "Before" is within ``group`` (keys that are not null) in ``order``, a total
    order there; reverse ``order`` for the next value. Groups are cut into chunks
    as in :func:`running_sum`: a window looks inside each chunk, and each chunk's
    last value is carried on to the chunks after it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunked = df.repartitionByRange(n, *[F.col(g) for g in group], *order).withColumn("_chunk", F.spark_partition_id())
    chunked = chunked.checkpoint(eager=True)
    w_in = Window.partitionBy(*group, "_chunk").orderBy(*order)
    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    inner = (chunked.withColumn("_inner", F.last(value, True).over(w_in.rowsBetween(start, -1)))
             .withColumn("_last", F.last(value, True).over(w_in.rowsBetween(start, end))))
    lasts = inner.groupBy(*group, "_chunk").agg(F.first("_last").alias("_last"))
    w_chunks = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(start, -1)
    before = lasts.select(*group, "_chunk", F.last("_last", True).over(w_chunks).alias("_before"))
    return (inner.drop("_last").join(before, [*group, "_chunk"])
            .withColumn(out, F.coalesce("_inner", "_before")).drop("_chunk", "_inner", "_before"))
