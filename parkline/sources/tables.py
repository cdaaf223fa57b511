"""Reading the stored tables of a deployment.

A deployment keeps each table as Parquet at ``<folder>/<name>.parquet``.
Every reader declares which columns it needs, so scans read only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOGUE_TABLES = ("accounts", "attractions", "sessions", "bookings")
REQUEST_TABLES = ("booking_requests", "attraction_forms", "session_forms", "request_log")
FILE_TABLES = ("corpus_files", "file_listing", "file_versions")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name``, in at least as many partitions as there are cores.

    A few megabytes of texts in one file would otherwise be one task's work. A table stored in
    more pieces than that is left where it is read.
    """
    table, cores = read_table(spark, folder, name), spark.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores)


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str = "id",
                    lower: int | None = None, upper: int | None = None, partitions: int = 64,
                    properties: dict | None = None) -> DataFrame:
    """A catalogue table read from the application database in parallel.

    The read is split into ``partitions`` ranges of the integer ``key``
    between ``lower`` and ``upper`` (rows outside still arrive, in the end
    ranges), so each task fetches its own slice over its own connection.
    Without bounds the table is read by one task; give them for big tables.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
