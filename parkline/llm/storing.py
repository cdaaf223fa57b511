"""Tables written between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkline.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read from there.

    What follows does not repeat the work when an executor is lost, and Spark knows the table's size.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(table: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``table``, marked to be sent to every executor in a join if it has at most ``most_rows`` short rows; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= most_rows else table
