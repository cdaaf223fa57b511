"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkline.llm.storing import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its least node.

    Every pass links each node's neighbours to the least node in reach, which more than halves the
    distances, until the links form stars. Each pass is stored, and no group of neighbours is gathered.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
        linked = both.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        next_links = linked.union(least.select("a", F.col("root").alias("b"))).where("a <> b")
        next_links = stored(next_links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        # In a forest of stars every node has one link, and it leads to a node that has none of its own.
        heads = next_links.select(F.col("a").alias("b"))
        if next_links.groupBy("a").count().where("count > 1").isEmpty() and next_links.join(heads, "b", "left_semi").isEmpty():
            roots = next_links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return next_links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        links = next_links
