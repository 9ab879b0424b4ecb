"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrforge.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has the columns a and b (long, not null). Returns node and root, for nodes with
    a link to another one. Each round hangs a node's larger neighbours, then its smaller
    ones, on its smallest neighbour; chains halve, so the rounds grow with the logarithm of
    the longest path. Hubs are combined before each shuffle.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .where("a != b").distinct())
        smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
        joined = edges.join(smallest, "a")
        edges = stored(joined.select("a", F.col("root").alias("b"))
                       .unionByName(joined.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b")))
                       .distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
