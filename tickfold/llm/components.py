"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.llm.tables import staged


def _hubs(links: DataFrame, to_all: bool) -> DataFrame:
    """Point neighbours at the least node around them.

    ``to_all``: every node sends its larger neighbours to the least of them all;
    otherwise it sends its smaller neighbours and itself there.  The least neighbour
    is an aggregate and the rest a join, so a node with very many links is split.
    """
    if to_all:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    if to_all:
        least = least.withColumn("least", F.least("least", "a"))
        moved = links.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b); a component is named by its least node.

    Alternates the two star steps until nothing moves, which takes a number of
    steps in the order of the logarithm of the largest distance.  Each step is
    written to shared storage.  Nothing is gathered on the driver but two numbers.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = staged(_hubs(_hubs(links, to_all=True), to_all=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    hubs = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hubs)
