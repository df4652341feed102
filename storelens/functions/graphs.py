"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member of the component of every node that has an edge.

    ``edges`` has two columns (a, b) of one ordered type.  Each round hangs
    neighbours on the smallest node they can see, first the larger ones, then
    the smaller ones, which turns every component into a star in a logarithmic
    number of rounds.  Minima are aggregated before the shuffle, so a node with
    very many neighbours costs no more than others.
    Returns (node, component).
    """
    links = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct())
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b")).distinct())
        before = mark
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        links = checkpointed(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .union(lowest.select("a", "m")).where("a > b").distinct())
