"""Connected components of a graph of links, by alternating large stars and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the least node around it."""
    around = both_ways(links)
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free checksum: equal for equal sets of links."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())


def save_links(links: DataFrame) -> DataFrame:
    """Save a table of ids to the checkpoint folder; it is read again by no more tasks than there are cores."""
    return links.checkpoint().coalesce(links.sparkSession.sparkContext.defaultParallelism)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its least node.

    Both kinds of steps only ever group by one node and aggregate, so a node with
    very many links is combined before the shuffle.  The links are saved to the
    checkpoint folder after each pair of steps; the number of passes grows with
    the logarithm of the number of nodes.  Loops are ignored.
    """
    links = save_links(links.where("a <> b"))
    before, now = None, fingerprint(links)
    while now != before:
        links = save_links(small_star(large_star(links)))
        before, now = now, fingerprint(links)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()
