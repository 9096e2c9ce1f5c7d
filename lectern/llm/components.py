"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.academy import checkpointed


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of each node, and the node, on its least neighbour."""
    both = links.union(links.select("b", "a")) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    # Written down, so that the join below deals both sides anew and can split a node with very many links.
    least = checkpointed(least.select("a", F.least("a", "m").alias("m")))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"), F.col("a").alias("of"))
    if large:
        moved = moved.where(F.col("a") > F.col("of")).select("a", "b")
    else:
        moved = moved.select("a", "b").union(least)
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its least node.

    Alternating large-star and small-star steps shorten all paths to their least node in a
    logarithmic number of rounds. A node with any number of links is summed up before the shuffle and
    its links are joined, not gathered. Links from a node to itself or with a null are ignored.
    """
    links = checkpointed(links.select("a", "b").where("a != b").distinct())
    before = None
    while True:
        links = checkpointed(_star(_star(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
