"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlyframe.llm.landing import landed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b of type long); root is the component's smallest node.

    Alternates two steps until the links stop changing: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones.  Each step keeps the components and pulls them towards
    stars around their smallest nodes, in a number of steps that grows with the logarithm of the
    longest chain.  A step aggregates before it shuffles, and a node with very many links is only
    ever joined, never gathered.
    """

    def pull(edges: DataFrame, larger: bool) -> DataFrame:
        """edges: (a, b) with a > b."""
        if larger:
            seen = edges.union(edges.select("b", "a")).toDF("node", "near")
        else:
            seen = edges.toDF("node", "near")
        least = seen.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        moved = seen.join(least, "node")
        if larger:
            out = moved.where("near > node").select("near", "least")
        else:
            out = moved.select("near", "least").union(least.select("node", "least"))
        return out.toDF("a", "b").where("a > b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = landed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = state(edges)
    while before[0]:
        edges = landed(pull(pull(edges, larger=True), larger=False), "components")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
