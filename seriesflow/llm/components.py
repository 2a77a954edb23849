"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import stored


def _with_smallest(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each row ``(u, v)`` of ``nodes`` beside the smallest neighbour of ``u``, itself included.

    The smallest neighbour is a partial aggregate and comes back by a join, so a
    node with very many links is never gathered in one place.
    """
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("u", "m").alias("m"))
    return nodes.join(smallest, nodes.u == smallest.node).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is its smallest node.

    Alternates two star steps: every larger neighbour of a node is tied to the
    node's smallest neighbour, then every node and its smaller neighbours are
    tied to the smallest of them.  The number of steps grows with the logarithm
    of the number of nodes, also for long chains.  Loops and repeated links are
    harmless; links with a null end are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("a IS NOT NULL AND b IS NOT NULL AND u > v").distinct(), "links")
    before = None
    while True:
        signature = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if signature == before or signature[0] == 0:
            break
        before = signature
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_smallest(both, both.where("v > u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u > v").distinct())
        large = stored(large, "links")
        small = _with_smallest(large, large)
        edges = stored(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(small.select("u", F.col("m").alias("v")))
                       .where("u > v").distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
