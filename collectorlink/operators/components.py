"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows (large star), then its smaller
neighbours and itself (small star).  Long chains shrink by a factor in every
round, so the rounds grow with the logarithm of the longest chain.  A node with
very many links is handled by a minimum, which combines before the shuffle,
and a join that adaptive execution can split; no node's links are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectorlink.session import stored


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node: the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats, links
    to oneself and rows with nulls don't matter.  Nodes that only link to
    themselves are returned with themselves as component.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    given = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(a.isNotNull() & b.isNotNull())
    given = stored(given.distinct(), "components")
    edges, before = given.filter("u != v"), None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "components")
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(edges, nodes.node == edges.u, "left").select("node", F.coalesce("v", "node").alias("component"))
