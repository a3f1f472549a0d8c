"""Connected groups of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flightlake.session import written


def _settled(links: DataFrame) -> bool:
    """Whether each (hi, lo) belongs to a star: every ``hi`` has one ``lo``, which is no ``hi`` itself."""
    nodes = links.select("hi").union(links.select("lo").distinct())
    return nodes.groupBy("hi").count().where("count > 1").agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected (a, b) edges.

    The component is its smallest node.  Each round points the larger
    neighbours of every node to the smallest node nearby, then does the same
    for the smaller ones, until each component is a star around its smallest
    node.  Rounds grow with the logarithm of the node count, not with the
    length of chains, and none is left out; edges that form such stars need no
    round.  Each node's smallest neighbour is written before it is joined, so
    that Spark can broadcast a small table or split the rows of a node with very
    many neighbours.  Null ends are ignored; a node whose only edge leads to
    itself is a component of its own.
    """
    pairs = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    links = pairs.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    alone = written(links.where("hi = lo").select(F.col("hi").alias("node")), "components_alone")
    links = written(links.where("hi <> lo"), "components")
    while not _settled(links):
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = written(both.groupBy("node").agg(F.min("other").alias("least")), "least_neighbours")
        up = (both.where("other > node").join(least, "node")
              .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo")).distinct())
        least = up.groupBy("hi").agg(F.min("lo").alias("least"))
        down = up.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        links = written(down.union(least.select("hi", "least")).distinct(), "components")
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = stars.select("component").distinct().select(F.col("component").alias("node"), "component")
    linked = stars.union(centres)
    return linked.union(alone.join(linked, "node", "left_anti").select("node", F.col("node").alias("component")))
