"""Connected components of a table of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    In each round every node moves to its smallest neighbour and the links follow. Stars
    vanish in one round and the rounds grow with the logarithm of a chain. Grouping combines
    on the map side, so a node with very many links is no burden.
    """
    rounds, edges = [], stored(links.select("a", "b").where("a <> b").distinct(), "links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")), "moves")
        rounds.append(moves)
        a, b = moves.select(F.col("node").alias("a"), F.col("to").alias("to_a")), moves.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        edges = stored(edges.join(a, "a").join(b, "b").where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop().withColumnRenamed("to", "component")
    while rounds:
        later = found.withColumnRenamed("node", "to")
        found = stored(rounds.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component")), "components")
    return found
