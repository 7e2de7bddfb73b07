"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import keep


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); a component is named by its smallest node.

    Each pass moves every node to its smallest neighbour, or leaves it if it is
    smaller, and then links the nodes that were reached; a component shrinks by
    at least half until one node is left. Stars take one pass.
    """
    both = links.where("a <> b").select("a", "b")
    both = keep(both.union(both.select("b", "a")).distinct(), "links")
    found = both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not both.isEmpty():
        least = keep(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moves")
        one, two = least.toDF("a", "to_a"), least.toDF("b", "to_b")
        found = keep(found.join(least.toDF("component", "to"), "component", "left")
                     .select("node", F.coalesce("to", "component").alias("component")), "components")
        both = keep(both.join(one, "a").join(two, "b").where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    return found
